"""A star schema of flights whose joins never drop or duplicate fact rows.

The carrier and airport lookup tables have missing and duplicate codes. Each dimension has exactly
one member per code found in the lookup table or the flights, plus one for the null code.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aerotally.concurrency import run_together
from aerotally.filesystem import join_path
from aerotally.schema import FLIGHTS
from aerotally.sources.partitioned import PartitionedTable
from aerotally.sources.tables import FlightTables

# Maps each flight code column to the prefix of its surrogate key and name columns.
DIMENSION_ROLES = {
    "airline": "airline",
    "origin_airport": "origin",
    "destination_airport": "destination",
}

# Unnamed members get their own partition so that lookup table maintainers can see what is missing.
_DIMENSION_SCHEMA = "id bigint, code string, name string, named int"


@dataclass(frozen=True)
class FlightMart:
    """The ``facts``, ``carriers`` and ``airports`` tables under one folder, initially empty."""

    spark: SparkSession
    path: str

    @property
    def facts(self) -> PartitionedTable:
        """The fact table: all flight columns, with surrogate keys replacing the three codes."""
        fields = [
            (
                StructField(f"{DIMENSION_ROLES[field.name]}_id", LongType())
                if field.name in DIMENSION_ROLES
                else field
            )
            for field in FLIGHTS
        ]
        return PartitionedTable(
            self.spark, join_path(self.path, "facts"), StructType(fields)
        )

    def dimension(self, code_column: str) -> PartitionedTable:
        """Return the dimension table that a flight code column references."""
        folder = join_path(
            self.path, "carriers" if code_column == "airline" else "airports"
        )
        return PartitionedTable(
            self.spark, folder, StructType.fromDDL(_DIMENSION_SCHEMA), ["named"]
        )

    def load(self, delivery: FlightTables, delivery_id: str) -> bool:
        """Upsert a delivery's dimension members, named from its lookup tables, and append facts.

        Surrogate keys and existing facts never change. Skips the delivery and returns False if
        its id was already loaded. A failed load is safe to retry.
        """
        if not delivery_id:
            raise ValueError("A delivery needs an id")
        if self.facts.has_applied(delivery_id):
            return False
        flights, airlines, airports = delivery
        upsert_tasks = [
            lambda: self._enrol(
                flights, airlines.select("iata_code", "airline"), "airline"
            ),
            lambda: self._enrol(
                flights,
                airports.select("iata_code", "airport"),
                *list(DIMENSION_ROLES)[1:],
            ),
        ]
        run_together(self.spark, upsert_tasks)
        for column, role in DIMENSION_ROLES.items():
            key_lookup = (
                self.dimension(column).read().selectExpr("code", f"id AS {role}_id")
            )
            flights = flights.join(key_lookup, F.expr(f"{column} <=> code")).drop(
                "code"
            )
        return self.facts.append(flights, delivery_id)

    def read(self) -> DataFrame:
        """Return the facts joined with the code and name for each of the three dimension roles."""
        flights = self.facts.read()
        for column, role in DIMENSION_ROLES.items():
            members = self.dimension(column).read().drop("named")
            flights = flights.join(
                members.toDF(f"{role}_id", column, f"{role}_name"), f"{role}_id"
            )
        return flights

    def _enrol(self, flights: DataFrame, lookup: DataFrame, *code_columns: str) -> None:
        flight_codes = flights.select(F.explode(F.array(*code_columns)), F.lit(None))
        null_code = self.spark.sql("SELECT string(NULL), string(NULL)")
        codes = (
            lookup.toDF("code", "name")
            .where("code IS NOT NULL")
            .union(flight_codes)
            .union(null_code)
        )
        all_partitions = {(0,): 0, (1,): 0}
        self.dimension(code_columns[0]).merge(
            codes, _upsert_dimension, affected=lambda _: all_partitions
        )


def _upsert_dimension(members: DataFrame, codes: DataFrame) -> DataFrame:
    """Upsert codes. Existing members keep their id, and their name unless a new one is supplied."""
    next_id = members.selectExpr("coalesce(max(id), 0) + 1").first()[0]
    existing = members.selectExpr("code", "id", "name AS earlier_name")
    grouped = existing.unionByName(codes, allowMissingColumns=True).groupBy("code")
    return grouped.agg(
        F.expr("max(id) AS id"),
        F.expr("coalesce(min(name), max(earlier_name)) AS name"),
    ).selectExpr(
        f"coalesce(id, {next_id:d} + monotonically_increasing_id()) AS id",
        "code",
        "name",
        "int(name IS NOT NULL) AS named",
    )

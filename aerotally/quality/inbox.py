"""Validation of raw CSV files, given as rows of ``file_name``, ``line_no`` and ``line_text``.

A file's first line is its header. Lines are validated in their input partitions and only per-file
aggregates are shuffled, so one very large file is no slower than many small ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.functions.csv_text import (
    TYPE_BITS,
    compatible_type_mask,
    parse_int_lenient,
    split_fields,
)
from aerotally.functions.delays import join_labels
from aerotally.schema import FLIGHTS, REPORT_COLUMNS, text_columns
from aerotally.sources.targets import Target
from aerotally.workspace import materialize

ACCEPTED_TABLE = "inbox_flights"
QUARANTINE_TABLE = "inbox_quarantine"

_NUMERIC_COLUMNS = [
    name for name in REPORT_COLUMNS if name not in text_columns(FLIGHTS)
]
_REQUIRED_COLUMNS_SQL = "array({})".format(
    ", ".join(f"'{name}'" for name in REPORT_COLUMNS)
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each data line's ``status`` and, if that is ``ok``, its typed report columns.

    Columns are matched by header name, ignoring order and case. The status is the first that
    applies of ``missing_column``, ``repeated_header``, ``bad_shape`` (an unclosed quote or a
    wrong number of fields), ``bad_number`` and ``ok``. Empty fields and ``NA`` numbers are null.
    """
    file_headers = _extract_file_headers(lines)
    layouts = _parse_distinct_headers(file_headers).selectExpr(
        "*",
        f"transform({_REQUIRED_COLUMNS_SQL}, name -> int(array_position(names, name)) - 1) AS places",
    )
    raw_records = _parse_records(lines, file_headers, layouts).selectExpr(
        "file_name",
        "line_no",
        "line_text",
        """CASE WHEN names IS NULL OR array_contains(places, -1) THEN 'missing_column'
                WHEN line_text = header THEN 'repeated_header'
                WHEN NOT array_size(fields) <=> array_size(names) THEN 'bad_shape'
           END AS fault""",
        *[
            f"get(fields, places[{i}]) AS text_{name}"
            for i, name in enumerate(REPORT_COLUMNS)
        ],
    )
    typed_columns = {
        name: F.expr(f"nullif(text_{name}, '')") for name in REPORT_COLUMNS
    }
    typed_columns.update(
        {name: parse_int_lenient(f"text_{name}") for name in _NUMERIC_COLUMNS}
    )
    has_invalid_number = " OR ".join(
        f"({name} IS NULL AND trim(text_{name}) NOT IN ('', 'NA'))"
        for name in _NUMERIC_COLUMNS
    )
    return (
        raw_records.withColumns(typed_columns)
        .withColumn(
            "status",
            F.expr(f"coalesce(fault, IF({has_invalid_number}, 'bad_number', 'ok'))"),
        )
        .selectExpr(
            "file_name",
            "line_no",
            "status",
            *[f"IF(status = 'ok', {name}, NULL) AS {name}" for name in REPORT_COLUMNS],
            "IF(status = 'ok', NULL, line_text) AS line_text",
        )
    )


def load_inbox(lines: DataFrame, target: Target) -> DataFrame:
    """Write valid lines to a typed table and the rest to a quarantine table, parsing them once.

    Returns the status and values of every line.
    """
    validated = materialize(validate_lines(lines))
    accepted = validated.where("status = 'ok'").drop("status", "line_text")
    rejected = validated.where("status <> 'ok'").select(
        "file_name", "line_no", "line_text", "status"
    )
    target.overwrite_all(
        lines.sparkSession, {ACCEPTED_TABLE: accepted, QUARANTINE_TABLE: rejected}
    )
    return validated.drop("line_text")


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the most common column layout.

    ``usable`` indicates whether the file has all report columns, in any order.
    """
    file_headers = _extract_file_headers(lines).withColumn(
        "names", F.expr("split(lower(header), ',')")
    )
    layouts = file_headers.groupBy("names").agg(
        F.expr("count(*) AS files"), F.expr("min(file_name) AS first_file")
    )
    most_common_layout = layouts.agg(
        F.expr("min_by(names, struct(-files, first_file))")
    ).scalar()
    return file_headers.withColumn("usual", most_common_layout).select(
        "file_name",
        F.size("names").alias("columns_found"),
        F.expr("filled_lines - int(header <> '') AS records"),
        join_labels(F.expr("sort_array(array_except(usual, names))")).alias(
            "missing_columns"
        ),
        join_labels(F.expr("sort_array(array_except(names, usual))")).alias(
            "extra_columns"
        ),
        F.expr("names = usual AS usual_layout"),
        F.expr(f"size(array_except({_REQUIRED_COLUMNS_SQL}, names)) = 0 AS usable"),
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that holds all values of each column of each file.

    Lines with an unclosed quote or a wrong number of fields are skipped. A column is inferred as
    a string if it has no values, or if it contains an ``NA`` or a repeated header.
    """
    file_headers = _extract_file_headers(lines)
    layouts = _parse_distinct_headers(file_headers)
    column_stats = (
        _parse_records(lines, file_headers, layouts)
        .selectExpr(
            "file_name", "IF(size(fields) = size(names), fields, NULL) AS fields"
        )
        .selectExpr("file_name", "posexplode_outer(fields) AS (place, value)")
        .where("value <> ''")
        .groupBy("file_name", "place")
        .agg(
            F.bit_and(compatible_type_mask("value")).alias("fits"),
            F.count("*").alias("non_empty"),
        )
    )
    columns = file_headers.join(layouts, "layout").selectExpr(
        "file_name", "posexplode(names) AS (place, column_name)"
    )
    type_cases = " ".join(
        f"WHEN fits & {bit} > 0 THEN '{name}'" for name, bit in TYPE_BITS.items()
    )
    return columns.join(column_stats, ["file_name", "place"], "left").selectExpr(
        "file_name",
        "place + 1 AS column_position",
        "column_name",
        f"CASE {type_cases} ELSE 'string' END AS inferred_type",
        "coalesce(non_empty, 0) AS non_empty",
    )


def _extract_file_headers(lines: DataFrame) -> DataFrame:
    file_headers = lines.groupBy("file_name").agg(
        F.expr("min(line_no) AS header_no"),
        F.expr("min_by(line_text, line_no) AS header"),
        F.expr("count_if(line_text <> '') AS filled_lines"),
    )
    return materialize(file_headers.withColumn("layout", F.xxhash64("header")))


def _parse_distinct_headers(file_headers: DataFrame) -> DataFrame:
    distinct_headers = file_headers.select("layout", "header").distinct()
    return distinct_headers.withColumn(
        "names", F.transform(split_fields("header"), F.lower)
    )


def _parse_records(
    lines: DataFrame, file_headers: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Split the data lines into ``fields`` and join each to its file's layout.

    Headers are joined once per layout. Repeated per file they would compress so well that Spark
    might broadcast a table that is huge in memory.
    """
    return (
        lines.where("line_text <> ''")
        .join(file_headers.select("file_name", "header_no", "layout"), "file_name")
        .where("line_no > header_no")
        .join(layouts, "layout")
        .withColumn("fields", split_fields("line_text"))
    )

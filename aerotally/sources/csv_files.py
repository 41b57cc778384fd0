"""Readers for CSV input files.

Each file starts with a header, and every subsequent non-empty line is a record. Fields are
comma-delimited, with double quotes for quoting and a backslash to escape a quote. Empty and missing
fields are null, extra fields are ignored and whitespace is preserved. Column names are lowercased.

Fields are read as strings and cast once, so a value never depends on other records or on how they
are split across files.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from aerotally.filesystem import join_path
from aerotally.functions.csv_text import (
    TYPE_BITS,
    compatible_type_mask,
    split_record,
    try_cast_text,
)
from aerotally.sources.lines import source_file
from aerotally.workspace import cached, materialize

# A Unicode noncharacter delimiter makes Spark's CSV reader return whole lines, minus the headers.
_RAW_LINE_OPTIONS = {"header": "true", "sep": "\uffff", "quote": ""}


def read_csv_table(
    spark: SparkSession,
    base: str,
    name: str,
    layout: StructType | None = None,
    null_text: str = "",
) -> DataFrame:
    """Read the file ``name`` under ``base``. See :func:`read_csv_dataset`."""
    return read_csv_dataset(
        spark, join_path(base, escape_glob(name)), layout, null_text
    )


def read_csv_dataset(
    spark: SparkSession,
    path: str | Sequence[str],
    layout: StructType | None = None,
    null_text: str = "",
    infer: bool = True,
    file_column: str | None = None,
) -> DataFrame:
    """Read CSV files, directories or globs, inferring the schema from their headers and values.

    Columns are matched by name, so files may differ in their columns or column order. To avoid data
    loss, a column is cast only if every value is compatible, and otherwise remains a string. For
    the same reason, string columns in ``layout`` remain strings (``00123`` is a code), and its
    integer columns are never inferred as doubles. ``null_text``, such as ``NA``, is read as null.
    If ``infer`` is False, all columns remain strings. ``file_column`` names an extra column for
    each record's source file name.

    Schema inference requires an extra pass over the files.
    Use :func:`read_csv_typed` to avoid it when the schema is fixed.
    """
    paths = [path] if isinstance(path, str) else list(path)
    with cached(_profile_files(spark.read.text(paths), null_text)) as file_profiles:
        columns = _collect_column_profiles(file_profiles)
        common_header = columns[0].header if columns else []
        has_blank_lines = any(column.beside_blank_lines for column in columns)
        headers_differ = any(
            c.header != common_header or c.in_several_headers for c in columns
        )
        if has_blank_lines or headers_differ:
            file_profiles = materialize(file_profiles)

    file_id = F.xxhash64("_metadata.file_path").alias("file_id")
    lines = spark.read.schema("value string").options(**_RAW_LINE_OPTIONS).csv(paths)
    lines = lines.select(file_id, source_file().alias("file_name"), "value")
    if has_blank_lines:
        # Restore the whitespace-only lines that Spark's CSV reader skips.
        lines = lines.union(_explode_blank_lines(file_profiles))

    indices = [
        common_header.index(c.name) if c.name in common_header else -1 for c in columns
    ]
    if headers_differ:
        names = F.lit([column.name for column in columns])
        file_indices = F.transform(
            names, lambda name: F.array_position("header", name).cast("int") - 1
        )
        mismatched_files = file_profiles.where(F.col("header") != F.lit(common_header))
        lines = lines.join(
            mismatched_files.select("file_id", file_indices.alias("places")),
            "file_id",
            "left",
        )
        indices = [
            F.coalesce(F.col("places")[n], F.lit(index))
            for n, index in enumerate(indices)
        ]

    declared_types = {field.name: field.dataType for field in layout or ()}
    column_exprs = {
        column.name: _nullify_missing(F.get("fields", index), null_text).cast(
            _infer_type(column.fitting, declared_types.get(column.name))
            if infer
            else "string"
        )
        for column, index in zip(columns, indices)
    }
    if file_column:
        column_exprs[file_column] = F.col("file_name")
    records = lines.withColumn("fields", split_record("value"))
    return records.select([expr.alias(name) for name, expr in column_exprs.items()])


def read_csv_typed(spark: SparkSession, path: str, layout: StructType) -> DataFrame:
    """Read CSV files with a fixed schema in one pass, casting values with :func:`conform`.

    A header that does not match the schema fails the job so that the file is not misread.
    Whitespace-only lines are skipped.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in layout.names]
    )
    return conform(
        spark.read.csv(path, string_schema, header=True, enforceSchema=False), layout
    )


def conform(df: DataFrame, layout: StructType) -> DataFrame:
    """Cast columns to the types declared in ``layout``, leaving other columns unchanged.

    Inferred types drift between loads: a single ``5.0`` or ``NA`` leaves a column as a string.
    Values that cannot be cast to the declared type become null.
    """
    declared_types = {field.name: field.dataType for field in layout}
    return df.withColumns(
        {
            field.name: try_cast_text(
                f"string(`{field.name}`)", declared_types[field.name]
            )
            for field in df.schema
            if field.dataType != declared_types.get(field.name, field.dataType)
        }
    )


def complete(df: DataFrame, layout: StructType) -> DataFrame:
    """Apply :func:`conform` and add any missing ``layout`` columns as nulls."""
    missing_fields = [field for field in layout if field.name not in df.columns]
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    return conform(df, layout).withColumns(null_columns)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _nullify_missing(field: Column, null_text: str) -> Column:
    return F.when(~field.isin("", null_text), field)


def _profile_files(raw_lines: DataFrame, null_text: str) -> DataFrame:
    """Return each file's ``header``, per-column type bitmasks (``fitting``) and blank lines.

    The header line can only be identified after the scan. Lines are therefore counted by ``shape``
    (the compatible type mask of each field), and the header is then excluded from its group.
    The aggregation is sort-based, so only lines in a file's first split retain their text.
    """
    in_first_split = F.expr("_metadata.file_block_start = 0")
    lines = raw_lines.where("value <> ''").select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.when(in_first_split, source_file()).alias("file_name"),
        F.when(in_first_split, F.col("value")).alias("line"),
        F.expr(r"IF(value RLIKE r'^[\x00-\x20]*+\z', value, NULL) AS blank"),
        F.when(in_first_split, F.monotonically_increasing_id()).alias("place"),
        split_record("value").alias("fields"),
    )
    type_masks = F.transform(
        "fields", lambda field: compatible_type_mask(_nullify_missing(field, null_text))
    )
    mask_counts = lines.groupBy("file_id", "blank", type_masks.alias("shape")).agg(
        F.expr("count(*) AS lines"),
        F.expr("first(file_name, true) AS file_name"),
        F.expr("min(place) FILTER (WHERE blank IS NULL) AS place"),
        F.expr("min_by(line, place) AS line"),
    )
    file_profiles = mask_counts.groupBy("file_id").agg(
        F.expr("first(file_name, true) AS file_name"),
        F.expr("min(place) AS header_place"),
        F.expr("lower(min_by(line, place)) AS line"),
        F.expr("collect_list(struct(shape, lines, place, blank)) AS shapes"),
    )
    return file_profiles.withColumn("names", split_record("line")).selectExpr(
        "file_id",
        "file_name",
        # Disambiguate empty and duplicate column names by position, as Spark's CSV reader does.
        """transform(names, (name, i) -> CASE WHEN name = '' THEN concat('_c', i)
                                              WHEN array_position(names, name) <= i THEN name || i
                                              ELSE name END) AS header""",
        """aggregate(
                filter(shapes, s -> s.lines > 1 OR NOT s.place <=> header_place).shape,
                CAST(array() AS array<int>),
                (so_far, shape) -> zip_with(so_far, shape, (a, b) -> coalesce(a & b, a, b))
            ) AS fitting""",
        "filter(shapes, s -> s.blank IS NOT NULL) AS blanks",
    )


def _collect_column_profiles(file_profiles: DataFrame) -> list[Row]:
    """Collect one profile per column, ordered as in the most common ``header`` containing it."""
    return sorted(
        file_profiles.selectExpr("*", "posexplode(header) AS (place, name)")
        .groupBy("header", "place", "name")
        .agg(
            F.expr("count(*) AS files"),
            F.expr("bit_and(get(fitting, place)) AS fitting"),
            F.expr("bool_or(size(blanks) > 0) AS beside_blank_lines"),
        )
        .groupBy("name")
        .agg(
            F.expr("min(struct(-files AS rarity, header, place)) AS first"),
            F.expr("count(*) > 1 AS in_several_headers"),
            F.expr("coalesce(bit_and(fitting), 0) AS fitting"),
            F.expr("bool_or(beside_blank_lines) AS beside_blank_lines"),
        )
        .select(
            "first.*", "name", "in_several_headers", "fitting", "beside_blank_lines"
        )
        .collect()
    )


def _explode_blank_lines(file_profiles: DataFrame) -> DataFrame:
    blank_counts = file_profiles.selectExpr("file_id", "file_name", "inline(blanks)")
    return blank_counts.selectExpr(
        "file_id", "file_name", "explode(array_repeat(blank, int(lines)))"
    )


def _infer_type(type_mask: int, declared_type: DataType | None) -> str:
    if isinstance(declared_type, StringType):
        return "string"
    if isinstance(declared_type, IntegralType):
        type_mask &= ~TYPE_BITS["double"]
    narrowest_type = next(
        (name for name, bit in TYPE_BITS.items() if type_mask & bit), "string"
    )
    return "timestamp_ntz" if narrowest_type == "timestamp" else narrowest_type

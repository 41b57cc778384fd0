"""Column expressions for splitting CSV lines, parsing values and inferring types.

Fields are comma-delimited, quoted with double quotes and escaped with backslashes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, TimestampNTZType

# Possessive quantifiers avoid backtracking and deep recursion on long fields.
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_FIELD = rf'(?:[^",\\]++|\\"?+|{_QUOTED})*+'
_BALANCED_QUOTES = rf'(?s)^(?:[^"\\]++|\\"?+|{_QUOTED})*+\z'
# Matches a comma and the next field, even in malformed lines. Only a leading quote opens quoting.
_NEXT_FIELD = r'(?s),((?:"(?:[^"\\]++|\\.?)*+"?)?+[^,]*+)'

_DIGITS = r"[+-]?[0-9]++"
_NUMBER = rf"^{_DIGITS}(\.[0-9]++)?([eE]{_DIGITS})?\z"
_TIMESTAMP = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Bit flags for the candidate types in schema inference, narrowest first.
TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def split_fields(line: str) -> Column:
    """Split a CSV line into unquoted fields; return null if a quote is unclosed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"(?s)({_FIELD}),")
    )
    return F.when(~F.contains(line, F.lit('"')), F.split(line, ",")).when(
        F.rlike(line, F.lit(_BALANCED_QUOTES)), F.transform(quoted_fields, _unquote)
    )


def split_record(line: str) -> Column:
    """Split like :func:`split_fields`, but extend an unclosed quote to the end of the line."""
    quoted_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_NEXT_FIELD))
    unquoted_fields = F.when(
        F.contains(line, F.lit('"')), F.transform(quoted_fields, _unquote)
    )
    return unquoted_fields.otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\\(["\\])|"', "$1")
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_int_lenient(expr: str) -> Column:
    """Parse a 32-bit integer, allowing space padding, a sign and a ``.0`` suffix; null if invalid."""
    is_integer = rf"{expr} RLIKE r'^ *+{_DIGITS}(\.0)? *+\z'"
    return F.expr(
        f"IF({is_integer}, try_cast(substring_index({expr}, '.', 1) AS int), NULL)"
    )


def try_cast_text(expr: str, data_type: DataType) -> Column:
    """Cast a string-valued SQL expression to ``data_type``, returning null on failure.

    Numbers may have surrounding spaces, and integers may have an all-zero fractional part.
    Timestamps must use the format ``yyyy-MM-dd HH:mm:ss``.
    """
    value_expr, pattern = expr, ""
    if isinstance(data_type, IntegralType):
        value_expr = f"substring_index({expr}, '.', 1)"
        pattern = rf"^ *+{_DIGITS}(\.0*+)? *+\z"
    elif isinstance(data_type, FractionalType):
        pattern = rf"^ *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE]{_DIGITS})? *+\z"
    elif isinstance(data_type, TimestampNTZType):
        pattern = _TIMESTAMP
    return F.expr(f"IF({expr} RLIKE r'{pattern}', {value_expr}, NULL)").try_cast(
        data_type
    )


def compatible_type_mask(column: Column | str) -> Column:
    """Return the :data:`TYPE_BITS` mask of all types that can represent the untrimmed string."""
    column = F.col(column) if isinstance(column, str) else column
    double_mask = TYPE_BITS["double"]
    bigint_mask = TYPE_BITS["bigint"] | double_mask
    fits_int = (F.octet_length(column) < 10) | column.try_cast("int").isNotNull()
    integer_mask = (
        F.when(fits_int, TYPE_BITS["int"] | bigint_mask)
        .when(column.try_cast("bigint").isNotNull(), bigint_mask)
        .otherwise(double_mask)
    )
    is_timestamp = (
        column.rlike(_TIMESTAMP) & column.try_cast("timestamp_ntz").isNotNull()
    )
    return (
        F.when(column.rlike(rf"^{_DIGITS}\z"), integer_mask)
        .when(column.rlike(_NUMBER), double_mask)
        .when(is_timestamp, TYPE_BITS["timestamp"])
        .when(column.isNotNull(), 0)
    )

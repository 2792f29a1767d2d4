"""Parsers for numbers, dates and CSV fields in raw text. Results do not depend on the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    split,
    transform,
    try_to_date,
    when,
)

from tillhouse.functions.columns import ColumnOrName, as_column

_INTEGER = r"[+-]?[0-9]++"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = rf"{_MANTISSA}(?:[eE][+-]?[0-9]++)?"
# Spark's decimal cast expands exponents in full or fails the job, and treats 0e100 as an overflow. Only exponents of
# up to four digits are therefore cast. Longer ones either underflow to zero or overflow every type.
_CASTABLE_NUMBER = rf"(?![+-]?[0.]++[eE]){_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,4}})?"
_ZERO_OR_UNDERFLOW_NUMBER = rf"(?=[+-]?(?:[0.]++[eE]|[0-9.]++[eE]-)){_NUMBER}"
_DATE = r"[0-9]{4}(?:-[0-9]{1,2}+(?:-[0-9]{1,2}+(?s:[ T].*+)?)?)?"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A quoted or unquoted field and its trailing comma. Possessive quantifiers prevent backtracking on long fields.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'

_PATTERNS_BY_TYPE = {
    **dict.fromkeys(
        ("tinyint", "byte", "smallint", "short", "int", "integer", "bigint", "long"),
        _INTEGER,
    ),
    **dict.fromkeys(("float", "double"), _NUMBER),
    "date": _DATE,
}


def parse(text: ColumnOrName, data_type: str) -> Column:
    """Cast text to ``data_type``, returning null for malformed or out-of-range values.

    Surrounding whitespace is ignored and decimals are rounded half away from zero. Dates may have a single-digit
    month or day, and a trailing time component.
    """
    text = as_column(text)
    base_type = data_type.lower().split("(")[0]
    if base_type in ("decimal", "dec", "numeric"):
        text = when(_matches_with_padding(_CASTABLE_NUMBER, text), text).when(
            _matches_with_padding(_ZERO_OR_UNDERFLOW_NUMBER, text), "0"
        )
    elif base_type in _PATTERNS_BY_TYPE:
        # Validate first, because Spark's casts also ignore control characters around a value.
        text = when(_matches_with_padding(_PATTERNS_BY_TYPE[base_type], text), text)
    return text.try_cast(data_type)


def parse_or_fail(name: str, data_type: str) -> Column:
    """Like :func:`parse`, but fail the job on the first invalid value, reporting the value and its column."""
    text, parsed = col(name), parse(name, data_type)
    error_message = concat(lit(f"{name} is not a valid {data_type}: "), text)
    return when(
        text.isNotNull() & parsed.isNull(), raise_error(error_message)
    ).otherwise(parsed)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format. Return null for anything else, including padded values."""
    return when(as_column(text).rlike(_ISO_DATE), try_to_date(text))


def is_integer(text: ColumnOrName) -> Column:
    """Check whether the text consists only of an optional sign and ASCII digits."""
    return as_column(text).rlike(rf"\A{_INTEGER}\z")


def is_number(text: ColumnOrName) -> Column:
    """Check whether the entire text is a decimal number of any size, with an optional fraction and exponent."""
    return as_column(text).rlike(rf"\A{_NUMBER}\z")


def parse_csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of fields, removing quotes but preserving whitespace.

    ``from_csv`` requires the number of fields up front and does not expose the actual field count, which is needed
    to detect malformed lines.
    """
    line = as_column(line)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _matches_with_padding(pattern: str, text: Column) -> Column:
    return text.rlike(rf"\A\s*+{pattern}\s*+\z")


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)

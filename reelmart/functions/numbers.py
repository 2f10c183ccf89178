"""Exact numeric parsing and averaging.

Values are never converted to double: ids have up to 18 digits, and a mean of 201/200 must round to 1.01.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    try_divide,
    when,
    zeroifnull,
)

from reelmart.functions.text import as_column, is_missing, trim

# Allows 18 integer digits, so the cast itself rejects values of 10^18 or more.
NUMBER_TYPE = "decimal(38,20)"

_PLAIN_DIGITS_PATTERN = r"\A[0-9]{1,18}+\z"
_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_NON_SIGNIFICANT_CHARS_PATTERN = r"(?s)\A[^1-9eE]++|[eE].*+|[^0-9]"
# Keep a single nonzero sticky digit beyond the 19th decimal place. This makes the cast exact and preserves
# comparisons with shorter numbers: 5.000...01 stays above 5, 0.999...9 below 1, and -1e-30 below 0.
_TRUNCATE_DIGITS_PATTERN = r"\A([0-9]{38})0*+([1-9]?)[0-9]*+"


def _parse_general_number(text: Column) -> Column:
    """Parse decimal or scientific notation by aligning the significant digits to 19 integer places."""
    digits = regexp_replace(text, _NON_SIGNIFICANT_CHARS_PATTERN, "")
    scale = length(regexp_extract(text, r"\.([0-9]*+)", 1))
    exponent = zeroifnull(regexp_extract(text, "[eE]([-+0-9]++)", 1).try_cast("double"))
    pad_length = least(
        greatest(19 + scale - length(digits) - exponent, lit(0)), lit(38)
    ).cast("int")
    aligned = regexp_replace(
        concat(repeat(lit("0"), pad_length), digits), _TRUNCATE_DIGITS_PATTERN, "$1$2"
    )
    normalized = concat(
        when(text.rlike(r"\A[^eE-]*+-"), "-0.").otherwise("0."), aligned, lit("e19")
    )
    return when(trim(text).rlike(_NUMBER_PATTERN), normalized).try_cast(NUMBER_TYPE)


def _parse_number_as(text: Column | str, data_type: str) -> Column:
    """Parse a numeric string as `data_type`, with a fast path for the common digits-only case."""
    text = as_column(text)
    return when(text.rlike(_PLAIN_DIGITS_PATTERN), text.try_cast(data_type)).otherwise(
        _parse_general_number(text).cast(data_type)
    )


def number(text: Column | str) -> Column:
    """Parse a string such as '04', ' 4.', '.5' or '4e0' as a decimal. Return NULL if it is invalid."""
    return _parse_number_as(text, NUMBER_TYPE)


def cut(text: Column | str) -> Column:
    """Parse a numeric string as BIGINT, truncating toward zero. Return NULL if it is invalid."""
    return _parse_number_as(text, "long")


def fill_zero(text: Column | str) -> Column:
    """Parse a year or age as INT. Return 0 if it is missing, and NULL if it is invalid or overflows."""
    return when(is_missing(text), 0).otherwise(cut(text).try_cast("int"))


def format_decimal(value: Column | str) -> Column:
    """Format a decimal in plain notation without trailing zeros, such as '4' or '4.5'."""
    return regexp_replace(
        as_column(value).cast(NUMBER_TYPE).cast("string"), r"\.?0*\z", ""
    )


def trunc_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def floor_div(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding toward negative infinity. The divisor must be positive."""
    return trunc_div(dividend - pmod(dividend, divisor), divisor)


def rounded_ratio(total: Column, count: Column | str, places: int = 2) -> Column:
    """Divide a decimal by a count and round half away from zero. Return a DOUBLE, or NULL if the count is 0."""
    return F.round(try_divide(total, count), places).cast("double")

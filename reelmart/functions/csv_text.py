"""Parse CSV content stored in a string column.

Spark's CSV reader applies one schema to all files and does not expose a record's field count. Source
files each have their own header and are validated by field count, so they are split with regular
expressions. Possessive quantifiers keep matching linear and avoid stack overflows on long input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)

from reelmart.functions.text import WHITE_SPACE, as_column

_RECORD_PATTERN = r'(?!\z)((?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n))*+)(?:\r?\n|\z)'
_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:(?:"[^"]*+")++(?!")|(?!"))[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z'
)


def has_unclosed_quote(line: Column | str) -> Column:
    """Check whether a line ends inside a quoted field. A quote within an unquoted field is treated as a literal."""
    return as_column(line).contains('"') & as_column(line).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )


def split_records(text: Column | str) -> Column:
    """Split file content into records, keeping blank ones and removing line endings and the byte order mark."""
    return regexp_extract_all(
        regexp_replace(text, "\\A\ufeff", ""), lit(_RECORD_PATTERN), 1
    )


def is_blank(record: Column | str) -> Column:
    return btrim(record, lit(WHITE_SPACE)) == ""


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def split_fields(record: Column | str) -> Column:
    """Split a record into unquoted fields. An empty field becomes NULL unless it was quoted."""
    terminated = concat(as_column(record), lit(","))
    return transform(regexp_extract_all(terminated, lit(_FIELD_PATTERN), 1), _unquote)

"""Parse fields from JSON and form-encoded request bodies."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    sha1,
    size,
    split,
    struct,
    transform,
    try_url_decode,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a JSON string, or a well-formed number in value position.
_STRING_OR_NUMBER_PATTERN = (
    r'"((?:[^"\\]++|\\.)*+)"'
    r"|(?<![0-9.eE+-])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)


def _bind_and_apply(func: Callable[[Column], Column], value: Column) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def _build_struct_ddl(fields: Sequence[str]) -> str:
    return "struct<{}>".format(", ".join(f"`{field}`: string" for field in fields))


def parse_json_fields(body: Column, fields: Sequence[str]) -> Column:
    """Parse the given fields into a struct of strings. Return NULL unless the body is exactly one JSON object.

    Spark's parser reformats numbers and ignores anything after the first value. To work around this, numbers
    are quoted first, and the body is wrapped in an array that must end with a sentinel holding the body's digest.
    """
    digest = sha1(body)
    quoted = regexp_replace(body, _STRING_OR_NUMBER_PATTERN, '"$1$2"')
    wrapped = concat(lit("["), quoted, lit(',{"digest":"'), digest, lit('"}]'))
    parsed = from_json(
        wrapped,
        f"array<{_build_struct_ddl([*fields, 'digest'])}>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_object(values: Column) -> Column:
        is_single_object = (size(values) == 2) & (get(values, 1)["digest"] == digest)
        return when(is_single_object, get(values, 0).dropFields("digest"))

    return _bind_and_apply(extract_single_object, parsed)


def parse_form_fields(body: Column, fields: Sequence[str]) -> Column:
    """Parse the given fields of a URL-encoded form into a struct, keeping the first value of a repeated field."""

    def decode_pair(pair: Column) -> Column:
        parts = split(pair, "=", 2)
        value = coalesce(get(parts, 1), lit(""))
        return struct(
            try_url_decode(parts[0]).alias("name"), try_url_decode(value).alias("value")
        )

    def select_fields(pairs: Column) -> Column:
        positions = {
            field: array_position(pairs["name"], field).cast("int") for field in fields
        }
        return struct(
            *(
                get(pairs["value"], position - 1).alias(field)
                for field, position in positions.items()
            )
        )

    return _bind_and_apply(select_fields, transform(split(body, "&"), decode_pair))

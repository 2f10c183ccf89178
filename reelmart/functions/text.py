"""String helpers for missing values, whitespace and Unicode normalization."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, btrim, coalesce, col, lit, when

# Field values treated as missing. They are matched exactly, before any stripping.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Default value for a missing genre or country.
UNKNOWN = "Unknown"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Warehouse loads use `strip`, while listings and requests use `trim`; the character sets differ slightly.
STRIP_CHARS = WHITE_SPACE + "\x1c\x1d\x1e\x1f"
TRIM_CHARS = WHITE_SPACE.replace("\x85", "") + "\ufeff"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace for warehouse loads, preserving NULL."""
    return btrim(text, lit(STRIP_CHARS))


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def trim(text: Column | str) -> Column:
    """Trim leading and trailing whitespace for listings and request handling, replacing NULL with ''."""
    return or_empty(btrim(text, lit(TRIM_CHARS)))


def is_empty(text: Column | str) -> Column:
    return or_empty(text) == ""


def is_missing(text: Column | str) -> Column:
    return or_empty(text).isin(*MISSING_TOKENS)


def unless_missing(text: Column | str) -> Column:
    """Replace missing-value tokens with NULL."""
    return when(~is_missing(text), as_column(text))


def fill_unknown(text: Column | str) -> Column:
    """Replace missing values with `UNKNOWN` and strip the rest. Whitespace-only text is not missing and becomes ''."""
    return when(is_missing(text), UNKNOWN).otherwise(strip(text))


def normalize_name(name: str) -> str:
    """Normalize a header to a column name: ' Movie-ID ' becomes 'movie_id' and 'Títle' becomes 'title'."""
    decomposed = unicodedata.normalize("NFKD", name.strip(STRIP_CHARS))
    return "".join(
        "_" if char in " -" else char.lower() for char in decomposed if char.isascii()
    )


def normalize_names(names: Column | str) -> Column:
    """Apply the `normalize_name` rules to an array column. Uses Arrow because Spark has no Unicode normalization."""

    @arrow_udf("array<string>")
    def normalize_headers(headers: pa.Array) -> pa.Array:
        fields = pc.utf8_normalize(
            pc.utf8_trim(headers.values.fill_null(""), STRIP_CHARS), "NFKD"
        )
        fields = pc.replace_substring_regex(fields, r"[^\x00-\x7f]", "")
        fields = pc.ascii_lower(pc.replace_substring_regex(fields, "[ -]", "_"))
        return pa.ListArray.from_arrays(headers.offsets, fields)

    return normalize_headers(names)


def fold(text: Column | str) -> Column:
    """Normalize text for comparison: remove accents, lowercase and collapse whitespace."""

    @arrow_udf("string")
    def normalize_texts(texts: pa.Array) -> pa.Array:
        unaccented = pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFKD"), r"\pM+", ""
        )
        lowercased = pc.replace_substring(pc.utf8_lower(unaccented), "ς", "σ")
        return pc.utf8_trim(
            pc.replace_substring_regex(lowercased, f"[{WHITE_SPACE}]+", " "),
            STRIP_CHARS,
        )

    return normalize_texts(text)

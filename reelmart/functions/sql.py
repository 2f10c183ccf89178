"""DuckDB SQL equivalents of the parsing rules, used by the reference statements that queries are tested against."""

from reelmart.functions.text import MISSING_TOKENS

_STRIP_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_TRIM_PATTERN = r"[\t-\r\x{feff}\p{Z}]"

AGE_GROUP = """CASE WHEN age < 20 THEN 'under 20' WHEN age < 50 THEN (age // 10 * 10) || 's' ELSE '50+' END"""


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_STRIP_PATTERN}+|{_STRIP_PATTERN}+$', '', 'g')"


def trim(expr: str) -> str:
    return f"regexp_replace(coalesce({expr}, ''), '^{_TRIM_PATTERN}+|{_TRIM_PATTERN}+$', '', 'g')"


def is_missing(expr: str) -> str:
    return f"(coalesce({expr}, '') IN {MISSING_TOKENS})"


def number(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"TRY_CAST(regexp_extract({trim(expr)}, '^{pattern}$') AS DECIMAL(38, 20))"


def truncate_to_bigint(expr: str) -> str:
    return f"CAST(trunc({number(expr)}) AS BIGINT)"


def rounded_ratio(total: str, count: str, places: int = 2) -> str:
    """Build SQL that divides an integer by a count, rounding half away from zero in integer arithmetic."""
    factor = 10**places
    return f"(sign({total}) * ((2 * {factor} * abs({total}) + {count}) // nullif(2 * {count}, 0)))::DOUBLE / {factor}"


AVG_SCORE = rounded_ratio("sum(score)", "count(score)")
RATING_METRICS = f"{AVG_SCORE} AS avg_score, count(*) AS total_ratings"


def top_id(table: str) -> str:
    return f"(SELECT coalesce(max({truncate_to_bigint('id')}), 0) FROM {table})"

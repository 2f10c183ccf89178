"""Naive Python reference implementations of rules that SQL cannot express. They share no code with the library."""

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Container, Hashable, Iterable
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import parse_qsl

from tests.support import read_table_rows

SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)
MISSING_VALUES = {
    None,
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
}
COLUMNS = {
    "movies": ["id", "title", "genre", "year"],
    "users": ["id", "name", "age", "country"],
    "ratings": ["id", "user_id", "movie_id", "score"],
}


def trim(text: str | None) -> str:
    return (text or "").strip(SPACE.replace("\x85", "\ufeff"))


def number(text: str | None) -> Decimal | None:
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", trim(text), re.ASCII):
        return None
    value = Decimal(trim(text))
    return value if value.copy_abs() < 10**18 else None


def cut(text: str | None) -> int | None:
    return None if number(text) is None else int(number(text))


def rounded_mean(scores: list[int | None]) -> float | None:
    non_null = [score for score in scores if score is not None]
    return (
        float(
            (Decimal(sum(non_null)) / len(non_null)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )
        if non_null
        else None
    )


def fold(text: str) -> str:
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFKD", text)
        if unicodedata.category(c)[0] != "M"
    )
    return re.sub(f"[{SPACE}]+", " ", unaccented.lower().replace("ς", "σ")).strip()


def column_name(field: str | None) -> str:
    decomposed = unicodedata.normalize("NFKD", (field or "").strip())
    return re.sub("[ -]", "_", re.sub("[^\0-\x7f]", "", decomposed)).lower()


def within_one_edit(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = []
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - component
            )
        components.append(component)
    return components


def parse_csv_records(
    text: str | None, keep_blank: bool = False
) -> list[list[str | None]]:
    """Parse CSV text character by character into lists of fields. Unquoted empty fields become None."""
    text = (text or "").removeprefix("\ufeff")
    records, fields, in_quotes = [], [""], False
    for char in text if text.endswith("\n") or not text else text + "\n":
        in_quotes ^= char == '"'
        if in_quotes or char not in ",\r\n":
            fields[-1] += char
        elif char == ",":
            fields.append("")
        elif char == "\n":
            if keep_blank or ",".join(fields).strip(SPACE):
                records.append(
                    [
                        f[1:-1].replace('""', '"') if f.startswith('"') else f or None
                        for f in fields
                    ]
                )
            fields = [""]
    return records


def read_staged_records(
    data_dir: str, missing: Container = MISSING_VALUES
) -> list[tuple]:
    """Return (file_id, record_no, entity, values by column, has extra fields) for each record in the CSV drops."""
    staged = []
    for file_id, entity, text in read_table_rows(data_dir, "csv_drops"):
        header, *records = parse_csv_records(text) or [[]]
        for record_no, fields in enumerate(
            records if entity in COLUMNS else [], start=1
        ):
            raw_values = dict(
                reversed(
                    list(zip(map(column_name, header), fields + [None] * len(header)))
                )
            )
            values = {
                name: raw_values[name]
                for name in COLUMNS[entity]
                if raw_values.get(name) not in missing
            }
            staged.append(
                (file_id, record_no, entity, values, len(fields) > len(header))
            )
    return staged


def decode_body(
    route: str | None, content_type: str | None, body: str | None
) -> tuple[str, dict]:
    """Parse a request body and return its parse status and the fields its route accepts."""
    fields_by_route = {
        "/api/movies": "title genre year",
        "/api/users": "id name age country",
        "/api/ratings": "movieId user score",
    }
    if route not in fields_by_route:
        return "unknown_route", {}
    if content_type not in ("application/json", "application/x-www-form-urlencoded"):
        return "unsupported", {}
    payload = None
    if body is not None and content_type == "application/json":
        try:
            payload = json.loads(
                body, parse_int=str, parse_float=str, parse_constant=int
            )
        except ValueError:
            pass
    elif body is not None:
        payload = dict(parse_qsl(body, keep_blank_values=True))
    if not isinstance(payload, dict):
        return "malformed", {}
    fields = {name: payload.get(name) for name in fields_by_route[route].split()}
    return "ok", {
        name: json.dumps(value) if isinstance(value, bool) else value
        for name, value in fields.items()
    }


class SequentialRequestHandler:
    """Handles write requests one at a time, returning (status, reason, id, user_id) and tracking appended rows."""

    def __init__(self, data_dir: str):
        self.see(
            {
                table: [row[1:] for row in read_table_rows(data_dir, f"lake_{table}")]
                for table in COLUMNS
            }
        )
        self.appended = {table: [] for table in COLUMNS}

    def see(self, lake: dict[str, list[tuple]]) -> None:
        self.ids = {
            table: {trim(row[0]) for row in rows} for table, rows in lake.items()
        }
        self.top = {
            table: max({cut(key) for key in keys} - {None}, default=0)
            for table, keys in self.ids.items()
        }
        self.names = {trim(row[1]): trim(row[0]) for row in reversed(lake["users"])}

    def _append(self, table: str, values: list, key: int | None = None) -> int:
        key = self.top[table] + 1 if key is None else key
        self.top[table] = max(self.top[table], key)
        self.ids[table].add(str(key))
        self.appended[table].append((str(key), *(value or None for value in values)))
        if table == "users":
            self.names.setdefault(trim(values[0]), str(key))
        return key

    def movie(self, title: str | None, genre: str | None, year: str | None) -> tuple:
        if title and genre:
            return 201, None, self._append("movies", [title, genre, year]), None
        return 400, "missing_field", None, None

    def user(
        self,
        user_id: str | None,
        name: str | None,
        age: str | None,
        country: str | None,
    ) -> tuple:
        error_conditions = {
            (400, "missing_field"): not name,
            (400, "bad_id"): user_id
            and not re.fullmatch("0|[1-9][0-9]{0,17}", user_id),
            (409, "id_exists"): user_id and user_id in self.ids["users"],
        }
        for error in filter(error_conditions.get, error_conditions):
            return *error, None, None
        return (
            201,
            None,
            self._append(
                "users", [name, age, country], int(user_id) if user_id else None
            ),
            None,
        )

    def rating(
        self, movie_id: str | None, name: str | None, score: str | None
    ) -> tuple:
        error_conditions = {
            (400, "missing_field"): not movie_id or score is None,
            (400, "bad_score"): not 1 <= (number(score) or 0) <= 5,
            (404, "unknown_movie"): movie_id not in self.ids["movies"],
        }
        for error in filter(error_conditions.get, error_conditions):
            return *error, None, None
        if trim(name) and trim(name) not in self.names:
            self._append("users", [trim(name), None, None])
        user_id = self.names[trim(name)] if trim(name) else "0"
        return (
            201,
            None,
            self._append(
                "ratings", [user_id, movie_id, str(number(score).normalize())]
            ),
            user_id,
        )

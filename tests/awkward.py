"""Generates a small synthetic test dataset with frequent edge-case values and skewed keys.

The malformed CSV and JSON payloads are intentional.
"""

import json
from datetime import UTC, datetime, timedelta
from random import Random
from urllib.parse import urlencode

LARGE_INT = 999_999_999_999_999_000
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "NA",
    "NaN",
    "4d",
    "4,5",
    "0x4",
    "1e18",
    "9" * 24,
    "-3",
    "-0.5",
    "0",
    ".5",
    "5.9",
    "6",
    "4.",
    "+4",
    "04",
    "40e-1",
    " 3\r",
    "\ufeff2",
    "\x1f2",
    "4\n",
    "٣",
    "3000000000",
    "1.005",
]
EDGE_CASE_TEXTS = [
    "Alba",
    "alba",
    " Alba",
    "Alba\u3000",
    "Álba",
    "Albа",
    "Alb",
    "Albas",
    'Ba, "Ca"',
    "two\nlines",
    "cr\r",
    "back\\",
    "ΟΔΟΣ",
    "οδος",
    "\U0001f3ac",
    "～",
    "\x85x\x1f",
    "\ufeffx",
    "",
    " ",
    "NA",
    " NA",
    "Unknown",
]
START_TIME = datetime(2025, 3, 3, 23, 0, tzinfo=UTC)
REQUEST_GAPS = [
    timedelta(seconds=s)
    for s in (0, 0, 1, 10, 10.000001, 600, 1800, 1800.000001, 3600, 3600.000001)
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def keys(self, count: int) -> list[int]:
        """Generate unique, non-contiguous keys in random order, ranging from negative to beyond 32 bits."""
        return [
            key * 2**28 if key > 40 else key
            for key in self.random.sample(range(-3, count + count // 4), count)
        ]

    def hot(self, values: list) -> object:
        return values[0] if self.chance(1 / 3) else self.pick(values)

    def text(self) -> str | None:
        return self.hot([*EDGE_CASE_TEXTS, None])

    def number(self, value: int) -> str | None:
        if self.chance(0.12):
            return self.pick(EDGE_CASE_NUMBERS)
        return self.pick(["{}"] * 12 + ["0{}", " {} ", "{}.0", "{}.5"]).format(value)

    def raw_row(self, table: str, id_limit: int) -> list[str | None]:
        key = self.number(self.hot(list(range(1, id_limit))))
        if table == "ratings":
            return [
                key,
                *(
                    self.number(self.hot(list(range(1, limit))))
                    for limit in (34, 28, 6)
                ),
            ]
        year_or_age = self.number(self.pick([19, 20, 39, 50, 1999]))
        return [
            key,
            self.text(),
            *(
                [self.text(), year_or_age]
                if table == "movies"
                else [year_or_age, self.text()]
            ),
        ]

    def lake(self, table: str, count: int, id_limit: int) -> list[tuple]:
        return [
            (line_no, *self.raw_row(table, id_limit)) for line_no in self.keys(count)
        ]

    def drop(self, file_id: int) -> tuple:
        headers = {
            "movies": ["id", "title", "genre", "year"],
            "users": ["id", "name", "age", "country"],
            "ratings": ["id", "user_id", "movie_id", "score"],
        }
        table = self.pick([*headers, "ratings"])
        header_variants = (
            [name, name, name.upper(), f" {name.replace('_', '-')}\t", "ｉd"]
            for name in headers[table]
        )
        header = [self.pick(choices) for choices in header_variants]
        records = [header + self.pick([[], [], ["Observação  (2)"], [""]])]
        use_valid_rows = self.chance(0.5)
        for _ in range(self.pick([0, 1, 2, 5])):
            fields = [
                str(self.random.randrange(41, 400)),
                *(self.pick(["1", "2", " +3 ", "4"]) for _ in range(3)),
            ]
            records.append(
                fields
                if use_valid_rows
                else (self.raw_row(table, 400) + ["x"])[: self.pick([4, 4, 4, 1, 3, 5])]
            )
        line_ending = self.pick(["\n", "\r\n"])
        text = line_ending.join(
            ",".join(map(self.field, record)) for record in records
        ) + self.pick(["", line_ending])
        text = self.pick(
            [text] * 9
            + [None, "", " \n", "\ufeff" + text, line_ending + text, text + " \n\n"]
        )
        return file_id, self.pick([table] * 15 + ["lists"]), text

    def field(self, value: str | None) -> str:
        needs_quotes = value is not None and (
            self.chance(0.1) or any(char in value for char in ',"\r\n')
        )
        return '"{}"'.format(value.replace('"', '""')) if needs_quotes else value or ""

    def requests(self, count: int, generate_fields) -> list[tuple]:
        current_time, rows = START_TIME, []
        for seq in sorted(self.random.sample(range(300), count)):
            current_time += self.pick(REQUEST_GAPS) * (200 // count)
            sent_at = self.pick(
                [current_time] * 8
                + [None, current_time - self.pick(REQUEST_GAPS) * self.pick([1, 2, 30])]
            )
            values = rows[-1][2:] if rows and self.chance(0.2) else generate_fields()
            rows.append((seq * 2**26, sent_at, *values))
        return rows

    def supplied_id(self) -> str | None:
        return self.pick([None, "", *[self.number(self.random.randrange(60))] * 3])

    def name(self) -> str | None:
        return self.pick(
            [
                self.text(),
                f"new {self.random.randrange(25)}",
                f" new {self.random.randrange(25)}",
            ]
        )

    def body(self) -> tuple:
        field_names = "title genre year id name age country movieId user score TITLE digest".split()
        payload = {
            name: self.pick([self.text(), 4, 4.5, True])
            for name in self.random.sample(field_names, 7)
        }
        text = json.dumps(
            payload, ensure_ascii=self.chance(0.5), indent=self.pick([None, 1])
        )
        text = text.replace("4.5", self.pick(["4.50", "-0", "1E+2"]))
        route = self.pick(
            ["/api/movies", "/api/users", "/api/ratings"] * 5 + ["/api/movie", None]
        )
        if self.chance(0.3):
            return (
                route,
                "application/x-www-form-urlencoded",
                self.pick([urlencode(payload)] * 4 + ["", "title", None]),
            )
        malformed = [
            text[:-1],
            text + " x",
            text + "," + text,
            f"[{text}]",
            text + ',{"digest":""}]',
            "null",
            "",
            None,
        ]
        malformed += [
            "{'id': 1}",
            '{"id": 01}',
            '{"id": NaN}',
            '{"id": 1,}',
            "{1: 2}",
            '{"id": 1.}',
            '{"id": -}',
        ]
        return (
            route,
            self.pick(["application/json"] * 12 + ["text/plain", None]),
            self.pick([text] * 15 + malformed),
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    gen = _EdgeCaseGenerator(seed)
    movie_ids, user_ids = gen.keys(36), gen.keys(70)
    drops = [gen.drop(file_id) for file_id in gen.keys(70)]
    rating_movie_ids = [*movie_ids[:3] * 6, *movie_ids[:30], None, 7777]
    rating_user_ids = [*user_ids[:60], None, 7777]
    return {
        "lake_movies": gen.lake("movies", 60, 25),
        "lake_users": [
            row for row in gen.lake("users", 70, 30) if row[1] != "3000000000"
        ],
        "lake_ratings": [
            *gen.lake("ratings", 400, 500),
            (2**40, str(LARGE_INT), "1", "1", str(LARGE_INT // 2)),
        ],
        "csv_drops": [
            *drops,
            *((2**50 + index, *drops[index % 3][1:]) for index in range(9)),
        ],
        "dw_movies": [
            (
                key,
                gen.hot(EDGE_CASE_TEXTS),
                gen.text(),
                gen.hot([1999, 2000, 2009, 0, -5, None, 2**31 - 1]),
            )
            for key in movie_ids
        ],
        "dw_users": [
            (
                key,
                gen.hot(EDGE_CASE_TEXTS),
                gen.pick([None, -1, 0, 19, 20, 29, 30, 40, 49, 50, 1987]),
                gen.text(),
            )
            for key in user_ids
        ],
        "dw_ratings": [
            (
                key,
                gen.hot(rating_user_ids),
                gen.hot(rating_movie_ids),
                gen.pick([None, -2, 0, 1, 2, 3, 4, 4, 5, 5, 5, 512]),
            )
            for key in gen.keys(1100)
        ],
        "movie_requests": gen.requests(
            40, lambda: (gen.text(), gen.text(), gen.number(1999))
        ),
        "user_requests": gen.requests(
            100, lambda: (gen.supplied_id(), gen.name(), gen.text(), None)
        ),
        "rating_requests": gen.requests(
            200,
            lambda: (
                gen.number(gen.hot(list(range(1, 45)))),
                gen.name(),
                gen.number(gen.hot([4, 1, 5])),
            ),
        ),
        "request_bodies": gen.requests(200, gen.body),
    }

"""Small corpora for the tests. All of their words, insults and benchmark items are made up."""

import os
import re
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmart.llm.tokenizer import DEFAULT_FILE
from tests.support import create_df

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu za él üb".split()
VOCABULARY = [
    a + b + c
    for a in ["", *_SYLLABLES[:6]]
    for b in ["", *_SYLLABLES]
    for c in _SYLLABLES
]
INSULTS = ("grobnik", "snarfle", "wuzzock")

# Output and intermediate column names used by the operators, plus two names that require quoting.
CLASHING_NAMES = """score spans length piece ids offset shard slot position _slice _salt row key hash given first
    identity fingerprint component rows count label words lines n_words findings found digest statistics
    symbols draw kept a.b `c`""".split()


def prose(seed: object, words: int) -> str:
    rng = Random(str(seed))
    sampled_words = rng.choices(
        VOCABULARY, [1 / (rank + 3) for rank in range(len(VOCABULARY))], k=words
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1])[0]
        for word in sampled_words
    ).strip()


# Covers NULL, empty, whitespace-only and non-Latin text, a very long document and word, duplicate rows and NULL IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "TWO\twords"),
    (
        6,
        "ÉÀ İstanbul ΣΟΦΟΣ no\xa0break wide　space \x1c\x85 日本語 😀😀 é \0 <|endoftext|> it's  #1 | $5",
    ),
    (7, prose("long", 60_000)),
    (8, "x" * 30_000),
    (9, prose("twice", 40)),
    (9, prose("twice", 40)),
    (9, prose("same id", 40)),
    (None, prose("no id", 30)),
    (None, prose("no id", 30)),
    (None, None),
    (-(2**63), prose("lowest", 25)),
    (2**63 - 1, "line\nline\n\n \nline\r\nother " * 9),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text, lang, source), plus a column per name in CLASHING_NAMES."""
    df = create_df(
        spark, "doc_id long, text string, lang string, source string", rows
    ).repartition(3)
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenizer_file(name: str = DEFAULT_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _load_reference_tokenizer(name: str) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_text(text: str | None, name: str = DEFAULT_FILE) -> list[int]:
    return (
        _load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def insulting(seed: object, words: int) -> str:
    rng = Random(str(seed))
    tokens = prose(seed, words).split(" ")
    for insult in rng.choices(INSULTS, k=3):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def junk(seed: int, words: int) -> str:
    tokens = prose(seed, words).split()
    return [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(tokens[:5] * 20),
        "### ".join(tokens),
    ][seed % 4]


def write_corpus(
    output_dir: Path,
    docs: Iterable[Sequence],
    labels: Iterable[Sequence],
    benchmark_items: Iterable[Sequence],
) -> str:
    """Write (doc_id, text), (doc_id, quality, toxic) and (item_id, text) rows to a corpus directory as Parquet."""
    tables = {
        "documents": (
            docs,
            {
                "doc_id": pa.int64(),
                "text": pa.string(),
                "lang": pa.string(),
                "source": pa.string(),
            },
        ),
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (benchmark_items, {"item_id": pa.int64(), "text": pa.string()}),
    }
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, (rows, columns) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_corpus_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )

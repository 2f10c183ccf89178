"""Pack tokenized documents into sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so packing is planned from the corpus length histogram, which has one
entry per possible length. The plan is a short list of bin patterns with repeat counts, and is equivalent to
packing all pieces bin by bin on one machine. Spark then ranks the pieces and assigns them to slots.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from reelmart.llm.batches import (
    concat_binary_by_offsets,
    lengths_to_offsets,
    iter_row_chunks,
    share,
)
from reelmart.llm.columns import doc_id, whole_text
from reelmart.llm.tokenizer import TOKENIZE_CHUNK_BYTES, Tokenizer
from reelmart.operators.ordering import POSITION, with_global_position
from reelmart.sources.scratch import with_row_keys


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: Tokenizer, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents into one row per piece: doc_id, piece, start, length and `ids` as little-endian uint32.

    `eos_id` is appended to every document, so an empty or NULL text yields one token. Only documents longer than
    `max_length` are split, with the remainder going in the first piece.
    """
    broadcast = share(documents.sparkSession, tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, size=TOKENIZE_CHUNK_BYTES):
            ids, pieces = broadcast.value.pieces(chunk["text"], max_length, eos_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(pieces["text"]),
                    "piece": pieces["piece"].astype(np.int32),
                    "start": pieces["start"],
                    "length": pieces["length"],
                    "ids": concat_binary_by_offsets(
                        ids.astype("<u4", copy=False),
                        lengths_to_offsets(pieces["length"]),
                    ),
                }
            )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return documents.select(doc_id(), whole_text()).mapInArrow(
        tokenize_partition, schema
    )


def _greedy_fill(unpacked: np.ndarray, capacity: int) -> Counter[int]:
    """Fill one bin by repeatedly taking the longest piece that fits, and return its piece counts by length."""
    pattern = Counter()
    free_space = capacity
    max_length = capacity
    while (
        candidates := np.flatnonzero(unpacked[: min(free_space, max_length) + 1])
    ).size:
        length = int(candidates[-1])
        pattern[length] = min(int(unpacked[length]), free_space // length)
        free_space = free_space - length * pattern[length]
        max_length = length - 1
    return pattern


def _find_best_fit_pair(unpacked: np.ndarray, gap: int) -> tuple[int, int]:
    """Return the two lengths with the largest sum that fits `gap`, or (0, 0). Ties go to the most balanced pair."""
    lengths = np.flatnonzero(unpacked[:gap])
    upper_bounds = np.minimum(gap - lengths, lengths - (unpacked[lengths] < 2))
    paired_lengths = np.append(0, lengths)[
        np.searchsorted(lengths, upper_bounds, side="right")
    ]
    if not paired_lengths.any():
        return 0, 0
    best = np.argmax(np.where(paired_lengths > 0, lengths + paired_lengths, 0))
    return int(lengths[best]), int(paired_lengths[best])


def best_two_fit(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each bin pattern (piece counts by length) with the number of consecutive bins that use it.

    Each bin is filled greedily. If it holds multiple pieces, the smallest is swapped for the best-fitting pair of
    unpacked pieces, provided the swap leaves less unused space.
    """
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"pieces must have lengths from 1 to {capacity}")
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(histogram)] = list(histogram.values())
    while pattern := _greedy_fill(unpacked, capacity):
        remaining, smallest, evicted = unpacked.copy(), min(pattern), None
        remaining[list(pattern)] -= list(pattern.values())
        pair = _find_best_fit_pair(
            remaining,
            capacity
            - sum(length * count for length, count in pattern.items())
            + smallest,
        )
        if pattern.total() > 1 and sum(pair) > smallest:
            pattern, evicted = pattern - Counter([smallest]) + Counter(pair), smallest
        repeats = min(
            (int(unpacked[length]) - (length == evicted)) // count
            for length, count in pattern.items()
        )
        unpacked[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, repeats


def _plan_slot_runs(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Return one row per pattern and length: (length, first sequence id, first offset, slots per bin, bin count)."""
    runs, sequence_id = [], 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            runs.append((length, sequence_id, offset, count, repeats))
            offset += length * count
        sequence_id += repeats
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, max_length: int = 2048) -> DataFrame:
    """Assign each piece (doc_id, piece, length and any payload) a dense `sequence_id` and an `offset` within it.

    Pieces of equal length are assigned to slots in order of a hash of their ids, so adjacent pieces are unrelated.
    Only ids and lengths are sorted, and a dominant length spans multiple sorted partitions rather than causing skew.
    """
    keyed = with_row_keys(pieces.select(struct("*").alias("given")), "key")
    histogram = dict(keyed.groupBy("given.length").count().collect())
    runs = _plan_slot_runs(histogram, max_length)
    first_positions = 1 + lengths_to_offsets(runs[:, 3] * runs[:, 4])

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = batch[POSITION].to_numpy()
            run_idx = np.searchsorted(first_positions, positions, side="right") - 1
            length, sequence_id, offset, slots_per_bin, _ = runs[run_idx].T
            bin_idx, slot_idx = np.divmod(
                positions - first_positions[run_idx], slots_per_bin
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "sequence_id": sequence_id + bin_idx,
                    "offset": offset + slot_idx * length,
                }
            )

    lengths = keyed.select(
        "key", "given.length", xxhash64("given.doc_id", "given.piece").alias("draw")
    )
    ranked = with_global_position(lengths, "length", "draw", "key").select(
        "key", POSITION
    )
    slots = ranked.mapInArrow(
        assign_slots, "key BIGINT, sequence_id BIGINT, offset BIGINT"
    )
    payload = [
        col("given")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return keyed.join(slots, "key").select(*payload, "sequence_id", "offset")


def pack_documents(
    documents: DataFrame, tokenizer: Tokenizer, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents with `tokenize_into_pieces` and pack the pieces. Duplicate rows and NULL ids are kept."""
    return pack_pieces(
        tokenize_into_pieces(documents, tokenizer, max_length, eos_id), max_length
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated `ids` and the ordered `doc_ids` and `lengths` of its pieces."""
    members = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("members")
    ids = aggregate(
        "members.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = (
        packed.groupBy("sequence_id")
        .agg(members)
        .select("sequence_id", ids, "members.doc_id", "members.length")
    )
    return sequences.toDF("sequence_id", "ids", "doc_ids", "lengths")

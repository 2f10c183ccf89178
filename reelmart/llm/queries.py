"""Queries that run each corpus operator with production parameters over all documents in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from reelmart.llm import corpus, quality_rules
from reelmart.llm.columns import doc_id
from reelmart.llm.corpus import read_documents, read_table
from reelmart.llm.decontamination import extract_benchmark_windows, find_contamination
from reelmart.llm.labels import in_fold
from reelmart.llm.language_model import fit_language_model, score_documents
from reelmart.llm.packing import pack_pieces, tokenize_into_pieces
from reelmart.llm.quality_classifier import measure_documents, score_quality
from reelmart.llm.sharding import assign_shards, compute_shard_id, stable_key_hash
from reelmart.llm.simhash import near_duplicate_groups
from reelmart.llm.token_matrices import build_token_matrices, write_token_matrices
from reelmart.llm.tokenizer import Tokenizer
from reelmart.llm.toxicity import score_toxicity
from reelmart.sources.scratch import materialize, new_scratch_path

NUM_SHARDS = 40


def _prediction_columns(holdout: tuple[int, int]) -> list[Column | str]:
    predicted = (col("score") >= 0.5).cast("int")
    return [
        "doc_id",
        in_fold(*holdout).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _build_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_rules.write_ledger(
        read_documents(spark, data_dir), new_scratch_path(spark, "ledger")
    )


def packed_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training batches (16 x 2,048 token ids, with positions and segment ends) to Parquet and return them."""
    matrices = build_token_matrices(read_documents(spark, data_dir), Tokenizer())
    return write_token_matrices(matrices, new_scratch_path(spark, "matrices"))


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic span offsets. A fifth of the labels is held out."""
    scored_df = score_toxicity(
        read_documents(spark, data_dir), corpus.toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        *_prediction_columns(corpus.TOXICITY_HOLDOUT),
        "n_words",
        "expected_toxic_words",
        "spans",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its connected component.

    Edges connect fingerprints within a Hamming distance of three.
    """
    groups_df = near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum replacing its ids."""
    pieces_df = tokenize_into_pieces(read_documents(spark, data_dir), Tokenizer())
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram model and a hidden Markov model.

    A tenth of the documents is held out.
    """
    documents = read_documents(spark, data_dir)
    held_out = in_fold(*corpus.LANGUAGE_HOLDOUT)
    model = fit_language_model(documents.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and failure bits, with its results under the basic and current policies."""
    basic_df = quality_rules.apply_policy(
        _build_rule_ledger(spark, data_dir), quality_rules.BASIC_POLICY
    )
    return quality_rules.apply_policy(
        basic_df.withColumn("base_failed", ~col("kept"))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "n_lines",
            "n_shouted_words",
            "n_stutters",
            "failure_bits",
            "policy",
            "failed_rules",
        ),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy version and rule, count the documents and words removed by that rule alone."""
    return quality_rules.compute_rule_ablations(_build_rule_ledger(spark, data_dir))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 40 shards and return each document's size, shard and slot, plus its shard after resharding to 41.

    The size includes a 16-byte header.
    """
    text = coalesce(col("text").cast("binary"), lit(b""))
    sharded_df = assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    return sharded_df.select(
        doc_id(),
        (length(text).cast("bigint") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        compute_shard_id(stable_key_hash(sharded_df, "doc_id"), NUM_SHARDS + 1).alias(
            "grown_shard"
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 10-gram overlap with the benchmark: the matched word count, item ids and spans."""
    windows = extract_benchmark_windows(read_table(spark, data_dir, "benchmark"))
    return find_contamination(read_documents(spark, data_dir), windows).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "item_ids",
        "spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A third of the labels is held out."""
    features_df = materialize(measure_documents(read_documents(spark, data_dir)))
    scored_df = score_quality(
        features_df, corpus.fit_quality_discriminant(features_df, data_dir)
    )
    return scored_df.select(*_prediction_columns(corpus.QUALITY_HOLDOUT))

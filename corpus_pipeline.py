"""Pipeline that turns raw documents into packed training sequences.

Quality and toxicity filters run first, so deduplication never drops a good copy in favour of one that is filtered
out later. The pipeline then keeps one document per near-duplicate cluster, removes documents that overlap the
benchmark, and tokenizes and packs the rest. The classifiers are trained on the corpus folder's labelled documents,
so their predictions do not depend on stage order. Filters preserve their input columns, and empty input produces
empty output. See `reelmart.llm` for how NULLs, empty texts and duplicate rows are handled.

    spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER [--progress FOLDER]
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from reelmart.llm.corpus import quality_model, read_table, toxicity_model
from reelmart.llm.decontamination import extract_benchmark_windows, drop_contaminated
from reelmart.llm.packing import pack_documents
from reelmart.llm.quality_classifier import drop_low_quality
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.llm.staged_runs import StagedRun
from reelmart.llm.tokenizer import Tokenizer
from reelmart.llm.toxicity import drop_toxic
from reelmart.session import build_session
from reelmart.sources.files import Folder, create_writer
from reelmart.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quadratic discriminant rates at least as likely to be high quality as low quality."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which the tagger detects a toxic span."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (word-trigram SimHash, Hamming distance <= 3)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark."""
    return drop_contaminated(
        docs, extract_benchmark_windows(read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Return one row per piece with its position, token ids and checksum."""
    return pack_documents(docs, Tokenizer()).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus folder. Each stage reads the Parquet output of the previous one."""
    return StagedRun(spark, new_scratch_path(spark, "pipeline")).apply(STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write the packed pieces and show each stage's input and output row counts."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "corpus",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--progress",
        help="a folder that keeps each stage's table, so that a stopped run can resume",
    )
    options = parser.parse_args(argv)
    spark = build_session()
    if Folder(spark, options.output).exists():
        parser.error(f"{options.output} exists already")
    staged_run = StagedRun(
        spark, options.progress or new_scratch_path(spark, "pipeline")
    )
    create_writer(staged_run.apply(STAGES, options.corpus)).parquet(options.output)
    staged_run.report().show(truncate=False)


if __name__ == "__main__":
    main()

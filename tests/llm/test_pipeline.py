import numpy as np
import pytest

import corpus_pipeline
from reelmart.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    insulting,
    junk,
    prose,
    encode_text,
    write_corpus,
)
from tests.support import collect_rows

BENCHMARK_ITEM = prose("benchmark item", 25)
CLEAN_DOCS = [(doc_id, prose(doc_id, 60 + 7 * doc_id)) for doc_id in range(150)]
BAD_DOCS_BY_STAGE = {
    "quality_classifier": [
        (doc_id, junk(doc_id, 60 + 20 * (doc_id % 50))) for doc_id in range(200, 260)
    ],
    "toxicity": [(doc_id, insulting(doc_id, 90)) for doc_id in range(300, 350)],
    "simhash_near_dedup": [
        (400, CLEAN_DOCS[3][1]),
        (401, CLEAN_DOCS[149][1] + " ba"),
        (402, CLEAN_DOCS[5][1].replace(" ", "  ")),
    ],
    "benchmark_decontamination": [(500, f"{prose(500, 300)} {BENCHMARK_ITEM}")],
}


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    labels = [(doc_id, 1, 0) for doc_id, _ in CLEAN_DOCS]
    labels += [(doc_id, 0, 0) for doc_id, _ in BAD_DOCS_BY_STAGE["quality_classifier"]]
    labels += [(doc_id, 1, 1) for doc_id, _ in BAD_DOCS_BY_STAGE["toxicity"]]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        sum(BAD_DOCS_BY_STAGE.values(), CLEAN_DOCS),
        labels,
        [(1, BENCHMARK_ITEM)],
    )


def test_each_filter_stage_drops_only_its_target_documents(spark, planted):
    docs_df = input_df = documents(spark, sum(BAD_DOCS_BY_STAGE.values(), CLEAN_DOCS))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows_before, docs_df = set(collect_rows(docs_df)), materialize(
            stage(spark, docs_df, planted)
        )
        assert docs_df.columns == input_df.columns
        assert {row[:2] for row in rows_before ^ set(collect_rows(docs_df))} == set(
            BAD_DOCS_BY_STAGE[name]
        )


def test_packed_output_matches_clean_document_tokens(spark, planted):
    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, planted).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert tokens_by_doc == {
        doc_id: [*encode_text(text), 0] for doc_id, text in CLEAN_DOCS
    }


def test_cli_reports_stage_counts_and_rejects_existing_output(
    spark, planted, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[3:4])
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    argv = [planted, str(tmp_path / "clean"), "--progress", str(tmp_path / "progress")]
    corpus_pipeline.main(argv)
    assert "|benchmark_decontamination|264|263|" in capsys.readouterr().out.replace(
        " ", ""
    )
    assert spark.read.parquet(str(tmp_path / "clean")).count() == 263
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)


def test_pipeline_handles_edge_case_and_empty_corpora(spark, odd_corpus, empty_corpus):
    first_pieces = collect_rows(
        corpus_pipeline.run(spark, odd_corpus).filter("piece = 0").select("ids")
    )
    assert len(first_pieces) == len(set(first_pieces)) > 0
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()

import pytest

from reelmart.llm import corpus
from reelmart.llm.language_model import fit_language_model, score_documents
from reelmart.llm.quality_classifier import measure_documents, score_quality
from reelmart.llm.saved_models import load_model, save_model
from reelmart.llm.toxicity import score_toxicity
from reelmart.sources.scratch import scratch_scope
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    insulting,
    junk,
    prose,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows

TEXTS = [
    (doc_id, [junk, insulting, prose, prose][doc_id % 4](doc_id + doc_id // 4, 50))
    for doc_id in range(200)
]


def _train_language_model(spark, data_dir):
    return fit_language_model(
        corpus.read_documents(spark, data_dir), first_pass_steps=1
    )


def _score_quality(texts, model):
    return score_quality(measure_documents(texts), model)


@pytest.fixture(scope="module")
def labelled(tmp_path_factory):
    labels = [
        (doc_id, int(doc_id % 4 > 0), int(doc_id % 4 == 1)) for doc_id, _ in TEXTS
    ]
    return write_corpus(tmp_path_factory.mktemp("labelled"), TEXTS, labels, [])


@pytest.mark.parametrize("training", ["labelled", "empty_corpus"])
@pytest.mark.parametrize(
    ("fit", "score"),
    [
        (corpus.quality_model, _score_quality),
        (corpus.toxicity_model, score_toxicity),
        (_train_language_model, score_documents),
    ],
)
def test_reloaded_model_gives_same_scores_after_scratch_cleanup(
    spark, request, tmp_path, training, fit, score
):
    docs_df = documents(spark, EDGE_CASE_ROWS + TEXTS[:8])
    with scratch_scope(spark):
        model = fit(spark, request.getfixturevalue(training))
        save_model(spark, model, str(tmp_path))
        expected = collect_rows(score(docs_df, model))
    assert_same_rows(score(docs_df, load_model(spark, str(tmp_path))), expected)
    with pytest.raises(FileExistsError):
        save_model(spark, model, str(tmp_path))


def test_load_model_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))

"""Save/load round-trip tests for models and indexes. All abusive text is synthetic."""

import numpy as np
import pytest

from crowdlens.llm.language_model import HiddenMarkovModel, train_language_model
from crowdlens.llm.neighbours import PostingIndex, build_index
from crowdlens.llm.toxicity import ToxicityModel, train_toxicity_model
from tests.llm.support import collect_by_id, random_text


@pytest.mark.parametrize(
    "training", [[], [random_text(50, 0), random_text(20, 0), "ñandú", None]]
)
def test_language_model_round_trip(spark, corpus, tmp_path, training):
    model = train_language_model(
        corpus(training), states=2, rounds=1, own_symbols=5, lexicon_words=10
    )
    model.save(spark, str(tmp_path))
    docs = corpus([random_text(60, 0), "ñandú unseen", None])
    loaded = HiddenMarkovModel.load(spark, str(tmp_path))
    columns = "n_known", "base_score", "score"
    assert collect_by_id(loaded.score(docs), *columns) == collect_by_id(
        model.score(docs), *columns
    )
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1), (2, 0)]])
def test_toxicity_model_round_trip(spark, corpus, table, tmp_path, labels):
    docs = corpus(["you stupid snarfle", "snarfle off, moron", "good morning", None])
    model = train_toxicity_model(
        docs, table(labels, "doc_id bigint, toxic int"), tree_count=2
    )
    model.save(spark, str(tmp_path))
    loaded = ToxicityModel.load(spark, str(tmp_path))
    assert loaded.lexicon.terms == model.lexicon.terms
    assert collect_by_id(loaded.score(docs), "score") == collect_by_id(
        model.score(docs), "score"
    )


@pytest.mark.parametrize("size", [0, 60])
def test_posting_index_round_trip(spark, table, tmp_path, size):
    points = np.random.default_rng(0).standard_normal((size, 4)).astype(np.float32)
    df = table(list(enumerate(points.tolist())), "id bigint, vector array<float>")
    original = build_index(df)
    original.save(spark, str(tmp_path))
    loaded = PostingIndex.load(spark, str(tmp_path))
    before, after = (
        sorted(index.search(df, 3).neighbours.collect()) for index in (original, loaded)
    )
    assert before == after and len(after) == 3 * size


@pytest.mark.parametrize("kind", [HiddenMarkovModel, ToxicityModel, PostingIndex])
def test_load_rejects_partially_written_directory(spark, tmp_path, kind):
    (tmp_path / "first_table").mkdir()
    with pytest.raises(FileNotFoundError, match="completely"):
        kind.load(spark, str(tmp_path))

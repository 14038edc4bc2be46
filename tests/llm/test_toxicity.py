"""Test toxicity features on obfuscated text and model quality on held-out labels. All abusive text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from crowdlens.llm import queries
from crowdlens.llm.kernels import tone
from crowdlens.llm.toxicity import train_toxicity_model
from tests.llm.support import collect_by_id, random_text
from tests.support import compute_pairwise_auc

LABELS_SCHEMA = "doc_id bigint, toxic int"
SLURS = ["gorbling", "snarfle", "blatherskite", "ouaouaron"]


def extract_features(*texts):
    lexicon = tone.Lexicon(pa.array(["snarfle", "gorb "]), np.array([2.0, 3.0]))
    rows = tone.features(pa.array(texts), lexicon)["features"].to_pylist()
    return [dict(zip(tone.FEATURES, row, strict=True)) for row in rows]


def test_features():
    empty, shouted, obfuscated, learned, no_pronoun = extract_features(
        "",
        "YOU are an IDIOT!!",
        "what a st.u.p1d m0r0n",
        "Snarfle, gorbled you",
        "idiot",
    )
    assert set(empty.values()) == {0}
    assert (shouted["insult_density"], shouted["second_person_proximity"]) == (
        1 / 4,
        1 / 3,
    )
    assert (
        shouted["capital_rate"],
        shouted["shouted_word_rate"],
        shouted["exclamation_rate"],
    ) == (8 / 13, 0.5, 0.5)
    assert (
        obfuscated["insults"],
        obfuscated["obfuscated_abuse"],
        obfuscated["obfuscation_rate"],
    ) == (2, 2, 0.5)
    assert (
        learned["learned_word_weight"],
        learned["learned_stem_weight"],
        learned["abusive_words"],
    ) == (2, 3, 2)
    assert no_pronoun["second_person_proximity"] == 0


def test_learns_unknown_slurs_from_bounded_sample(corpus, table):
    rng = random.Random(0)
    is_toxic = [doc_id % 7 == 0 for doc_id in range(700)]
    texts = [
        " ".join([random_text(40, n), *rng.sample(SLURS, 2 * toxic)])
        for n, toxic in enumerate(is_toxic)
    ]
    labels = [
        *((n, int(toxic)) for n, toxic in enumerate(is_toxic[:500])),
        (1, None),
        (None, 1),
        (2, 7),
        (0, 1),
    ]
    model = train_toxicity_model(
        corpus(texts), table(labels, LABELS_SCHEMA), max_examples=300, tree_count=3
    )
    assert {term.strip() for term in model.lexicon.terms.to_pylist()} <= {
        *SLURS,
        *(slur[:4] for slur in SLURS),
    }

    long_text = random_text(60_000, 1)
    scores = collect_by_id(
        model.score(
            corpus([*texts[500:], None, "", long_text, f"{long_text} snarfle gorbling"])
        ),
        "score",
    )
    assert [scores[doc_id] >= 0.5 for doc_id in range(204)] == [
        *is_toxic[500:],
        False,
        False,
        False,
        True,
    ]
    assert scores[200] == scores[201]


def test_lexicon_retains_less_frequent_slurs_with_sufficient_support(corpus, table):
    slurs_per_doc = [SLURS] * 4 + [SLURS[:2]] * 4 + [[]] * 8
    texts = [
        " ".join([random_text(10, doc_id), *slurs])
        for doc_id, slurs in enumerate(slurs_per_doc)
    ]
    labels = [(doc_id, int(bool(slurs))) for doc_id, slurs in enumerate(slurs_per_doc)]
    model = train_toxicity_model(
        corpus(texts), table(labels, LABELS_SCHEMA), tree_count=1
    )
    assert set(model.lexicon.terms.to_pylist()) == {
        *SLURS,
        *(f"{slur[:4]} " for slur in SLURS),
    }


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, None)]])
def test_falls_back_to_builtin_word_list_when_class_is_missing(
    corpus, table, caplog, labels
):
    docs = corpus(["take out the trash", None, "you stupid moron"])
    assert set(
        collect_by_id(
            train_toxicity_model(docs, table(labels, LABELS_SCHEMA)).remove_toxic(docs),
            "text",
        )
    ) == {0, 1}
    assert "both classes" in caplog.text


def test_fits_with_two_examples(corpus, table):
    docs = corpus(["you stupid moron", "good morning"])
    model = train_toxicity_model(
        docs, table([(0, 1), (1, 0)], LABELS_SCHEMA), tree_count=2
    )
    assert collect_by_id(model.score(docs), "score") == {0: 1, 1: 0}


def test_toxicity_scores_are_accurate_and_calibrated_on_held_out_labels(
    spark, data_root
):
    data_dir = data_root / "sf0.1"
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    scored = (
        queries.toxicity_scores(spark, str(data_dir))
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    holdout = scored[scored.held_out & scored.toxic.notna()]
    assert compute_pairwise_auc(holdout.toxic, holdout.score) > 0.97
    assert (holdout.predicted == holdout.toxic).mean() > 0.98
    assert holdout.score.mean() == pytest.approx(holdout.toxic.mean(), abs=0.015)

"""Tests that licences are detected anywhere in a document and that pruning preserves all matches."""

import random
import textwrap
from itertools import pairwise

import pytest

from crowdlens.llm import queries
from crowdlens.llm.licence_templates import FULL_TEXTS, TEMPLATES
from crowdlens.llm.licences import read_templates, scan_licences
from tests.llm.support import collect_by_id, random_text
from tests.support import get_executed_plan


def dice(left, right):
    left_bigrams, right_bigrams = (
        set(pairwise(text.split())) for text in (left, right)
    )
    return (
        2
        * len(left_bigrams & right_bigrams)
        / max(len(left_bigrams) + len(right_bigrams), 1)
    )


def max_dice_score(text, template):
    words = text.split()
    window_size = len(template.split())
    windows = [
        " ".join(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]
    return max(dice(passage, template) for passage in [text, *windows])


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruned_scan_matches_brute_force(corpus, threshold):
    rng = random.Random(0)
    words = random_text(30, 0).split()
    templates = [
        (f"L{i:02}", " ".join(rng.choices(words, k=rng.randint(1, 25))))
        for i in range(25)
    ]
    texts = []
    for _, template in templates * 20:
        sampled_words = [word for word in template.split() if rng.random() < 0.95][
            rng.randint(0, 3) :
        ]
        texts.append(
            " ".join(sampled_words + rng.choices(words, k=rng.choice([0, 0, 1, 4, 12])))
        )
    actual = collect_by_id(
        scan_licences(corpus(texts), templates=templates, threshold=threshold),
        "licence",
        "dice",
    )
    for doc_id, text in enumerate(texts):
        neg_score, licence = min(
            (-max_dice_score(text, template), name) for name, template in templates
        )
        assert actual[doc_id] == (
            (licence, -neg_score) if -neg_score >= threshold else (None, None)
        )


def test_every_template_matches_its_own_licence(corpus):
    actual = collect_by_id(
        scan_licences(corpus([template for _, template in TEMPLATES])),
        "licence",
        "dice",
    )
    assert actual == {
        doc_id: (licence, 1.0) for doc_id, (licence, _) in enumerate(TEMPLATES)
    }


def test_detects_licences_inside_longer_texts(corpus):
    header = textwrap.indent(
        FULL_TEXTS["MIT"].replace("AUTHORS", "MAKERS"), " * ", lambda line: True
    )
    texts = [
        f"{random_text(300, 1)}\n/*{header} */\n{random_text(300, 2)}",
        f"{random_text(50_000, 3)}. RELEASED under the ISC licence! {random_text(9, 4)}.\nAll rights reserved.",
        f"{random_text(20, 5)} the license plate was under the car",
        *(None, "", "License"),
    ]
    actual = collect_by_id(scan_licences(corpus(texts)), "matches")
    licences = [
        [match.licence for match in actual[doc_id]] for doc_id in range(len(texts))
    ]
    assert licences == [["MIT"], ["All-Rights-Reserved", "ISC"], [], [], [], []]
    assert 0.9 < actual[0][0].dice < 1


def test_detects_embedded_templates_without_matching_similar_licences(corpus):
    texts = [
        " ".join([random_text(50, 1), *template.split(), random_text(50, 2)]).replace(
            ". ", " "
        )
        for _, template in TEMPLATES
    ]
    actual = collect_by_id(scan_licences(corpus(texts)), "matches")
    assert actual == {
        doc_id: [(licence, 1.0)] for doc_id, (licence, _) in enumerate(TEMPLATES)
    }


def test_detects_notices_inside_sentences(corpus):
    expected = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Ours is licensed under the GNU GPL v3 and theirs released under the GNU GPL v2 only": [
            "GPL-2.0",
            "GPL-3.0",
        ],
        f"{random_text(20, 1)} released under the\nISC licence {random_text(20, 2)}": [
            "ISC"
        ],
        "The money was distributed under the terms of the will": [],
    }
    actual = collect_by_id(scan_licences(corpus(expected)), "matches")
    assert [
        [match.licence for match in actual[doc_id]] for doc_id in range(len(expected))
    ] == list(expected.values())


def test_detects_long_licences_loaded_from_directory(spark, corpus, tmp_path):
    # Two synthetic versions of a licence that share half of their clauses.
    clauses = [textwrap.fill(random_text(100, seed)) for seed in range(30)]
    (tmp_path / "Long-1.0.txt").write_text("\n\n".join(clauses[:20]))
    (tmp_path / "Long-2.0").write_text("\n\n".join(clauses[10:]))
    texts = [
        "\n\n".join([random_text(3_000, 98), *subset, random_text(3_000, 99)])
        for subset in (clauses[:19], clauses[10:20])
    ]
    templates = [*TEMPLATES, *read_templates(spark, str(tmp_path))]
    result_df = scan_licences(
        corpus([*texts, " ".join(clauses[10:]).upper()]), templates=templates
    )
    assert collect_by_id(result_df, "licence") == {
        0: "Long-1.0",
        1: None,
        2: "Long-2.0",
    }
    with pytest.raises(ValueError, match="bytes"):
        read_templates(spark, str(tmp_path), most_bytes=1_000)


def test_query_detects_notices_without_python_udfs(spark, data_dir, stored):
    markers = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "GNU General": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    markers["All rights reserved"] = "All-Rights-Reserved"
    result_df = queries.licence_scan(spark, data_dir)
    assert "Python" not in get_executed_plan(result_df)
    actual = {
        doc_id: {match.licence for match in matches}
        for doc_id, matches in collect_by_id(result_df, "matches").items()
    }
    assert actual == {
        doc_id: {name for marker, name in markers.items() if marker in text}
        for doc_id, text in stored().items()
    }

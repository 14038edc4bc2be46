"""Test that every operator and stage handles nulls, duplicates, empty tables and column name collisions."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from crowdlens.llm.decontamination import Benchmark
from crowdlens.llm.language_model import train_language_model
from crowdlens.llm.licences import scan_licences
from crowdlens.llm.near_duplicates import group_near_duplicates
from crowdlens.llm.personal_data import find_personal_data
from crowdlens.llm.repeats import remove_repeats
from crowdlens.llm.token_counts import TokenCountCache, Tokenizer
from crowdlens.sources import scratch
from tests.llm.support import random_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ROWS = [
    (None, None, None, None, None),
    (None, random_text(30, 1), "en", "a", 1),
    (1, "", "en", None, 0),
    *[(2, random_text(30, 2), None, "a", None)] * 3,
    (2, random_text(30, 3), "de", "b", 5),
    (-3, random_text(12_000, 4), "de", "b", 7),
]
CONFLICTING_COLUMNS = """
    score features label probability prediction fingerprint component_id first root member digest owner runs doc key
    n_tokens n_bytes n_words count word items contaminated spans redacted matches licence key_0 tokens weight topic
""".split()


def count_tokens(docs):
    cache_dir = scratch.new_scratch_path(docs.sparkSession, "counts")
    return TokenCountCache(
        docs.sparkSession, cache_dir, Tokenizer.load("piece_bpe_32k.model")
    ).count(docs)


OPERATORS = {
    "score": lambda docs: train_language_model(docs, states=2, rounds=1).score(docs),
    "n_removed": remove_repeats,
    "fingerprint": group_near_duplicates,
    "matches": scan_licences,
    "spans": find_personal_data,
    "n_tokens": count_tokens,
    "contaminated": lambda docs: Benchmark(
        docs.withColumn("item_id", F.col("doc_id"))
    ).find_in(docs),
}


@pytest.fixture(params=[ROWS, []], ids=["odd", "empty"])
def docs(request, table):
    return table(request.param, SCHEMA).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "own.note"], F.lit("mine"))
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_returns_result_for_every_row(docs, result):
    rows = OPERATORS[result](docs).collect()
    assert len(rows) == docs.count()
    assert all(
        row[result] not in (None, "mine") and row["own.note"] == row["key"] == "mine"
        for row in rows
    )
    assert all(len(set(row.__fields__)) == len(row) for row in rows)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_returns_subset_of_input_rows(spark, data_root, docs, name, stage):
    result_df = stage(spark, docs, str(data_root / "sf0.001"))
    input_rows = docs.collect()
    output_rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes
    assert set(output_rows) <= set(input_rows)
    if input_rows and name != "mixing":
        assert len(output_rows) == (5 if name == "near_duplicates" else len(input_rows))

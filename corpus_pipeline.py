"""Build a training sample from raw documents: filter toxicity, deduplicate, decontaminate, redact PII, mix sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.llm import stages
from crowdlens.sources.scratch import ScratchTable
from crowdlens.sources.tables import read_table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_of_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("personal_data", stages.redact_identifiers),
    ("mixing", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir`` and return the output of the last stage.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by the next stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = ScratchTable(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs

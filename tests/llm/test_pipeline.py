"""End-to-end test that the pipeline output reflects every stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from crowdlens.llm.decontamination import Benchmark
from crowdlens.llm.near_duplicates import group_near_duplicates
from crowdlens.llm.personal_data import find_personal_data
from crowdlens.sources.tables import read_table


def test_output_is_filtered_deduplicated_and_redacted(spark, data_dir):
    docs, labels_df, benchmark_df = (
        read_table(spark, data_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.dtypes == docs.dtypes
    assert docs.count() / 5 < result_df.count() < docs.count()
    assert result_df.join(labels_df, "doc_id").agg(F.avg("toxic")).first()[0] < 0.03
    assert group_near_duplicates(result_df).filter("doc_id != component_id").isEmpty()
    assert Benchmark(benchmark_df).find_in(result_df).filter("contaminated").isEmpty()
    assert find_personal_data(result_df).filter("size(spans) > 0").isEmpty()
    assert result_df.filter("n_chars != length(text)").isEmpty()
    changed_df = result_df.exceptAll(docs)
    assert (
        0
        < changed_df.count()
        == changed_df.filter(F.col("text").rlike(r"\[(EMAIL|IP|CARD|PHONE)\]")).count()
    )

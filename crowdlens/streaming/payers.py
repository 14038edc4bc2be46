"""Maintain daily payers and their fraud scores from orders that may be late or duplicated."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import format_compact_day, format_compact_date
from crowdlens.functions.values import is_account_number
from crowdlens.operators.classifier import prediction
from crowdlens.operators.joins import join_dimension
from crowdlens.plans.fraud.model import FRAUD_MODEL
from crowdlens.plans.fraud.profiles import filter_scorable, with_derived_features
from crowdlens.sources.workspace import Workspace
from crowdlens.streaming.arrivals import FileStreamSource

ORDER_SCHEMA = "order_id bigint, userid string, pay_time timestamp_ntz, dt string"
LEDGER_SCHEMA = "dt string, order_id bigint, userid string, is_late boolean"
PAYER_SCHEMA = "dt string, userid string, order_cnt bigint, late_cnt bigint"
SCORE_SCHEMA = "dt string, uid string, prediction double, probability double"


def maintain_daily_payers(
    workspace: Workspace, arrivals: FileStreamSource
) -> DataFrame:
    """Incrementally update the daily order counts per payer.

    A redelivered order is an exact duplicate, so it lands in the same date partition. A ledger of distinct orders
    per day therefore deduplicates it however late it arrives. Only the payers in each batch are recounted.
    """
    ledger = workspace.merged_table(
        "order_ledger", LEDGER_SCHEMA, "dt", DataFrame.distinct
    )
    payer_table = workspace.merged_table(
        "daily_payer", PAYER_SCHEMA, "dt", _merge_by_max("dt", "userid")
    )

    def merge_batch(orders_df: DataFrame, step_id: str) -> None:
        is_late = format_compact_date(F.col("pay_time")) < F.col("dt")
        valid_df = orders_df.filter(is_account_number("userid")).select(
            "dt", "order_id", "userid", is_late.alias("is_late")
        )
        if days := ledger.partitions_of(valid_df):
            # Ledger upserts are idempotent, so the ledger does not depend on the streaming checkpoint.
            ledger.upsert(uuid4().hex, valid_df)
            batch_payers_df = valid_df.select("dt", "userid").distinct()
            payer_orders_df = ledger.read(
                days, lambda df: join_dimension(df, batch_payers_df, ["dt", "userid"])
            )
            count_exprs = F.count("*").alias("order_cnt"), F.count_if("is_late").alias(
                "late_cnt"
            )
            payer_table.upsert(
                step_id, payer_orders_df.groupBy("dt", "userid").agg(*count_exprs)
            )

    ledger.recover()
    return arrivals.merge_into(payer_table, ORDER_SCHEMA, merge_batch)


def score_arriving_payers(
    workspace: Workspace, arrivals: FileStreamSource, model_day: str
) -> DataFrame:
    """Score each account once per day, on its first order, for dates on or after ``model_day``.

    An account with multiple profiles for the day gets the highest probability. An account with no profile is
    retried on its next order, because each batch reloads the profiles.
    """
    classifier = FRAUD_MODEL.load(workspace, model_day)
    table = workspace.merged_table(
        "payer_fraud_score", SCORE_SCHEMA, "dt", _merge_by_max("dt", "uid")
    )

    def merge_batch(orders_df: DataFrame, step_id: str) -> None:
        payers_df = orders_df.filter(
            F.col("dt") >= format_compact_day(model_day)
        ).selectExpr("dt", "userid AS uid")
        if days := table.partitions_of(payers_df):
            unscored_df = payers_df.distinct().join(
                table.read(days), ["dt", "uid"], "left_anti"
            )
            profiles_df = join_dimension(
                _read_scorable_profiles(workspace, days),
                unscored_df,
                ["dt", "uid"],
                "left_semi",
            )
            grouped_scores = classifier.score(profiles_df, ["dt", "uid"]).groupBy(
                "dt", "uid"
            )
            table.upsert(
                step_id,
                grouped_scores.agg(F.max("probability").alias("probability")).select(
                    "*", prediction()
                ),
            )

    return arrivals.merge_into(table, ORDER_SCHEMA, merge_batch)


def _merge_by_max(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that takes each column's maximum per key, which for counts is the latest value."""
    return lambda df: df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in df.columns if name not in keys]
    )


def _read_scorable_profiles(workspace: Workspace, order_days: list[str]) -> DataFrame:
    """Read the scorable profiles for ``order_days``, converting ``dt`` to the orders' ``yyyyMMdd`` format."""
    order_day = F.replace("dt", F.lit("-"))
    profiles_df = workspace.source("risk_feature").filter(
        order_day.isin(order_days) & is_account_number("uid")
    )
    return with_derived_features(filter_scorable(profiles_df)).withColumn(
        "dt", order_day
    )

"""Feature preparation for the ``risk_feature`` table, shared by training, daily scoring and stream scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import format_compact_day, days_between, format_iso_day
from crowdlens.functions.values import is_account_number, is_binary, ratio_or_zero
from crowdlens.operators.encoding import FeatureSpec
from crowdlens.operators.joins import join_dimension
from crowdlens.operators.rows import filter_complete_rows
from crowdlens.operators.tfidf import HashedList
from crowdlens.sources.workspace import Workspace

# Numeric profile columns, by feature group.
VIEWING_COLUMNS = (
    "cnt_90",
    "day_90",
    "sid_90",
    "sid_all_90",
    "avg_sid_cnt_90",
    "avg_sid_90",
    "sub_cnt",
)
CHAT_COLUMNS = ("cont_d_90", "cont_all_90", "avg_cont_90")
GIFT_COLUMNS = ("gift_cnt_90", "sum_90", "stddev_90", "avg_90")
PAYMENT_COLUMNS = (
    "alldt_90",
    "amount_90",
    "avg_amount_90",
    "stddev_amount_90",
    "chid_90",
    "paymethod_90",
    "userip_90",
)
VELOCITY_COLUMNS = (
    "max_cnt_90",
    "avg_cnt_90",
    "no_active_90",
    "no_active_pay_90",
    "max_cnt",
    "avg_cnt",
    "avg_delta_time",
)
TOTAL_COLUMNS = ("avg_all_90", "stddev_all_90")
SHARING_COLUMNS = tuple(
    f"{stat}_{entity}_cnt"
    for entity in ("device", "ip")
    for stat in ("max", "avg", "stdev")
)
ORDER_COLUMNS = ("appid_cnt", "buyerid_cnt", "hdid_cnt", "apporderid_cnt", "fail_rate")
NUMERICS = (
    VIEWING_COLUMNS
    + CHAT_COLUMNS
    + GIFT_COLUMNS
    + PAYMENT_COLUMNS
    + VELOCITY_COLUMNS
    + TOTAL_COLUMNS
    + SHARING_COLUMNS
    + ORDER_COLUMNS
)

FLAG_COLUMNS = ("is_nick_modify", "has_idnumber")
PER_PAYING_DAY_COLUMNS = {
    "avg_chid_times_90": "chid_90",
    "avg_method_times_90": "paymethod_90",
    "buyer_pay_ratio": "buyerid_cnt",
}
DERIVED_COLUMNS = ("reg_day", *PER_PAYING_DAY_COLUMNS)
FEATURES = FeatureSpec(
    numerics=NUMERICS + FLAG_COLUMNS + DERIVED_COLUMNS,
    lists=(HashedList("statuscode_list", ",", 10), HashedList("appid_list", ",", 10)),
)
HISTORICAL_FRAUD_OFFSET = -90


def with_derived_features(profiles: DataFrame) -> DataFrame:
    """Add the account age in days, and the channel, payment method and buyer counts per paying day."""
    ratios = {
        name: ratio_or_zero(count_column, "alldt_90")
        for name, count_column in PER_PAYING_DAY_COLUMNS.items()
    }
    return profiles.withColumns(
        {"reg_day": days_between(F.col("regtime"), F.col("dt")), **ratios}
    )


def filter_scorable(profiles: DataFrame) -> DataFrame:
    """Drop profiles with missing model inputs; list features are optional."""
    return filter_complete_rows(profiles, ["regtime", *FLAG_COLUMNS, *NUMERICS])


def read_training_profiles(workspace: Workspace, run_day: str) -> DataFrame:
    """Return the day's distinct labelled profiles, plus fraud cases from 90 days earlier because fraud is rare."""
    is_current_labelled = (F.col("dt") == format_iso_day(run_day)) & is_binary("label")
    is_historical_fraud = (
        F.col("dt") == format_iso_day(run_day, HISTORICAL_FRAUD_OFFSET)
    ) & (F.col("label") == 1)
    profiles = workspace.source("risk_feature").filter(
        (is_current_labelled | is_historical_fraud) & is_account_number("uid")
    )
    return with_derived_features(profiles.distinct())


def read_payers(workspace: Workspace, day: str) -> DataFrame:
    """Return the distinct ``uid`` values of the orders that arrived on ``day``."""
    orders = workspace.source("pay_order").filter(
        F.col("dt") == format_compact_day(day)
    )
    return orders.select(F.col("userid").alias("uid")).dropna().distinct()


def read_payer_profiles(workspace: Workspace, day: str) -> DataFrame:
    """Return the profiles for ``day``, filtered to accounts that paid that day."""
    profiles = workspace.period("risk_feature", day).filter(is_account_number("uid"))
    return with_derived_features(
        join_dimension(profiles, read_payers(workspace, day), "uid", "left_semi")
    )


def read_known_fraud_accounts(workspace: Workspace) -> DataFrame:
    """Return the distinct ``uid`` values of the accounts that were ever labelled as fraud."""
    return (
        workspace.source("risk_feature")
        .filter(F.col("label") == 1)
        .select("uid")
        .dropna()
        .distinct()
    )

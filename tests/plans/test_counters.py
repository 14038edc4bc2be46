"""Tests for rolling click counters, covering edge-case input and shuffle volume."""

from datetime import date

import pytest

from crowdlens.functions.dates import iso_day_range, format_iso_day
from crowdlens.plans.push import counters
from crowdlens.plans.push.counters import (
    MAX_DEVICE_ROWS,
    WINDOWS,
    publish_click_counters,
)
from tests.support import assert_rows_equal, collect_stage_metrics

CLICKS_SCHEMA = "hdid string, doc_id string, dt string"


def compute_expected_counts(clicks, first_day, last_day):
    for run_day in iso_day_range(first_day, last_day):
        for device in {hdid for hdid, _, _ in clicks}:
            click_days = [
                date.fromisoformat(day)
                for hdid, _, day in set(clicks)
                if hdid == device
            ]
            ages = [(date.fromisoformat(run_day) - day).days for day in click_days]
            ages_by_window = [
                [age for age in ages if 0 <= age < window_days]
                for window_days in WINDOWS
            ]
            if any(ages_by_window):
                yield device, run_day, *map(len, ages_by_window), *[
                    len(set(ages)) for ages in ages_by_window
                ]


@pytest.mark.parametrize("last_day", ["20210301", "20210307", "20210430"])
@pytest.mark.parametrize("device_rows", [MAX_DEVICE_ROWS, 0])
def test_counters_ignore_invalid_and_duplicate_clicks(
    table, workspace_of, as_if_large, monkeypatch, last_day, device_rows
):
    monkeypatch.setattr(counters, "MAX_DEVICE_ROWS", device_rows)
    offsets = (-31, -30, -29, -28, -14, -13, -7, -6, -3, -2, -1, 0, 1, 4, 6, 7, 45, 61)
    clicks = [
        (f"once {offset}", "p", format_iso_day("20210301", offset))
        for offset in offsets
    ]
    clicks += [
        ("often", doc_id, format_iso_day("20210301", offset))
        for offset in offsets
        for doc_id in ("p", "P", "")
    ]
    clicks += [("", "p", format_iso_day("20210301", offset)) for offset in (-28, 5, 35)]
    # Synthetic invalid rows: null IDs and malformed or nonexistent dates.
    invalid_clicks = [
        (None, "p", "2021-03-01"),
        ("often", None, "2021-02-20"),
        ("never", None, "2021-03-01"),
    ]
    invalid_clicks += [
        ("often", "q", day)
        for day in ("2021-02-30", "2021-02-2", "2021-02-20 ", "20210220", "", None)
    ]
    workspace = workspace_of(
        push_click=table(clicks + clicks[::2] + invalid_clicks, CLICKS_SCHEMA)
    )
    published = publish_click_counters(workspace, "20210301", last_day)
    assert_rows_equal(published, compute_expected_counts(clicks, "20210301", last_day))
    assert [dtype for _, dtype in published.dtypes] == ["string"] * 2 + ["bigint"] * 10


def test_rerun_without_clicks_clears_only_its_partition(table, workspace_of):
    clicks = [("d", "p", "2021-03-01")]
    publish_click_counters(
        workspace_of(push_click=table(clicks, CLICKS_SCHEMA)), "20210301", "20210302"
    )
    published = publish_click_counters(
        workspace_of(push_click=table([], CLICKS_SCHEMA)), "20210302", "20210302"
    )
    assert_rows_equal(
        published, compute_expected_counts(clicks, "20210301", "20210301")
    )


def test_multi_day_publish_does_not_shuffle_output_rows(spark, table, workspace_of):
    workspace = workspace_of(
        push_click=table(
            [(f"d{n}", "p", "2021-03-01") for n in range(100)], CLICKS_SCHEMA
        )
    )
    stages = collect_stage_metrics(
        spark, lambda: publish_click_counters(workspace, "20210301", "20210307")
    )
    assert workspace.table("click_counter").read().count() == 700
    assert max(stage.shuffleWriteRecords() for stage in stages) == 100


def test_clicks_are_deduplicated_map_side_and_shuffled_twice(
    spark, table, workspace_of
):
    clicks = [(f"d{n}", "p", "2021-03-01") for n in range(100)]
    workspace = workspace_of(
        push_click=table(clicks + clicks[:1] * 1_000, CLICKS_SCHEMA)
    )
    stages = collect_stage_metrics(
        spark, lambda: publish_click_counters(workspace, "20210301", "20210307")
    )
    assert [
        stage.shuffleWriteRecords()
        for stage in stages
        if stage.shuffleWriteRecords() > 1
    ] == [100, 100]


def test_skewed_device_is_distributed_across_tasks(
    spark, table, workspace_of, as_if_large, monkeypatch
):
    monkeypatch.setattr(counters, "MAX_DEVICE_ROWS", 500)
    workspace = workspace_of(
        push_click=table(
            [("d", f"p{n}", "2021-03-01") for n in range(2_000)], CLICKS_SCHEMA
        )
    )
    stages = collect_stage_metrics(
        spark, lambda: publish_click_counters(workspace, "20210301", "20210301")
    )
    assert [
        stage.shuffleWriteRecords()
        for stage in stages
        if stage.shuffleWriteRecords() > 500
    ] == [2_000]
    assert_rows_equal(
        workspace.table("click_counter").read(),
        [("d", *[2_000] * 5, *[1] * 5, "2021-03-01")],
    )

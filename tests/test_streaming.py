"""Test that streaming tables converge despite late data, duplicates and restarts. All rows are synthetic."""

import math
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from crowdlens.sources.merged import UpsertTable
from crowdlens.streaming import clicks, links, payers
from crowdlens.streaming.arrivals import FileStreamSource
from tests.support import assert_rows_equal

MONDAY = datetime(2021, 11, 1, 23, 59)
TUESDAY = datetime(2021, 11, 2, 0, 1)
ORDER_BATCHES = [
    [
        (1, "7", MONDAY, "20211101"),
        (2, "7", MONDAY, "20211102"),
        (3, "guest", MONDAY, "20211101"),
    ],
    [
        (4, "7", TUESDAY, "20211102"),
        (4, "7", TUESDAY, "20211102"),
        (5, "07", None, "20211102"),
    ],
    [(6, None, MONDAY, "20211101")],
    [(1, "7", MONDAY, "20211101")],
]
EXPECTED_PAYERS = [
    ("20211101", "7", 1, 0),
    ("20211102", "7", 2, 1),
    ("20211102", "07", 1, 0),
]


@pytest.fixture
def deliver(table, tmp_path):
    def write_batches(batches, schema, **source_options):
        for rows in batches:
            table(rows, schema).coalesce(1).write.parquet(
                str(tmp_path / "inbox"), mode="append"
            )
        return FileStreamSource(str(tmp_path / "inbox"), **source_options)

    return write_batches


def test_deduplicates_order_redelivered_after_restart(workspace_of, deliver):
    workspace = workspace_of()
    for batches in (ORDER_BATCHES[:2], ORDER_BATCHES[2:], []):
        result = payers.maintain_daily_payers(
            workspace, deliver(batches, payers.ORDER_SCHEMA, files_per_batch=1)
        )
    assert_rows_equal(result, EXPECTED_PAYERS)


def test_polling_job_upserts_new_data_while_running(spark, workspace_of, deliver):
    source = deliver(ORDER_BATCHES[:1], payers.ORDER_SCHEMA, poll_seconds=1)
    with ThreadPoolExecutor() as executor:
        job = executor.submit(payers.maintain_daily_payers, workspace_of(), source)
        while not (job.done() or spark.streams.active):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            deliver(ORDER_BATCHES[1:], payers.ORDER_SCHEMA)
            query.processAllAvailable()
            query.stop()
        assert_rows_equal(job.result(), EXPECTED_PAYERS)


@pytest.mark.parametrize("failing_table", ["order_ledger", "daily_payer"])
def test_recovers_from_mid_batch_failure(
    workspace_of, deliver, monkeypatch, failing_table
):
    workspace = workspace_of()
    original_replace = UpsertTable._replace
    payers.maintain_daily_payers(
        workspace, deliver(ORDER_BATCHES[:1], payers.ORDER_SCHEMA)
    )
    source = deliver(ORDER_BATCHES[1:], payers.ORDER_SCHEMA)

    def fail_after_partial_write(self, directory, df, *keys):
        if not self.path.endswith(failing_table):
            return original_replace(self, directory, df, *keys)
        original_replace(self, directory, df.filter("userid = '07'"), *keys)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "_replace", fail_after_partial_write)
        payers.maintain_daily_payers(workspace, source)
    assert_rows_equal(payers.maintain_daily_payers(workspace, source), EXPECTED_PAYERS)


@pytest.mark.parametrize("direction", [1, -1], ids=["in order", "reversed"])
def test_late_snapshot_does_not_overwrite_newer_count(workspace_of, deliver, direction):
    older = [("1", "hdid", "p", 9), ("1", "hdid", "q", 9), ("1", "nick", "n", None)]
    newer = [("1", "hdid", "p", 3), ("1", "hdid", "q", None), ("", "hdid", "p", 1)]
    snapshots = [
        [(*link, "2021-11-01") for link in older],
        [(*link, "2021-11-02") for link in newer],
    ]
    source = deliver(snapshots[::direction], links.SNAPSHOT_SCHEMA, files_per_batch=1)
    assert_rows_equal(
        links.maintain_known_links(workspace_of(), source),
        [
            ("1", "hdid", "p", "2021-11-01", "2021-11-02", 3),
            ("1", "hdid", "q", "2021-11-01", "2021-11-02", None),
            ("1", "nick", "n", "2021-11-01", "2021-11-01", None),
        ],
    )


def test_late_click_updates_its_event_date_partition(workspace_of, deliver):
    on_time = [
        ("d", "p", 2.0, MONDAY, "2021-11-01"),
        (None, "p", 2.0, MONDAY, "2021-11-01"),
    ]
    late = [
        ("d", "p", 1.0, MONDAY, "2021-11-04"),
        ("d", "p", math.nan, None, "2021-11-04"),
    ]
    workspace = workspace_of()
    source = deliver(
        [on_time, late], clicks.CLICK_SCHEMA, files_per_batch=1, settle=True
    )
    assert_rows_equal(
        clicks.maintain_click_days(workspace, source),
        [
            ("d", "p", "2021-11-01", 2.0, "2021-11-04"),
            ("d", "p", "2021-11-04", None, "2021-11-04"),
        ],
    )
    partition_df = workspace.spark.read.parquet(
        workspace.path("tables", "click_day", "click_day=2021-11-01")
    )
    assert_rows_equal(partition_df, [("d", "p", 2.0, "2021-11-04")])

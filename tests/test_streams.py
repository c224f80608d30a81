"""Tests for streaming output, emission timing and idempotent micro-batch retries."""

import os
from datetime import datetime, timedelta
from unittest import mock

import pytest

from labscreen import schemas
from labscreen.operators.cleaning import clean_results
from labscreen.operators.screening import decode_results
from labscreen.sources.xlsx_reader import overlooked_workbooks
from labscreen.streaming import batches, event_time, loading
from labscreen.streaming.batches import StreamSettings, await_termination
from labscreen.streaming.report import report_result_stream
from tests.support import clinic
from tests.support.clinic import line
from tests.support.compare import assert_rows
from tests.support.failures import stopped_at
from tests.support.workbooks import write_workbooks, build_workbook
from tests.support.writes import recorded_writes


def timestamp_at_hour(hours: float) -> datetime:
    return datetime(2025, 1, 31) + timedelta(hours=hours)


class InputStream:
    """A file-based stream of raw results that tests append to one batch at a time."""

    def __init__(self, spark, out):
        self._spark = spark
        self._inbox = out.path("inbox")
        os.makedirs(self._inbox)
        self.settings = StreamSettings(out.path("checkpoint"))
        self.raw = spark.readStream.schema(schemas.RAW_RESULTS).parquet(self._inbox)
        self.decoded = decode_results(clean_results(self.raw), clinic.catalog(spark))

    def send(self, start_query, *rows, stop_after: str | None = None) -> None:
        """Append the rows and run the query to completion.

        If `stop_after` is set, inject a failure after that table is written, then restart.
        """
        clinic.raw(self._spark, rows).coalesce(1).write.mode("append").parquet(
            self._inbox
        )
        if stop_after:
            with stopped_at(stop_after, published=True):
                await_termination(start_query())
        await_termination(start_query())


@pytest.fixture
def feed(spark, out):
    return InputStream(spark, out)


def row_ids(table):
    return sorted(row.row_id for row in table.read().collect())


def test_each_workbook_is_loaded_or_rejected_exactly_once(spark, out, tmp_path):
    table = out.table("staged", schemas.STAGED)
    input_dir = tmp_path / "inbox"

    def start_query():
        settings = StreamSettings(out.path("checkpoint"))
        return loading.stage_workbook_stream(
            spark, str(input_dir), table, out.refusals(), settings
        )

    # The empty and malformed files are synthetic test data.
    write_workbooks(input_dir, a=build_workbook((1, "HGB", 1)), empty=b"")
    await_termination(start_query())
    write_workbooks(
        input_dir,
        same=build_workbook((1, "HGB", 1)),
        bad=build_workbook((2, "HGB", 1), (3, "HGB", "?")),
    )
    os.utime(input_dir / "same.xlsx", (1e9, 1e9))
    with stopped_at("staged", published=True):
        await_termination(start_query())
    await_termination(start_query())
    assert_rows(table.read(), [(1, "HGB", 1.0, None)] * 2)
    assert_rows(
        out.refusals().read().select("status"), [("unreadable",), ("bad_cells",)]
    )


def test_hidden_files_are_ingested_once_without_per_batch_listing(spark, out, tmp_path):
    table = out.table("staged", schemas.STAGED)
    input_dir = tmp_path / "inbox"
    names = ["a", "b", "_lab7", ".late", "_lab=7", "_metadata"]
    write_workbooks(
        input_dir,
        **{name: build_workbook((code, "A", 1)) for code, name in enumerate(names)},
    )
    args = (
        spark,
        str(input_dir),
        table,
        out.refusals(),
        StreamSettings(out.path("checkpoint")),
    )
    with mock.patch.object(
        loading, "overlooked_workbooks", wraps=overlooked_workbooks
    ) as listing_spy:
        await_termination(loading.stage_workbook_stream(*args, max_files_per_batch=2))
        write_workbooks(input_dir / "_more", empty=b"", a=build_workbook((6, "A", 1)))
        with stopped_at("swept", published=False):
            loading.stage_workbook_stream(*args)
        await_termination(loading.stage_workbook_stream(*args))
    assert listing_spy.call_count == 3
    assert_rows(table.read().select("pat_code"), zip(range(7)))
    assert_rows(out.refusals().read().select("status"), [("unreadable",)])


def test_running_stream_ingests_new_files_and_cleans_up_temp_data(spark, out, tmp_path):
    table = out.table("staged", schemas.STAGED)
    input_dir = write_workbooks(tmp_path / "inbox")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = set(os.listdir(checkpoint_dir))
    settings = StreamSettings(out.path("checkpoint"), interval="100 milliseconds")
    query = loading.stage_workbook_stream(
        spark, input_dir, table, out.refusals(), settings, max_files_per_batch=1
    )
    try:
        upload_dir = write_workbooks(
            tmp_path / "upload",
            a=build_workbook((1, "A", 1)),
            b=build_workbook((2, "B", 2)),
        )
        os.rename(upload_dir, f"{input_dir}/monday")
        # The first call may return based on a directory listing made before the files arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(table.read(), [(1, "A", 1.0, None), (2, "B", 2.0, None)])
    assert len(table.parts()) == 2 and set(os.listdir(checkpoint_dir)) == entries_before


def test_invalid_row_is_quarantined_without_stopping_decoding(spark, feed, out):
    table = out.table("decoded", schemas.DECODED_BY_ID)
    catalog_df = clinic.catalog(spark)

    def start_query():
        tables = table, out.quarantine()
        return loading.decode_result_stream(
            feed.raw, catalog_df, *tables, feed.settings
        )

    feed.send(
        start_query,
        line(1, "1", "HGB", "1"),
        line(2, "1", "HGB", "?"),
        stop_after="quarantine",
    )
    feed.send(
        start_query,
        line(3, "1", "HGB", "1"),
        line(4, "1", "XXX", "1"),
        stop_after="decoded",
    )
    assert (row_ids(table), row_ids(out.quarantine())) == ([1, 3], [2])


def test_restart_with_new_checkpoint_preserves_existing_rows(spark, feed, out):
    table = out.table("decoded", schemas.DECODED_BY_ID)
    catalog_df = clinic.catalog(spark)

    def start_query():
        tables = table, out.quarantine()
        return loading.decode_result_stream(
            feed.raw, catalog_df, *tables, feed.settings
        )

    feed.send(start_query, line(1, "1", "HGB", "1"))
    for name in ("inbox", "checkpoint"):
        os.rename(out.path(name), out.path(f"archived {name}"))
    feed.send(start_query, line(2, "1", "HGB", "1"))
    assert row_ids(table) == [1, 2]


def test_first_abnormal_result_is_buffered_until_second_arrives(spark, feed, out):
    report = out.table("report", schemas.REPORT_BY_ID)

    def start_query():
        return report_result_stream(
            feed.decoded, clinic.patients(spark), report, feed.settings
        )

    def make_low_row(row_id, pat_code):
        return line(row_id, pat_code, "HGB", "1")

    feed.send(
        start_query,
        make_low_row(50, "1"),
        line(51, "1", "HGB", "130"),
        make_low_row(52, "2"),
        make_low_row(53, "2"),
    )
    assert row_ids(report) == [52, 53]
    feed.send(
        start_query,
        make_low_row(40, "1"),
        make_low_row(41, "1"),
        make_low_row(42, "2"),
        make_low_row(43, "3"),
        stop_after="report",
    )
    assert row_ids(report) == [40, 41, 42, 50, 52, 53]
    feed.send(
        start_query,
        make_low_row(30, "1"),
        make_low_row(31, "99"),
        make_low_row(32, "99"),
    )
    assert row_ids(report) == [30, 40, 41, 42, 50, 52, 53]


def test_duplicates_are_dropped_regardless_of_arrival_delay(feed, out):
    table = out.table("staged", schemas.STAGED_DATED)

    def start_query():
        return loading.stage_deduplicated_stream(
            feed.raw, table, out.quarantine(), feed.settings
        )

    def make_row(row_id, val, taken_at, received_hour):
        return line(row_id, "1", None, val, taken_at, timestamp_at_hour(received_hour))

    feed.send(
        start_query,
        make_row(2, "0", timestamp_at_hour(0), 1),
        make_row(1, "0", timestamp_at_hour(0), 2),
        make_row(3, "0", None, 2),
    )
    late_rows = (
        make_row(4, "-0.0", timestamp_at_hour(0), 9000),
        make_row(5, "0", None, 9000),
        make_row(6, "0", timestamp_at_hour(24), 9000),
    )
    feed.send(
        start_query,
        *late_rows,
        make_row(7, "?", timestamp_at_hour(0), 9000),
        stop_after="staged",
    )
    assert (row_ids(table), row_ids(out.quarantine())) == ([2, 3, 5, 6], [7])


def test_large_batch_writes_only_to_staged_and_quarantine_tables(cluster, out):
    feed = InputStream(cluster, out)
    table = out.table("staged", schemas.STAGED_DATED)

    def start_query():
        return loading.stage_deduplicated_stream(
            feed.raw, table, out.quarantine(), feed.settings
        )

    undated_row = line(3, "1", None, None, taken=None)
    invalid_row = line(4, None, "HGB", "1")
    with recorded_writes() as writes:
        feed.send(start_query)
        feed.send(start_query, line(1, "1", None, None))
        feed.send(
            start_query, line(2, "1", None, None), undated_row, undated_row, invalid_row
        )
    assert (row_ids(table), row_ids(out.quarantine())) == ([1, 3], [4])
    assert [write.path for write in writes if out.root not in write.path] == []


def test_deduplication_prunes_by_date_and_compacts_parts(feed, out, monkeypatch):
    table = out.table("staged", schemas.STAGED_DATED)
    monkeypatch.setattr(batches, "PARTS_PER_MERGE", 2)

    def start_query():
        return loading.stage_deduplicated_stream(
            feed.raw, table, out.quarantine(), feed.settings
        )

    feed.send(
        start_query,
        line(0, "1", "HGB", "0", timestamp_at_hour(0)),
        line(1, "1", "HGB", "1", timestamp_at_hour(24)),
    )
    with mock.patch.object(
        loading, "unseen_results", wraps=loading.unseen_results
    ) as dedup_spy:
        for n in (2, 3, 4):
            new_row, duplicate_row = (
                line(n + k, "1", "HGB", f"{n - k // 10}", timestamp_at_hour(24))
                for k in (0, 10)
            )
            feed.send(
                start_query,
                new_row,
                duplicate_row,
                stop_after="staged" if n == 3 else None,
            )
    scanned_files = [
        path for call in dedup_spy.call_args_list for path in call.args[1].inputFiles()
    ]
    assert scanned_files and all("2025-02-01" in path for path in scanned_files)
    assert row_ids(table) == [0, 1, 2, 3, 4] and len(table.parts()) == 4


def test_daily_counts_include_results_up_to_one_week_late(feed, out):
    counts = out.table("counts", schemas.DAILY_COUNTS)
    untimely = out.untimely()

    def start_query():
        return event_time.count_daily_verdicts(
            feed.decoded, counts, untimely, feed.settings
        )

    def make_high_row(row_id, taken_at, received_hour):
        return line(
            row_id, "1", "HGB", "200", taken_at, timestamp_at_hour(received_hour)
        )

    feed.send(
        start_query,
        make_high_row(1, timestamp_at_hour(23), 23),
        make_high_row(2, timestamp_at_hour(191), 191),
        make_high_row(3, None, 191),
    )
    boundary_rows = (
        make_high_row(4, timestamp_at_hour(23), 191),
        make_high_row(5, timestamp_at_hour(22.9), 191),
        make_high_row(6, timestamp_at_hour(192), 191),
    )
    feed.send(start_query, *boundary_rows, stop_after="counts")
    feed.send(start_query, make_high_row(7, timestamp_at_hour(210), 210))
    feed.send(
        start_query,
        make_high_row(8, timestamp_at_hour(210), 210),
        make_high_row(10, timestamp_at_hour(9000), 9000),
    )
    out_of_order_row = make_high_row(9, timestamp_at_hour(23), 191)
    feed.send(start_query, out_of_order_row)
    expected_counts = {23: 3, 191: 1, 210: 2, 9000: 1}
    assert_rows(
        counts.read(),
        [
            (timestamp_at_hour(hour).date(), "HGB", n, n, 0, 0)
            for hour, n in expected_counts.items()
        ],
    )
    assert row_ids(untimely) == [3, 5, 6]


def test_late_result_can_merge_two_visits(feed, out):
    alerts = out.table("alerts", schemas.VISIT_ALERTS)

    def start_query():
        return event_time.alert_on_visits(
            feed.decoded, alerts, out.untimely(), feed.settings
        )

    def make_low_row(row_id, an_code, taken_hour, received_hour):
        return line(
            row_id,
            "1",
            an_code,
            "1",
            timestamp_at_hour(taken_hour),
            timestamp_at_hour(received_hour),
        )

    feed.send(
        start_query,
        make_low_row(1, "HGB", 0, 30),
        make_low_row(2, "GLU", 0, 30),
        make_low_row(3, "HGB", 24, 30),
    )
    assert_rows(alerts.read(), [(1, timestamp_at_hour(0), timestamp_at_hour(0), 2, 2)])
    feed.send(start_query, make_low_row(4, "HGB", 180, 180))
    feed.send(
        start_query,
        make_low_row(5, "HGB", 12, 180),
        make_low_row(6, "HGB", 11, 180),
        stop_after="alerts",
    )
    feed.send(start_query, make_low_row(7, "GLU", 900, 900), stop_after="alerts")
    feed.send(start_query, make_low_row(8, "HGB", 901, 901))
    assert_rows(
        alerts.read(),
        [
            (1, timestamp_at_hour(0), timestamp_at_hour(24), 4, 2),
            (1, timestamp_at_hour(900), timestamp_at_hour(901), 2, 2),
        ],
    )
    assert row_ids(out.untimely()) == [6]


@pytest.mark.parametrize("days, n_results, set_aside", [(1, 2, [4, 5]), (3, 4, [])])
def test_out_of_order_rows_merge_into_visit_or_go_to_untimely_table(
    feed, out, days, n_results, set_aside
):
    alerts = out.table("alerts", schemas.VISIT_ALERTS)
    max_disorder = timedelta(days=days)

    def start_query():
        args = feed.decoded, alerts, out.untimely(), feed.settings
        return event_time.alert_on_visits(*args, max_disorder=max_disorder)

    def make_low_row(row_id, an_code, taken_hour, received_hour):
        return line(
            row_id,
            "1",
            an_code,
            "1",
            timestamp_at_hour(taken_hour),
            timestamp_at_hour(received_hour),
        )

    feed.send(
        start_query,
        make_low_row(1, "HGB", 0, 1),
        make_low_row(2, "GLU", 0, 1),
        make_low_row(3, "HGB", 218, 218),
    )
    feed.send(
        start_query,
        make_low_row(4, "HGB", 0, 168),
        make_low_row(5, "GLU", 0, 168),
        stop_after="visits",
    )
    assert_rows(
        alerts.read(), [(1, timestamp_at_hour(0), timestamp_at_hour(0), n_results, 2)]
    )
    assert row_ids(out.untimely()) == set_aside

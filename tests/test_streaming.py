"""Streaming jobs over tables that arrive as several files: late rows, repeats and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from tests.oracle import assert_same
from vaxtrail.session import committed_folders
from vaxtrail.streaming import doses as dose_streams
from vaxtrail.streaming import reports as report_streams
from vaxtrail.streaming.engine import stream_paths

STATIC = ["vaccinations", "vaccinebatch", "symptoms", "patients", "vaccinetype"]


def _arriving_copy(src: str, table: str, parts: int, extra_repeat: bool = False) -> str:
    """A scratch folder where ``table`` arrives as ``parts`` files in stored row order."""
    folder = tempfile.mkdtemp(prefix="vaxtrail-stream-test-")
    for name in STATIC:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    out = os.path.join(folder, f"{table}.parquet")
    os.makedirs(out)
    step = -(-data.num_rows // parts)
    for i in range(parts):
        pq.write_table(data.slice(i * step, step), os.path.join(out, f"part-{i:04d}.parquet"))
    if extra_repeat:
        # A late file repeating rows that already arrived.
        pq.write_table(data.slice(0, step), os.path.join(out, f"part-{parts:04d}.parquet"))
    return folder


def test_daily_counts_over_arriving_files_and_restart(spark, sf001):
    folder = _arriving_copy(sf001, "vaccinepatients", 4)
    assert_same(dose_streams.stream_daily_dose_counts(spark, folder), sf001, dose_streams.STREAM_DAILY_DOSE_COUNTS_SQL)
    # A late file of repeated rows arrives; the job resumes from its progress.
    data = pq.read_table(os.path.join(sf001, "vaccinepatients.parquet"))
    pq.write_table(data.slice(0, 500), os.path.join(folder, "vaccinepatients.parquet", "part-9999.parquet"))
    assert_same(dose_streams.stream_daily_dose_counts(spark, folder), sf001, dose_streams.STREAM_DAILY_DOSE_COUNTS_SQL)


def test_dedup_writes_each_record_once_across_runs(spark, sf001):
    folder = _arriving_copy(sf001, "vaccinepatients", 3, extra_repeat=True)
    assert_same(dose_streams.stream_dose_dedup(spark, folder), sf001, dose_streams.STREAM_DOSE_DEDUP_SQL)
    assert_same(dose_streams.stream_dose_dedup(spark, folder), sf001, dose_streams.STREAM_DOSE_DEDUP_SQL)


def test_session_overuse_over_arriving_files(spark, sf001):
    folder = _arriving_copy(sf001, "vaccinepatients", 3, extra_repeat=True)
    assert_same(dose_streams.stream_session_overuse(spark, folder), sf001, dose_streams.STREAM_SESSION_OVERUSE_SQL)


def test_report_streams_over_arriving_files(spark, sf001):
    folder = _arriving_copy(sf001, "diagnosis", 3, extra_repeat=True)
    assert_same(
        report_streams.stream_weekly_symptom_reports(spark, folder), sf001, report_streams.STREAM_WEEKLY_SYMPTOM_REPORTS_SQL
    )
    assert_same(report_streams.stream_critical_alerts(spark, folder), sf001, report_streams.STREAM_CRITICAL_ALERTS_SQL)
    # Rerunning after everything was processed changes nothing.
    assert_same(report_streams.stream_critical_alerts(spark, folder), sf001, report_streams.STREAM_CRITICAL_ALERTS_SQL)


def _check_many_small_files(spark, src: str, table: str, job, sql: str, kind: str) -> None:
    """Small files share a micro-batch, and one file at a time gives the same rows."""
    folder = _arriving_copy(src, table, 5, extra_repeat=True)
    assert_same(job(spark, folder), src, sql)
    written = stream_paths(spark, job.__name__.removeprefix("stream_"), folder)[kind]
    assert len(committed_folders(spark, os.path.join(written, "batch_id=*", "attempt=*"))) == 1
    folder = _arriving_copy(src, table, 3, extra_repeat=True)
    assert_same(job(spark, folder, files_per_trigger=1), src, sql)


def test_weekly_reports_take_small_files_together(spark, sf001):
    job, sql = report_streams.stream_weekly_symptom_reports, report_streams.STREAM_WEEKLY_SYMPTOM_REPORTS_SQL
    _check_many_small_files(spark, sf001, "diagnosis", job, sql, "rows")


def test_daily_counts_take_small_files_together(spark, sf001):
    job, sql = dose_streams.stream_daily_dose_counts, dose_streams.STREAM_DAILY_DOSE_COUNTS_SQL
    _check_many_small_files(spark, sf001, "vaccinepatients", job, sql, "rows")


def test_dedup_takes_small_files_together(spark, sf001):
    job, sql = dose_streams.stream_dose_dedup, dose_streams.STREAM_DOSE_DEDUP_SQL
    _check_many_small_files(spark, sf001, "vaccinepatients", job, sql, "rows")


def test_session_overuse_takes_small_files_together(spark, sf001):
    job, sql = dose_streams.stream_session_overuse, dose_streams.STREAM_SESSION_OVERUSE_SQL
    _check_many_small_files(spark, sf001, "vaccinepatients", job, sql, "rows")


def test_critical_alerts_take_small_files_together(spark, sf001):
    job, sql = report_streams.stream_critical_alerts, report_streams.STREAM_CRITICAL_ALERTS_SQL
    _check_many_small_files(spark, sf001, "diagnosis", job, sql, "result")


def test_days_without_new_doses_are_not_counted_again(spark, sf001):
    folder = _arriving_copy(sf001, "vaccinepatients", 2)
    dose_streams.stream_daily_dose_counts(spark, folder)
    data = pq.read_table(os.path.join(sf001, "vaccinepatients.parquet"))
    pq.write_table(data.slice(0, 500), os.path.join(folder, "vaccinepatients.parquet", "part-9999.parquet"))
    assert_same(dose_streams.stream_daily_dose_counts(spark, folder), sf001, dose_streams.STREAM_DAILY_DOSE_COUNTS_SQL)
    result = stream_paths(spark, "daily_dose_counts", folder)["result"]
    assert spark.read.parquet(os.path.join(result, "batch_id=1", "attempt=*")).count() == 0

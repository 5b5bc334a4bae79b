"""The fold jobs against the plain-Python model of the lifecycle."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from linkledger.plans import daily, monthly, reports
from tests import brute
from tests.rows import export_df
from tests.compare import _norm, same_rows, spark_rows

FOLDERS = ["sf0.001", "odd"]


def _model_rows(state):
    return [tuple(_norm(v) for v in row) for row in brute.as_rows(state)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_link_sync_matches_model(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    state, _, _, _ = brute.fold(data_dir)
    ok, msg = same_rows(spark_rows(daily.daily_link_sync(spark, data_dir)), _model_rows(state))
    assert ok, msg


@pytest.mark.parametrize("folder", FOLDERS)
def test_bootstrap_from_empty_matches_model(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    state, _, _, _ = brute.fold(data_dir, start="empty", bootstrap=True)
    ok, msg = same_rows(spark_rows(daily.bootstrap_from_empty(spark, data_dir)), _model_rows(state))
    assert ok, msg


def test_bootstrap_first_run_raises_no_flags(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    sync = daily.DailySync.landed(spark, data_dir)
    first = sync.fold(daily.empty_links(spark), sync.runs()[:1], bootstrap=True)
    assert first.filter("billing_newly_started").count() == 0
    assert first.filter("ever_billed").count() > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_sync_without_export_matches_model(spark, data_root, folder, caplog):
    data_dir = os.path.join(data_root, folder)
    state, _, _, _ = brute.fold(data_dir, with_export=False)
    with caplog.at_level("WARNING"):
        result = daily.daily_sync_without_export(spark, data_dir)
    ok, msg = same_rows(spark_rows(result), _model_rows(state))
    assert ok, msg
    warnings = [r for r in caplog.records if "billing latch skipped" in r.getMessage()]
    assert len(warnings) == 8


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_counts_and_trend_match_model(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    _, model, _, _ = brute.fold(data_dir)
    counts = {r.snapshot_at: r for r in daily.run_change_counts(spark, data_dir).collect()}
    assert len(counts) == len(model)
    for t, c, _ in model:
        got = [r for k, r in counts.items() if _norm(k) == _norm(t)][0]
        for field in ("inserted", "relinked", "updated", "unchanged", "unlinked", "project_count", "sub_account_count"):
            assert getattr(got, field) == c[field], (t, field)
        assert got.inserted + got.relinked + got.updated + got.unchanged == got.project_count
    trend = sorted(spark_rows(daily.daily_status_trend(spark, data_dir)))
    expected = sorted((_norm(t), s, n) for t, _, statuses in model for s, n in statuses.items() if n > 0)
    assert trend == expected


def test_restart_reaches_the_same_state(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    straight = spark_rows(daily.daily_link_sync(spark, data_dir))
    ok, msg = same_rows(spark_rows(daily.daily_sync_restart(spark, data_dir)), straight)
    assert ok, msg


def test_sync_missed_before_a_close_is_made_up_for(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first = daily.DailySync.landed(spark, data_dir)
    synced = first.fold(daily.landing.read_links(spark, data_dir), first.runs()[:7])
    monthly.close_month(spark, synced, first.export, monthly.default_close_time(first.projects), first.work_dir)
    second = daily.DailySync.landed(spark, data_dir, work_dir=first.work_dir)
    resumed = second.resume()
    assert [r["snapshot_at"] for r in second.reports] == first.runs()[7:]
    assert resumed.filter("prev_month_cost > 0").count() > 0  # what the close wrote is still there
    assert second.status_trend().select("snapshot_at").distinct().count() == 8


def test_export_row_that_lands_late_is_latched_by_the_next_sync(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first = daily.DailySync.landed(spark, data_dir)
    runs = first.runs()
    state = first.fold(daily.landing.read_links(spark, data_dir), runs[:7])
    quiet = state.filter("status = 'ACTIVE' AND NOT ever_billed").orderBy("project_id").first()
    # A made-up charge, exported five minutes before the last sync but landed after it.
    late = export_df(spark, [(quiet.sub_account_id, quiet.project_id, "202610", 1.0, "JPY", runs[6] - dt.timedelta(minutes=5), None)])
    second = daily.DailySync.landed(spark, data_dir, work_dir=first.work_dir)
    second.export, second.export_path = second.export.unionByName(late), None
    got = second.resume().filter((F.col("project_id") == quiet.project_id) & (F.col("sub_account_id") == quiet.sub_account_id)).first()
    assert got.ever_billed


def test_zero_cost_after_close_reads_the_closed_state(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    state, _, export, projects = brute.fold(data_dir)
    brute.monthly_close(state, export, brute.close_time(projects))
    want = sorted(r["project_id"] for r in state.values() if r["status"] == "ACTIVE" and r["prev_month_cost"] == 0)
    assert want and sorted(r.project_id for r in reports.zero_cost_after_close(spark, data_dir).collect()) == want


ZONES = """
import sys, tempfile
from pyspark.sql import SparkSession
from linkledger.plans import daily
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC").config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-")).getOrCreate()
for job in (daily.single_daily_run, daily.snapshot_status):
    print(job.__name__, job(spark, sys.argv[1]).selectExpr("count(*)", "count_if(status = 'ACTIVE')", "bit_xor(xxhash64(*))").first())
"""


def test_results_do_not_depend_on_the_zone_of_the_machine(data_root):
    out = set()
    for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
        run = subprocess.run([sys.executable, "-c", ZONES, f"{data_root}/sf0.001"], env=os.environ | {"TZ": zone}, capture_output=True, text=True, timeout=300)
        assert run.returncode == 0, run.stderr[-2000:]
        out.add(run.stdout)
    assert len(out) == 1 and "=0, " not in out.pop()


def test_rerun_of_committed_run_changes_nothing(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    sync = daily.DailySync.landed(spark, data_dir)
    runs = sync.runs()
    once = sync.fold(daily.landing.read_links(spark, data_dir), runs[:3])
    again = sync.run_once(once, runs[2])
    ok, msg = same_rows(spark_rows(again), spark_rows(once))
    assert ok, msg


def test_restart_refuses_a_broken_state(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    with pytest.raises(daily.StateRejected):
        daily.daily_sync_restart(spark, data_dir)


def test_failed_run_leaves_previous_state_readable(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    sync = daily.DailySync.landed(spark, data_dir)
    runs = sync.runs()
    committed = spark_rows(sync.fold(daily.landing.read_links(spark, data_dir), runs[:2]))
    sync.stage()
    sync._validation[runs[2]] = (1, 1, 0)  # a later run whose snapshot is missing a required field
    with pytest.raises(daily.SnapshotRejected):
        sync.fold(sync.store.latest()[1], runs[2:])
    last_run, state = sync.store.latest()
    assert last_run == runs[1]
    assert sorted(spark_rows(state)) == sorted(committed)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_month_end_state_matches_model(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    state, _, export, projects = brute.fold(data_dir)
    brute.monthly_close(state, export, brute.close_time(projects))
    ok, msg = same_rows(spark_rows(monthly.month_end_state(spark, data_dir)), _model_rows(state))
    assert ok, msg


def test_newly_started_latest_is_the_alert_over_the_synced_state(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    state, _, _, _ = brute.fold(data_dir)
    flagged = sorted((r["sub_account_name"] or "", r["project_id"]) for r in state.values() if r["billing_newly_started"])
    got = sorted((r.sub_account_name or "", r.project_id) for r in reports.newly_started_latest(spark, data_dir).collect())
    assert got == flagged


def test_monthly_close_refuses_null_totals(spark, data_root):
    with pytest.raises(monthly.NullCostTotal):
        monthly.monthly_cost_close(spark, os.path.join(data_root, "odd"))


def test_monthly_close_matches_model(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    _, projects, links, export = brute.load(data_dir)
    state = {tuple(r[k] for k in brute.KEY): dict(r) for r in links}
    brute.monthly_close(state, export, brute.close_time(projects))
    ok, msg = same_rows(spark_rows(monthly.monthly_cost_close(spark, data_dir)), _model_rows(state))
    assert ok, msg

"""Sinks: outbox reruns, partitioned export landing, CSV round trip, staging overwrite."""

import datetime as dt
import os

from pyspark.sql import functions as F

from linkledger import schemas
from linkledger.sources.csv_export import export_snapshot_csv, read_snapshot_csv
from linkledger.sources.export import ingest_export, read_ingested
from linkledger.sources.outbox import read_outbox, write_outbox
from linkledger.sources.state import CLOSE, SYNC, StateStore
from tests.rows import export_df, link, links_df, ts

UTC = dt.timezone.utc


def _messages(spark, *rules):
    return spark.createDataFrame(
        [(r, "#c", f"text of {r}", 1, False) for r in rules],
        "rule string, channel string, text string, result_count long, truncated boolean",
    )


def test_outbox_rerun_replaces_only_its_own_run(spark, scratch):
    path = os.path.join(scratch, "outbox")
    day1, day2 = ts("2026-10-05 00:00:00"), ts("2026-10-06 00:00:00")
    write_outbox(_messages(spark, "a", "b"), path, day1)
    write_outbox(_messages(spark, "a"), path, day2)
    write_outbox(_messages(spark, "c"), path, day1)
    assert sorted(r.rule for r in read_outbox(spark, path, day1).collect()) == ["c"]
    assert sorted(r.rule for r in read_outbox(spark, path, day2).collect()) == ["a"]


def test_ingested_export_is_partitioned_and_pruned(spark, scratch):
    path = os.path.join(scratch, "export")
    t = ts("2026-10-01 00:00:00")
    ingest_export(export_df(spark, [("S1", "p1", "202608", 1.0, "JPY", t, None), ("S1", None, "202609", 2.0, "JPY", t, None)]), path)
    assert sorted(f for f in os.listdir(path) if f.startswith("invoice_month=")) == [
        "invoice_month=202608",
        "invoice_month=202609",
    ]
    only = read_ingested(spark, path, ["202609"])
    assert "PartitionFilters: [isnotnull(invoice_month" in only._jdf.queryExecution().executedPlan().toString()
    assert [(r.project_id, r.cost) for r in only.collect()] == [(None, 2.0)]


def test_listing_csv_round_trip_keeps_names_exactly(spark, scratch):
    # Made-up names with spaces, quotes, commas and a line break, as dirty listings carry them.
    names = ["  Padded Co  ", 'Quote "Q" Inc', "Comma, Ltd", "Line\nBreak KK", None, "全角　スペース"]
    rows = [("P", f"S{i}", n, True, f"p{i}", i % 2 == 0) for i, n in enumerate(names)] + [("P", "S9", "x", True, "", True)]
    snap = spark.createDataFrame(rows, "parent_account_id string, sub_account_id string, sub_account_name string, sub_account_open boolean, project_id string, billing_enabled boolean")
    path = os.path.join(scratch, "csv")
    export_snapshot_csv(snap, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        header = fh.readline().strip()
    assert header == '"parent_account_id","sub_account_id","sub_account_name","sub_account_open","project_id","billing_enabled"'
    back = {r.project_id: r.sub_account_name for r in read_snapshot_csv(spark, path).collect()}
    assert back == {f"p{i}": n for i, n in enumerate(names)}


def test_state_store_keeps_versions_and_reads_the_newest(spark, scratch):
    store = StateStore(spark, os.path.join(scratch, "state"))
    assert store.latest() is None
    t1, t2 = ts("2026-09-27 17:00:00"), ts("2026-09-28 17:00:00")
    store.commit(links_df(spark, link(project_id="a")), t1)
    store.commit(links_df(spark, link(project_id="a"), link(project_id="b")), t2)
    run, state = store.latest()
    assert run == t2 and state.count() == 2
    store.commit(links_df(spark, link(project_id="c")), t2 + dt.timedelta(hours=1), job=CLOSE)
    assert store.last_run(SYNC) == t2
    assert [r.project_id for r in store.latest()[1].collect()] == ["c"]
    trend = {(r.run_at, r.n) for r in store.versions().groupBy("run_at").agg(F.count("*").alias("n")).collect()}
    assert trend == {(t1.replace(tzinfo=None), 1), (t2.replace(tzinfo=None), 2)}
    assert schemas.LINK_COLUMNS == store.latest()[1].columns

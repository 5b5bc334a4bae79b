"""Single-step cases of the lifecycle operators, on hand-built rows."""

from pyspark.sql import functions as F

from linkledger.operators import lifecycle as lc
from linkledger.operators import snapshot as snap_ops
from linkledger import schemas
from tests.rows import export_df, link, links_df, snap, snapshot_df, ts


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_reset_clears_once_local_midnight_passed(spark):
    # 14:59:59 UTC is 23:59:59 in Tokyo; a run at 15:00:00 UTC is already the next local day.
    links = links_df(spark, link(billing_newly_started=True, last_fetched_at=ts("2026-09-27 14:59:59")))
    r = _one(lc.reset_newly_started(links, ts("2026-09-27 15:00:00")))
    assert r.billing_newly_started is False
    assert r.updated_at == ts("2026-01-01 00:00:00").replace(tzinfo=None)


def test_reset_keeps_same_day_flag(spark):
    links = links_df(spark, link(billing_newly_started=True, last_fetched_at=ts("2026-09-27 15:00:00")))
    assert _one(lc.reset_newly_started(links, ts("2026-09-28 14:00:00"))).billing_newly_started is True


def test_status_rule_disabled_wins_over_closed(spark):
    df = snapshot_df(
        spark,
        snap(project_id="a", billing_enabled=False, sub_account_open=False),
        snap(project_id="b", billing_enabled=True, sub_account_open=False),
        snap(project_id="c"),
    )
    got = {r.project_id: r.status for r in snap_ops.with_status(df).collect()}
    assert got == {"a": "BILLING_DISABLED", "b": "SUB_CLOSED", "c": "ACTIVE"}


def test_refresh_moves_updated_at_only_on_null_safe_change(spark):
    t = ts("2026-09-27 17:00:00")
    old = links_df(
        spark,
        link(project_id="null-to-value", sub_account_name=None),
        link(project_id="value-to-null", sub_account_name="X"),
        link(project_id="null-to-null", sub_account_name=None),
    )
    new = snapshot_df(
        spark,
        snap(project_id="null-to-value", sub_account_name="X"),
        snap(project_id="value-to-null", sub_account_name=None),
        snap(project_id="null-to-null", sub_account_name=None),
    )
    got = {r.project_id: r for r in lc.merge_snapshot(old, new, t).collect()}
    moved = t.replace(tzinfo=None)
    assert got["null-to-value"].updated_at == moved
    assert got["value-to-null"].updated_at == moved
    assert got["null-to-null"].updated_at == ts("2026-01-01 00:00:00").replace(tzinfo=None)
    assert all(r.last_fetched_at == moved for r in got.values())


def test_unlink_is_strictly_before_the_run(spark):
    t = ts("2026-09-27 17:00:00")
    links = links_df(spark, link(project_id="seen", last_fetched_at=t), link(project_id="gone"))
    got = {r.project_id: r for r in lc.mark_unlinked(links, t).collect()}
    assert got["seen"].status == "ACTIVE"
    assert got["gone"].status == "UNLINKED"
    assert got["gone"].unlinked_at == t.replace(tzinfo=None)


def test_seen_missing_missing_seen_missing(spark):
    times = [ts(f"2026-09-{d} 17:00:00") for d in (21, 22, 23, 24, 25)]
    seen = [True, False, False, True, False]
    state = links_df(spark)
    unlinked = []
    for t, present in zip(times, seen):
        snapshot = snapshot_df(spark, snap()) if present else snapshot_df(spark)
        state = lc.mark_unlinked(lc.merge_snapshot(state, snapshot, t), t).select(*schemas.LINK_COLUMNS)
        state = spark.createDataFrame(state.collect(), schemas.LINKS)
        unlinked.append(_one(state).unlinked_at)
    naive = [t.replace(tzinfo=None) for t in times]
    assert unlinked == [None, naive[1], naive[1], None, naive[4]]
    final = _one(state)
    assert final.link_count == 2
    assert final.relinked_at == naive[3]
    assert final.linked_at == naive[0]


def test_first_month_is_earliest_month_with_any_row(spark):
    export = export_df(
        spark,
        [("S1", "p1", "202601", 0.0, "JPY", ts("2026-02-01 00:00:00"), None),
         ("S1", "p1", "202602", 10.0, "JPY", ts("2026-03-01 00:00:00"), None)],
    )
    from linkledger.sources.export import flatten_export

    r = _one(lc.billed_history(flatten_export(export)))
    assert (r.first_billed_month, r.total_cost) == ("202601", 10.0)


def test_offsetting_costs_are_not_billed(spark):
    from linkledger.sources.export import flatten_export

    export = export_df(
        spark,
        [("S1", "p1", "202601", 10.0, "JPY", ts("2026-02-01 00:00:00"), None),
         ("S1", "p1", "202601", -10.0, "JPY", ts("2026-02-01 00:00:00"), None),
         ("S1", "p2", "202601", None, "JPY", ts("2026-02-01 00:00:00"), None)],
    )
    assert lc.billed_history(flatten_export(export)).count() == 0


def test_first_billing_while_unlinked_is_not_flagged(spark):
    t = ts("2026-09-27 17:00:00")
    links = links_df(
        spark,
        link(project_id="p1", status="UNLINKED", unlinked_at=ts("2026-09-01 17:00:00")),
        link(project_id="p2"),
        link(project_id="p3", ever_billed=True, first_billed_month="202605"),
        link(project_id="p4", ever_billed=True, first_billed_month="202601"),
    )
    history = spark.createDataFrame(
        [("p1", "S1", "202603", 5.0), ("p2", "S1", "202604", 5.0), ("p3", "S1", "202602", 5.0), ("p4", "S1", "202602", 5.0)],
        "project_id string, sub_account_id string, first_billed_month string, total_cost double",
    )
    got = {r.project_id: r for r in lc.merge_billed(links, history, t).collect()}
    moved = t.replace(tzinfo=None)
    assert (got["p1"].ever_billed, got["p1"].billing_newly_started, got["p1"].updated_at) == (True, False, moved)
    assert (got["p2"].ever_billed, got["p2"].billing_newly_started, got["p2"].first_billed_month) == (True, True, "202604")
    assert (got["p3"].first_billed_month, got["p3"].billing_newly_started, got["p3"].updated_at) == ("202602", False, moved)
    assert (got["p4"].first_billed_month, got["p4"].updated_at) == ("202601", ts("2026-01-01 00:00:00").replace(tzinfo=None))


def test_merge_billed_without_raising_flags(spark):
    links = links_df(spark, link())
    history = spark.createDataFrame([("p1", "S1", "202603", 5.0)], "project_id string, sub_account_id string, first_billed_month string, total_cost double")
    r = _one(lc.merge_billed(links, history, ts("2026-09-27 17:00:00"), raise_flag=False))
    assert (r.ever_billed, r.billing_newly_started) == (True, False)


def test_history_by_run_equals_history_per_cutoff(spark):
    from linkledger.sources.export import flatten_export

    runs = [ts("2026-09-27 17:00:00"), ts("2026-09-28 17:00:00"), ts("2026-09-29 17:00:00")]
    export = flatten_export(
        export_df(
            spark,
            [("S1", "p1", "202609", 1.0, "JPY", ts("2026-09-27 17:00:00"), None),
             ("S1", "p1", "202608", 0.0, "JPY", ts("2026-09-28 10:00:00"), None),
             ("S1", "p2", "202609", -1.0, "JPY", ts("2026-09-27 00:00:00"), None),
             ("S1", "p2", "202609", 3.0, "JPY", ts("2026-09-29 17:00:00"), None),
             ("S1", "p3", "202609", 9.0, "JPY", ts("2026-09-30 00:00:00"), None)],
        )
    )
    buckets = lc.history_by_run(export, runs)
    for i, t in enumerate(runs):
        direct = lc.billed_history(export.filter(F.col("export_time") <= F.lit(t))).collect()
        by_run = lc.billed_history_as_of(buckets, i).collect()
        assert sorted(direct) == sorted(by_run)


def test_duplicate_snapshot_keys_are_reported(spark):
    df = snapshot_df(spark, snap(sub_account_name="A"), snap(sub_account_name="B"), snap(project_id="p2", billing_enabled=None))
    df = df.withColumn("snapshot_at", F.lit(ts("2026-09-27 17:00:00")))
    r = _one(snap_ops.validate_snapshots(df))
    assert (r.rows, r.null_required, r.duplicate_keys) == (3, 1, 1)


def test_snapshot_joins_each_sync_with_its_own_listings(spark):
    early, late = ts("2027-02-01 17:00:00"), ts("2027-02-02 17:00:00")

    def account(i, name, opened, at, parent="HQ"):
        return (f"billingAccounts/{i}", name, opened, f"billingAccounts/{parent}", at)

    def project(i, of, enabled, at):
        return (f"projects/{i}/billingInfo", i, f"billingAccounts/{of}", enabled, at)

    accounts = [account("AA", "\u3000Bakery ", True, early), account("AA", "Bakery", False, late), account("BB", " ", True, late), account("CC", "Rival", True, late, "ELSE")]
    projects = [project("till", "AA", True, early), project("till", "BB", True, late), project("oven", "AA", False, late), project("spy", "CC", True, late), project("lost", "DD", True, late)]
    a = spark.createDataFrame(accounts + accounts[:1], schemas.ACCOUNTS)
    p = spark.createDataFrame(projects + projects[1:2], schemas.PROJECTS)
    both = snap_ops.build_snapshots(a, p, "HQ")
    assert both.count() == 3
    got = {(r.sub_account_id, r.project_id): (r.billing_enabled, r.sub_account_open) for r in snap_ops.build_snapshots(a, p, "HQ", late).collect()}
    assert got == {("BB", "till"): (True, True), ("AA", "oven"): (False, False)}


def test_history_keeps_the_smallest_month_as_text(spark):
    from linkledger.sources.export import flatten_export

    t = ts("2026-09-27 17:00:00")
    rows = [("S1", "p1", "202609", 1.0), ("S1", "p1", "2026-08", 0.0), ("S1", "p2", "2026-08", 2.0)]
    flat = flatten_export(export_df(spark, [(*r, "JPY", t, None) for r in rows]))
    want = {"p1": "2026-08", "p2": "2026-08"}
    assert {r.project_id: r.first_billed_month for r in lc.billed_history(flat).collect()} == want
    assert {r.project_id: r.first_billed_month for r in lc.billed_history_as_of(lc.history_by_run(flat, [t]), 0).collect()} == want

"""Totals of export files against the export itself, while files land late, change, merge and vanish."""

import datetime as dt
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkledger import schemas
from linkledger.operators import lifecycle as lc
from linkledger.plans import daily
from linkledger.sources import export_totals
from linkledger.sources.export import flatten_export
from linkledger.sources.export_totals import ExportTotals
from tests.compare import same_rows, spark_rows
from tests.rows import export_df, ts

RUNS = [ts(f"2026-09-{day:02d} 17:00:00") for day in (10, 11, 12, 13)]
NOON, EVENING = dt.timedelta(hours=-5), dt.timedelta(hours=2)


class Export:
    """An export folder whose files the test writes one by one."""

    def __init__(self, spark, folder, seed=1):
        self.spark, self.folder, self.draw = spark, Path(folder, "export"), random.Random(seed)
        self.folder.mkdir()
        self.totals = ExportTotals(spark, str(self.folder), f"{folder}/totals")

    def land(self, name, *times, n=30):
        rows = []
        for _ in range(n):
            project = self.draw.choice([..., None, "", "p1", "p1", "p1", "p2", "p3"])
            cost = self.draw.choice([None, 0.0, -2.5, 1.25, 3.0])
            rows.append((self.draw.choice(["S1", "S2"]), project, self.draw.choice(["202608", "202609"]), cost, "JPY", self.draw.choice(times), None))
        pq.write_table(export_df(self.spark, rows).toArrow(), self.folder / f"{name}.parquet")

    def check(self, runs):
        """The totals give every run the history that the export gives; returns the batch of each file."""
        flat = flatten_export(self.spark.read.schema(schemas.EXPORT).parquet(str(self.folder)))
        history = lc.history_by_run(self.totals.as_of(runs), runs)
        for i, t in enumerate(runs):
            want = lc.billed_history(flat.where(F.col("export_time") <= F.lit(t)))
            assert sorted(map(str, lc.billed_history_as_of(history, i).collect())) == sorted(map(str, want.collect())), t
        return {r.file.rsplit("/", 1)[-1].removesuffix(".parquet"): r.batch for r in self.totals.summed().collect()}


def test_only_new_and_straddling_files_are_read(spark, scratch):
    export = Export(spark, scratch)
    export.land("a", RUNS[0] + NOON, RUNS[0], RUNS[0] + EVENING)
    export.land("b", RUNS[1] + NOON, RUNS[1] + EVENING)
    export.land("tail", RUNS[1] + EVENING, RUNS[2] + NOON, RUNS[2] + EVENING)
    export.land("none", None, n=3)
    first = export.check(RUNS[:2])
    assert set(first) == {"a", "b", "tail", "none"} and len(set(first.values())) == 1
    assert export.check(RUNS[:2]) == first
    export.land("late", RUNS[0] - dt.timedelta(days=30), n=50)
    second = export.check(RUNS[:3])
    changed = {f for f in second if second[f] != first.get(f)}
    assert changed == {"late", "tail"}  # the tail has rows on both sides of the third sync
    export.land("c", RUNS[3] + NOON)
    third = export.check(RUNS)
    assert {f for f in third if third[f] != second.get(f)} == {"c"}


def test_merged_removed_and_rewritten_files(spark, scratch):
    export = Export(spark, scratch, seed=2)
    for i, name in enumerate("abcd"):
        export.land(name, RUNS[i % 2] + NOON, RUNS[i % 2] + EVENING)
    first = export.check(RUNS[:2])
    merged = [export.folder / f"{name}.parquet" for name in "ab"]
    pq.write_table(pq.ParquetDataset(merged).read(), export.folder / "ab.parquet")
    for file in merged:
        file.unlink()
    second = export.check(RUNS[:2])
    assert set(second) == {"ab", "c", "d"} and second["c"] == first["c"] != second["ab"]
    (export.folder / "c.parquet").unlink()
    export.check(RUNS[:2])
    export.land("d", RUNS[0], n=77)
    third = export.check(RUNS[:2])
    assert third["d"] != second["d"] and third["ab"] == second["ab"]


def test_a_failure_while_summing_changes_nothing(spark, scratch, monkeypatch):
    export = Export(spark, scratch, seed=3)
    export.land("a", RUNS[0])
    first = export.check(RUNS[:1])
    export.land("b", RUNS[0])
    with monkeypatch.context() as patch:
        patch.setattr(export.totals.store, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            export.totals.as_of(RUNS[:1])
    assert {r.batch for r in export.totals.summed().collect()} == set(first.values())
    assert export.check(RUNS[:1]).keys() == {"a", "b"}


def test_many_batches_are_merged(spark, scratch, monkeypatch):
    monkeypatch.setattr(export_totals, "MOST_BATCHES", 2)
    export = Export(spark, scratch, seed=4)
    for name in "abcd":
        export.land(name, RUNS[0] + NOON, RUNS[0] + EVENING)
        batches = export.check(RUNS[:1])
        assert batches.keys() >= {name} and len(set(batches.values())) <= 2
    assert len(set(batches.values())) == 2


def test_a_later_sync_continues_from_the_totals(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first = daily.DailySync.landed(spark, folder)
    first.fold(daily.landing.read_links(spark, folder), first.runs()[:7])
    second = daily.DailySync.landed(spark, folder, work_dir=first.work_dir)
    resumed = second.resume()
    totals = ExportTotals(spark, first.export_path, f"{first.work_dir}/export-totals")
    assert totals.store.commits().count() == 1  # the second sync found every file summed
    ok, message = same_rows(spark_rows(resumed), spark_rows(daily.daily_link_sync(spark, folder)))
    assert ok, message

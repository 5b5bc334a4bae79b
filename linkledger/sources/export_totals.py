"""Billing totals of every export file, so that a sync reads only files it has not summed yet.

The export is the largest table.  It is appended to, compacted and trimmed, and its rows may land long
after their export time.  Each file is summed once, per link, invoice month and span between two
syncs.  A list of the summed files says which totals count: those of files that lie in the export
folder now, unchanged.  So a file that lands late is added, a removed one no longer counts, and a
compaction replaces the files that it merged.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkledger import schemas
from linkledger.functions.timefn import ts_lit
from linkledger.sources.export import flatten_export
from linkledger.sources.state import StateStore

log = logging.getLogger(__name__)

#: Every sync that reads files adds a folder of totals; so many are merged into one.
MOST_BATCHES = 32

SUMMED_FILES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("batch", T.StringType()),
        # The smallest and largest export time in each span between two syncs.
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("first", T.TimestampType()), T.StructField("last", T.TimestampType())]))),
    ]
)
TOTALS = "file string, project_id string, sub_account_id string, invoice_month string, cost double, first_export timestamp, export_time timestamp, batch string"


class ExportTotals:
    """Totals of the export files under ``export_path``, kept under ``root`` from one sync to the next.

    A sync that fails while summing leaves the list of summed files as it was; the next one sums the same
    files again.  Folders that no list names any more are left for the workspace to clean.
    """

    def __init__(self, spark: SparkSession, export_path: str, root: str):
        self.spark = spark
        self.export_path = export_path
        self.path = f"{root.rstrip('/')}/totals"
        self.store = StateStore(spark, root, SUMMED_FILES)

    def files(self) -> DataFrame:
        """The files of the export folder; their content is not read."""
        found = self.spark.read.format("binaryFile").load(self.export_path)
        return found.select(F.col("_metadata.file_path").alias("file"), F.col("length").alias("bytes"), F.col("modificationTime").alias("modified_at"))

    def summed(self) -> DataFrame:
        """The files summed so far, as of the last sync."""
        last = self.store.latest()
        return last[1] if last else self.spark.createDataFrame([], SUMMED_FILES)

    def as_of(self, runs: list[dt.datetime]) -> DataFrame:
        """Flat export rows summed so far that no sync in ``runs`` can tell from the export itself.

        Rows have ``project_id``, ``sub_account_id``, ``invoice_month``, ``cost`` and ``export_time``.  Each
        stands for rows that the same syncs see.  Only files not summed before are read, and those in
        which a span has rows on both sides of a new sync.
        """
        times = F.array(*[ts_lit(t) for t in sorted(runs)])
        files = self.files()
        mixed = F.exists("spans", lambda s: F.exists(times, lambda t: (s["first"] <= t) & (t < s["last"])))
        kept = self.summed().join(files, ["file", "bytes", "modified_at"], "left_semi").where(~F.coalesce(mixed, F.lit(False)))
        fresh = files.join(kept, "file", "left_anti")
        names = [r.file for r in fresh.select("file").collect()]
        batches = [r.batch for r in kept.select("batch").distinct().collect()]
        log.info("summing %d export files; totals of %d earlier syncs still count", len(names), len(batches))
        if names:
            batch = uuid.uuid4().hex[:12]
            self._sum(names, times, whole=not batches).write.parquet(f"{self.path}/batch={batch}")
            if len(batches) >= MOST_BATCHES:
                self._totals(kept).drop("batch").write.mode("append").parquet(f"{self.path}/batch={batch}")
                kept, batches = kept.withColumn("batch", F.lit(batch)), []
            new = self._totals(fresh.select("file", F.lit(batch).alias("batch")))
            spans = new.groupBy("file", _slot(times)).agg(F.struct(F.min("first_export").alias("first"), F.max("export_time").alias("last")).alias("span"))
            spans = spans.groupBy("file").agg(F.collect_list("span").alias("spans"))
            listed = fresh.join(spans, "file", "left").withColumn("batch", F.lit(batch))
            kept = self.store.commit(kept.unionByName(listed), max(runs))
        return self._totals(kept).select("project_id", "sub_account_id", "invoice_month", "cost", "export_time")

    def _sum(self, names: list[str], times: Column, whole: bool) -> DataFrame:
        """Totals of some files, or of all."""
        file = F.col("_metadata.file_path")
        export = self.spark.read.schema(schemas.EXPORT).parquet(self.export_path)
        if not whole:
            export = export.where(file.isin(names))  # prunes the other files from the scan
        rows = flatten_export(export).select("*", file.alias("file")).where("export_time IS NOT NULL")
        keys = ["file", "project_id", "sub_account_id", "invoice_month"]
        sums = [F.sum("cost").alias("cost"), F.min("export_time").alias("first_export"), F.max("export_time").alias("last_export")]
        return rows.groupBy(*keys, _slot(times).alias("slot")).agg(*sums).select(*keys, "cost", "first_export", F.col("last_export").alias("export_time"))

    def _totals(self, files: DataFrame) -> DataFrame:
        """The totals of the given files (``file``, ``batch``)."""
        return self.spark.read.schema(TOTALS).parquet(self.path).join(files.select("file", "batch"), ["file", "batch"], "left_semi")


def _slot(times: Column) -> Column:
    """How many of the syncs came before a row was exported."""
    return F.size(F.filter(times, lambda t: t < F.col("export_time")))

"""The link state table, kept as immutable versions with a commit log.

Parquet has no MERGE or transactions, so each run writes the complete new
state to a folder of its own, and only then appends a row to the commit log.
Readers take the version logged last: a run that fails before the log row
is written leaves the previous state readable, and a rerun never overwrites
a committed version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkledger import schemas
from linkledger.functions.timefn import from_micros, instant, latest_instant

COMMIT_LOG = T.StructType(
    [
        T.StructField("run_at", T.TimestampType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("job", T.StringType(), False),
    ]
)


SYNC, CLOSE = "sync", "close"  # the jobs that commit a state


def missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def empty_links(spark: SparkSession) -> DataFrame:
    """An empty typed state table: the state before the first run."""
    return spark.createDataFrame([], schemas.LINKS)


def conform_links(links: DataFrame) -> DataFrame:
    """Project any DataFrame with the state columns onto the declared column order and types."""
    return links.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.LINKS.fields])


def run_key(run_at: dt.datetime | str) -> str:
    """Folder-safe UTC stamp of a run, e.g. ``20260927T170000Z``."""
    return instant(run_at).strftime("%Y%m%dT%H%M%S%fZ").replace("000000Z", "Z")


class StateStore:
    """Versioned tables under ``root``: ``versions/<run>-<attempt>/`` plus a ``commits/`` log.

    ``schema`` is the table's declared schema (the link state by default).
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = schemas.LINKS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _log_path(self) -> str:
        return f"{self.root}/commits"

    def commits(self) -> DataFrame:
        """The commit log; empty before the first commit."""
        try:
            return self.spark.read.schema(COMMIT_LOG).json(self._log_path)
        except AnalysisException as error:
            if not missing_path(error):
                raise
            return self.spark.createDataFrame([], COMMIT_LOG)

    def last_run(self, job: str) -> dt.datetime | None:
        """The latest run that ``job`` committed."""
        return latest_instant(self.commits().filter(F.col("job") == job), "run_at")

    def latest(self) -> tuple[dt.datetime, DataFrame] | None:
        """The run that committed last and the rows it left, or None."""
        order = [F.col("committed_at").desc(), F.col("run_at").desc()]
        row = self.commits().orderBy(*order).select(F.unix_micros("run_at").alias("run_us"), "path").limit(1).collect()
        if not row:
            return None
        return from_micros(row[0].run_us), self.spark.read.schema(self.schema).parquet(row[0].path)

    def versions(self) -> DataFrame:
        """The rows that every committed sync left, tagged with ``run_at``, read in one scan.

        When a run was committed more than once, its newest commit is used.
        Commits of the monthly close are no syncs and are left out.
        """
        newest = (
            self.commits()
            .filter(F.col("job") == SYNC)
            .groupBy("run_at")
            .agg(F.max_by("path", "committed_at").alias("path"))
            .withColumn("version", F.substring_index("path", "/", -1))
        )
        paths = [r.path for r in newest.select("path").collect()]
        if not paths:
            tagged = T.StructType(schemas.LINKS.fields + [T.StructField("run_at", T.TimestampType())])
            return self.spark.createDataFrame([], tagged)
        rows = (
            self.spark.read.schema(schemas.LINKS)
            .parquet(*paths)
            .withColumn("version", F.regexp_extract(F.col("_metadata.file_path"), r"/versions/([^/]+)/", 1))
        )
        return rows.join(F.broadcast(newest.select("version", "run_at")), "version").drop("version")

    def commit(self, links: DataFrame, run_at: dt.datetime | str, check=None, job: str = SYNC) -> DataFrame:
        """Write ``links`` as the state after ``run_at``, log the commit, and return the written rows.

        ``check``, when given, runs after the write and before the log row: if
        it raises, the written folder is never committed and readers keep the
        previous version.
        """
        path = f"{self.root}/versions/{run_key(run_at)}-{uuid.uuid4().hex[:8]}"
        rows = conform_links(links) if self.schema is schemas.LINKS else links.select(*self.schema.fieldNames())
        rows.write.mode("errorifexists").parquet(path)
        if check is not None:
            check()
        now = dt.datetime.now(dt.timezone.utc)
        entry = self.spark.createDataFrame([(instant(run_at), path, now, job)], COMMIT_LOG)
        entry.coalesce(1).write.mode("append").json(self._log_path)
        return self.spark.read.schema(self.schema).parquet(path)

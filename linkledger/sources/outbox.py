"""The outbox: one outgoing chat message per rule that fired, partitioned by run.

Delivery reads the outbox; a rerun of the same run replaces only that run's
partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkledger import schemas
from linkledger.sources.state import run_key


def write_outbox(messages: DataFrame, path: str, run_at: dt.datetime | str) -> None:
    """Write (rule, channel, text, result_count, truncated) rows as the outbox of ``run_at``.

    A row with a NULL rule is no message; alone, it empties the run's outbox.
    """
    (
        messages.select(
            "rule",
            F.lit(run_at).cast("timestamp").alias("run_at"),
            "channel",
            "text",
            "result_count",
            "truncated",
            F.lit(run_key(run_at)).alias("run"),
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run")
        .parquet(path)
    )


def read_outbox(spark: SparkSession, path: str, run_at: dt.datetime | str | None = None) -> DataFrame:
    stored = T.StructType(schemas.OUTBOX.fields + [T.StructField("run", T.StringType())])
    rows = spark.read.schema(stored).parquet(path).filter(F.col("rule").isNotNull())
    if run_at is not None:
        rows = rows.filter(F.col("run") == run_key(run_at))
    return rows.select(*schemas.OUTBOX.fieldNames())

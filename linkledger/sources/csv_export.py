"""A snapshot as a quoted CSV file for people to check by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column order of the file: parent, sub-account, name, open, project, enabled.
CSV_SNAPSHOT = T.StructType(
    [
        T.StructField("parent_account_id", T.StringType()),
        T.StructField("sub_account_id", T.StringType()),
        T.StructField("sub_account_name", T.StringType()),
        T.StructField("sub_account_open", T.BooleanType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("billing_enabled", T.BooleanType()),
    ]
)


# Header row; quotes inside a field are doubled (RFC 4180); spaces around names are kept.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_snapshot_csv(snapshot: DataFrame, path: str) -> None:
    """Write one CSV file with a header, every field quoted, skipping rows with an empty project id.

    The file is meant for reading by hand, so it is written by a single task
    after the snapshot itself has been computed in parallel.
    """
    rows = snapshot.filter(F.col("project_id") != "").select(*CSV_SNAPSHOT.fieldNames())
    (
        rows.repartition(1)
        .write.options(**_CSV_OPTIONS)
        .option("quoteAll", True)
        .csv(path)
    )


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CSV_SNAPSHOT).options(**_CSV_OPTIONS).option("multiLine", True).csv(path)

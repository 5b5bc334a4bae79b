"""Intermediate tables in the shared folder, so that a lost executor costs no more than the step it ran."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.sources.workspace import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back: lineage ends here."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def field(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(df: DataFrame, **more: Column) -> DataFrame:
    """Every row of ``df`` in one column ``row`` beside the columns of ``more``, so that no names clash; ``row.*`` unpacks it."""
    return df.select(F.struct(*map(field, df.columns)).alias("row"), *(c.alias(name) for name, c in more.items()))

"""Chat digests of alert results.

A digest is one row per non-empty result: a bold title, a code block of the
first rows (one per line, ``column: value`` pairs joined by `` | ``), and a
note of how many rows were left out.  Only the first rows and the row count
leave the executors; the full result is never collected.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkledger import settings
from linkledger.functions.render import value_text

DIGEST = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("result_count", T.LongType()),
        T.StructField("truncated", T.BooleanType()),
    ]
)


def line_of(result: DataFrame, labels: dict[str, str] | None = None):
    """The digest line of a result row, from every output column in order.

    ``labels`` renames columns in the text (for example to the team's language).
    """
    labels = labels or {}
    parts = [
        F.concat(F.lit(f"{labels.get(f.name, f.name)}: "), value_text(result[f.name], f.dataType))
        for f in result.schema.fields
    ]
    return F.concat_ws(" | ", *parts)


def sort_order(result: DataFrame) -> list[Column] | None:
    """The columns that put ``result`` in its own order, ties settled by every column; None if they can't be told.

    The order is read from the analysed query, so it is exactly what its ORDER BY means.  It can't be told
    from the result if the query sorts by something that it doesn't return, or in a session without a local
    Spark, which doesn't show its analysed query.
    """
    frame = getattr(result, "_jdf", None)
    if frame is None:
        return None
    plan = frame.queryExecution().analyzed()
    while plan.nodeName() in ("GlobalLimit", "LocalLimit", "SubqueryAlias"):
        plan = plan.children().apply(0)
    keys = []
    if plan.nodeName() == "Sort":
        for i in range(plan.order().size()):
            key = plan.order().apply(i)
            column = F.expr(key.child().sql())
            last = "LAST" in key.nullOrdering().sql()
            if "DESC" in key.direction().sql():
                keys.append(column.desc_nulls_last() if last else column.desc_nulls_first())
            else:
                keys.append(column.asc_nulls_last() if last else column.asc_nulls_first())
    else:
        while plan.nodeName() == "Project" and plan.children().size() == 1:
            plan = plan.children().apply(0)
            if plan.nodeName() == "Sort":
                return None
    order = [*keys, *[result[f"`{f.name}`"] for f in result.schema.fields if _orderable(f.dataType)]]
    try:
        result.orderBy(*order)
    except AnalysisException:  # two output columns of one name, or a key that the result hides
        return None
    return order


def _orderable(kind: T.DataType) -> bool:
    if isinstance(kind, (T.MapType, T.VariantType)):
        return False
    if isinstance(kind, T.ArrayType):
        return _orderable(kind.elementType)
    return not isinstance(kind, T.StructType) or all(_orderable(f.dataType) for f in kind.fields)


def alert_digest(
    result: DataFrame,
    rule: str,
    title: str,
    max_rows: int = settings.DIGEST_ROWS,
    labels: dict[str, str] | None = None,
) -> DataFrame:
    """The digest of an ordered result: no row when it is empty, else one (rule, text, result_count, truncated).

    ``result`` must be in digest order.  Its sort keys are taken over, so each task keeps only its first
    ``max_rows`` rows and nothing is sorted as a whole.  Where the keys can't be told, the whole result is sorted as
    it asks and numbered: a global sort is range-partitioned, so ``monotonically_increasing_id`` grows with it.
    The row count comes from a separate global count.
    """
    order = sort_order(result)
    if order:
        top = result.orderBy(*order).limit(max_rows).withColumn("_pos", F.monotonically_increasing_id())
    else:
        top = result.withColumn("_pos", F.monotonically_increasing_id()).orderBy("_pos").limit(max_rows)
    entries = top.select(F.struct(F.col("_pos").alias("pos"), line_of(result, labels).alias("line")).alias("_e"))
    entry_type = entries.schema["_e"].dataType
    count = result.agg(F.count(F.lit(1)).alias("_n"))
    both = entries.select("_e", F.lit(None).cast("long").alias("_n")).unionByName(
        count.select(F.lit(None).cast(entry_type).alias("_e"), "_n")
    )
    folded = both.agg(F.array_sort(F.collect_list("_e")).alias("_es"), F.max("_n").alias("_n"))
    lines = F.array_join(F.transform(F.col("_es"), lambda e: e["line"]), "\n")
    left_out = F.col("_n") - F.lit(max_rows)
    note = F.when(left_out > 0, F.concat(F.lit("\n_... "), left_out.cast("string"), F.lit(" more rows_"))).otherwise(
        F.lit("")
    )
    text = F.concat(F.lit(f"*{title}*\n```"), lines, F.lit("```"), note)
    return folded.filter(F.col("_n") > 0).select(
        F.lit(rule).alias("rule"),
        text.alias("text"),
        F.col("_n").alias("result_count"),
        (F.col("_n") > max_rows).alias("truncated"),
    )


def union_all(frames: list[DataFrame], schema: T.StructType, spark) -> DataFrame:
    """Union of same-shaped frames; an empty list gives an empty frame of ``schema``."""
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

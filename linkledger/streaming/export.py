"""Running export cost totals kept current as export rows arrive.

Late rows for old invoice months still count, so the aggregate has no
watermark: its state holds one row per (sub-account, project, month), which
grows with the number of keys, not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.sources.export import flatten_export


def cost_total_updates(export: DataFrame) -> DataFrame:
    """Cost and row count per (sub-account, project, invoice month), projectless charges left out (update mode)."""
    flat = flatten_export(export)
    return (
        flat.filter(F.col("project_id").isNotNull() & (F.col("project_id") != ""))
        .groupBy("sub_account_id", "project_id", "invoice_month")
        .agg(F.sum("cost").alias("total_cost"), F.count(F.lit(1)).alias("row_count"))
    )

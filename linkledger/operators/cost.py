"""Monthly cost: last month's total per link, behind a coverage guard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger import schemas
from linkledger.functions.timefn import ts_lit


def monthly_cost(flat_export: DataFrame, month: str, cutoff: dt.datetime | str | None = None) -> DataFrame:
    """Per (project, sub-account) for one invoice month: total cost, one currency label, distinct currencies.

    Rows without a project (NULL or '') are left out.  Amounts in different
    currencies are added as they are; the label is the smallest currency.
    The aggregate runs in two hash-aggregate levels, per (key, currency) then
    per key, so the export-sized pass never needs a sort-based aggregate.
    """
    rows = flat_export.filter(
        (F.col("invoice_month") == month) & F.col("project_id").isNotNull() & (F.col("project_id") != "")
    )
    if cutoff is not None:
        rows = rows.filter(F.col("export_time") <= ts_lit(cutoff))
    per_currency = rows.groupBy("project_id", "sub_account_id", "currency").agg(F.sum("cost").alias("_cost"))
    return per_currency.groupBy("project_id", "sub_account_id").agg(
        F.sum("_cost").alias("prev_month_cost"),
        F.min("currency").alias("cost_currency"),
        F.count("currency").alias("currency_count"),
    )


def multi_currency_groups(costs: DataFrame) -> DataFrame:
    """Cost groups that mix currencies; their count is a warning, not an error."""
    return costs.filter(F.col("currency_count") > 1)


def cost_coverage(links: DataFrame, costs: DataFrame) -> DataFrame:
    """One row: links, cost groups, and (link, cost group) pairs equal on (project, sub-account).

    Links are first counted per (project, sub-account), so one full outer join
    of two key-unique sides gives all three figures in one aggregate.
    """
    per_key = links.groupBy(*schemas.COST_KEY).agg(F.count(F.lit(1)).alias("_links"))
    c = costs.select(*schemas.COST_KEY, F.lit(True).alias("_in_c"))
    j = per_key.join(c, schemas.COST_KEY, "full")
    in_c = F.coalesce(F.col("_in_c"), F.lit(False))
    return j.agg(
        F.coalesce(F.sum("_links"), F.lit(0)).cast("long").alias("link_count"),
        F.count_if(in_c).cast("long").alias("cost_count"),
        F.coalesce(F.sum(F.when(in_c, F.col("_links"))), F.lit(0)).cast("long").alias("matched_count"),
    )


def guard_trips(link_count: int, matched_count: int) -> bool:
    """The monthly merge is refused when there are links and none matches a cost group."""
    return link_count > 0 and matched_count == 0


def merge_monthly_cost(links: DataFrame, costs: DataFrame, run_at: dt.datetime | str) -> DataFrame:
    """Overwrite last month's cost and currency on every link, UNLINKED included.

    A link without a cost group gets 0.0 and a NULL currency.  ``updated_at``
    moves only when the cost or currency differs null-safely (NULL differs from 0.0).
    """
    now = ts_lit(run_at)
    c = costs.select(
        *schemas.COST_KEY,
        F.col("prev_month_cost").alias("_c_cost"),
        F.col("cost_currency").alias("_c_currency"),
        F.lit(True).alias("_in_c"),
    )
    j = links.join(c, schemas.COST_KEY, "left")
    in_c = F.coalesce(F.col("_in_c"), F.lit(False))
    new_cost = F.when(in_c, F.col("_c_cost")).otherwise(F.lit(0.0))
    new_currency = F.when(in_c, F.col("_c_currency")).otherwise(F.lit(None).cast("string"))
    changed = ~F.col("prev_month_cost").eqNullSafe(new_cost) | ~F.col("cost_currency").eqNullSafe(new_currency)
    replaced = {
        "prev_month_cost": new_cost,
        "cost_currency": new_currency,
        "updated_at": F.when(changed, now).otherwise(F.col("updated_at")),
    }
    return j.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in schemas.LINK_COLUMNS])


def unmatched_cost(keys: DataFrame, costs: DataFrame) -> DataFrame:
    """Cost groups with a positive total whose (project, sub-account) is not among ``keys``."""
    return costs.filter(F.col("prev_month_cost") > 0).join(keys.select(*schemas.COST_KEY).distinct(), schemas.COST_KEY, "left_anti")


def unlinked_still_billed(links: DataFrame, flat_export: DataFrame, month: str, cutoff: dt.datetime | str) -> DataFrame:
    """UNLINKED links with a positive cost in an invoice month for usage that began after they were unlinked."""
    unlinked = links.filter(F.col("status") == schemas.UNLINKED).select(*schemas.LINK_KEY, "sub_account_name", "unlinked_at")
    rows = flat_export.filter((F.col("invoice_month") == month) & (F.col("export_time") <= ts_lit(cutoff)))
    after = rows.join(unlinked, schemas.COST_KEY).filter(F.col("usage_start_time") >= F.col("unlinked_at"))
    return (
        after.groupBy(*schemas.LINK_KEY, "sub_account_name", "unlinked_at")
        .agg(F.sum("cost").alias("last_month_cost"), F.min("currency").alias("cost_currency"))
        .filter(F.col("last_month_cost") > 0)
    )


def close_time(month: Column, tz: str, close_day: int = 5, close_hour: int = 3) -> Column:
    """When an invoice month closes: day ``close_day`` of the next month at ``close_hour`` local time.

    NULL for a month that is not ``yyyyMM`` text.
    """
    known = F.when(month.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$"), month)
    first_day = F.to_date(F.concat(known, F.lit("01")), "yyyyMMdd")
    close_date = F.date_add(F.add_months(first_day, 1), close_day - 1)
    return F.make_timestamp(
        F.year(close_date), F.month(close_date), F.dayofmonth(close_date), F.lit(close_hour), F.lit(0), F.lit(0), F.lit(tz)
    )


def late_export_share(flat_export: DataFrame, tz: str, close_day: int = 5, close_hour: int = 3) -> DataFrame:
    """Per invoice month: rows and cost in all, and the part exported after that month's close.

    Rows exported after ``close_time`` are missed by the close.  A month that
    has no close gets NULL times and late figures.
    """
    late = F.col("export_time") > F.col("_close_at")
    rows = flat_export.withColumn("_close_at", close_time(F.col("invoice_month"), tz, close_day, close_hour))
    closed = F.col("_close_at").isNotNull()
    return (
        rows.groupBy("invoice_month", "_close_at")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("cost").alias("total_cost"),
            F.count_if(late).alias("late_rows"),
            F.sum(F.when(late, F.col("cost"))).alias("late_cost"),
        )
        .select(
            "invoice_month",
            F.col("_close_at").alias("close_at"),
            "row_count",
            "total_cost",
            F.when(closed, F.col("late_rows")).alias("late_rows"),
            F.when(closed, F.coalesce(F.col("late_cost"), F.lit(0.0))).alias("late_cost"),
            F.when(closed, F.col("late_rows") / F.col("row_count")).alias("late_row_share"),
        )
        .orderBy("invoice_month")
    )


def link_starts(links: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every link that the state or a later sync knows, with the time it was first linked.

    This is what folding the syncs into the state gives for ``linked_at``, which no later run changes.
    """
    known = links.select(*schemas.LINK_KEY, "linked_at", F.lit(None).cast("timestamp").alias("listed_at")).unionByName(
        snapshots.select(*schemas.LINK_KEY, F.lit(None).cast("timestamp").alias("linked_at"), F.col("snapshot_at").alias("listed_at"))
    )
    return known.groupBy(*schemas.LINK_KEY).agg(F.coalesce(F.min("linked_at"), F.min("listed_at")).alias("linked_at"))


def cost_restatement(
    links: DataFrame, flat_export: DataFrame, as_of: dt.datetime | str, tz: str, close_day: int = 5, close_hour: int = 3
) -> DataFrame:
    """Per invoice month closed by ``as_of`` and currency: the links' cost as the close saw it, and as the export holds it now.

    ``links`` has the link key and ``linked_at``; a link counts from the first close after it began, and cost on
    other pairs never reaches a link.  ``restated_links`` counts the links whose total has moved by 0.01 or more.
    """
    seen = F.col("export_time") <= F.col("closed_at")
    groups = (
        flat_export.filter(F.col("project_id") != "")
        .withColumn("closed_at", close_time(F.col("invoice_month"), tz, close_day, close_hour))
        .filter(F.col("closed_at") <= ts_lit(as_of))
        .groupBy("invoice_month", "currency", "closed_at", *schemas.COST_KEY)
        .agg(
            F.coalesce(F.sum(F.when(seen, F.col("cost"))), F.lit(0.0)).alias("_written"),
            F.coalesce(F.sum("cost"), F.lit(0.0)).alias("_current"),
        )
    )
    per_link = groups.join(links.select(*schemas.COST_KEY, "linked_at"), schemas.COST_KEY).filter("linked_at <= closed_at")
    return (
        per_link.groupBy("invoice_month", "currency", "closed_at")
        .agg(
            F.sum("_written").alias("written_cost"),
            F.sum("_current").alias("current_cost"),
            F.count_if(F.abs(F.col("_current") - F.col("_written")) >= 0.01).alias("restated_links"),
        )
        .select(
            "invoice_month", "currency", "closed_at", "written_cost", "current_cost",
            (F.col("current_cost") - F.col("written_cost")).alias("difference"), "restated_links",
        )
        .orderBy("invoice_month", "currency")
    )

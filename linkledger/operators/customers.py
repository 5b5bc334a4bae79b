"""What happened to customers and their links: invoices, monthly movement, churn, daily status changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkledger import schemas
from linkledger.functions.timefn import local_date, ts_lit
from linkledger.operators.snapshot import with_status


def customer_names(accounts: DataFrame, run_at: dt.datetime | str) -> DataFrame:
    """(sub_account_id, sub_account_name) as one sync listed them, whoever their parent is; an empty name is NULL."""
    return (
        accounts.filter(F.col("snapshot_at") == ts_lit(run_at))
        .groupBy(F.substring_index("name", "/", -1).alias("sub_account_id"))
        .agg(F.max(F.nullif(F.col("display_name"), F.lit(""))).alias("sub_account_name"))
    )


def credit_total(credits: Column) -> Column:
    """Sum of the amounts in a row's credits list; missing lists, entries and amounts add 0."""
    total = F.aggregate(credits, F.lit(0.0), lambda acc, c: acc + F.coalesce(c["amount"], F.lit(0.0)))
    return F.coalesce(total, F.lit(0.0))


def customer_invoices(export: DataFrame, month: str, names: DataFrame) -> DataFrame:
    """The invoice lines of one month: charges and credits per customer, currency, project and service.

    Rows without a project form one line per service.  ``invoice_total`` repeats on every line of an invoice.
    It is a second, smaller sum joined back, so that a customer with very many lines isn't gathered in one task.
    """
    invoice = ["sub_account_id", "currency"]
    lines = (
        export.filter(F.col("invoice.month") == month)
        .groupBy(
            F.col("billing_account_id").alias("sub_account_id"),
            "currency",
            F.nullif(F.col("project.id"), F.lit("")).alias("project_id"),
            F.col("service.description").alias("service_name"),
        )
        .agg(
            F.coalesce(F.sum("cost"), F.lit(0.0)).alias("charges"),
            F.sum(credit_total(F.col("credits"))).alias("credits"),
        )
        .withColumn("amount", F.col("charges") + F.col("credits"))
    )
    totals = lines.groupBy(*[F.col(c).alias(f"_{c}") for c in invoice]).agg(F.sum("amount").alias("invoice_total"))
    same_invoice = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in invoice]
    return (
        lines.join(totals, same_invoice)
        .join(names, "sub_account_id", "left")
        .select(
            "sub_account_id", "sub_account_name", "currency", "project_id", "service_name",
            "charges", "credits", "amount", "invoice_total",
        )
    )


def customer_monthly_review(
    links: DataFrame, export: DataFrame, names: DataFrame, month: str, month_before: str, tz: str
) -> DataFrame:
    """Customers whose links changed or started to bill in ``month``, with the cost of that month and the one before.

    ``links`` is the state after the month's last sync.  A customer's cost includes rows without a project.
    """

    def within(column: str) -> Column:
        return F.count_if(F.date_format(local_date(column, tz), "yyyyMM") == month)

    moved = (
        links.groupBy("sub_account_id")
        .agg(
            within("linked_at").alias("linked"),
            within("relinked_at").alias("relinked"),
            within("unlinked_at").alias("unlinked"),
            F.count_if(F.col("first_billed_month") == month).alias("billing_started"),
            F.count_if(F.col("status") != schemas.UNLINKED).alias("open_links"),
        )
        .filter("linked + relinked + unlinked + billing_started > 0")
    )
    costs = (
        export.filter(F.col("invoice.month").isin(month_before, month))
        .groupBy(F.col("billing_account_id").alias("sub_account_id"))
        .agg(
            F.sum(F.when(F.col("invoice.month") == month_before, F.col("cost"))).alias("_before"),
            F.sum(F.when(F.col("invoice.month") == month, F.col("cost"))).alias("_now"),
        )
    )
    return (
        moved.join(costs, "sub_account_id", "left")
        .join(names, "sub_account_id", "left")
        .select(
            "sub_account_id", "sub_account_name", "linked", "relinked", "unlinked", "billing_started", "open_links",
            F.coalesce("_before", F.lit(0.0)).alias("prev_cost"),
            F.coalesce("_now", F.lit(0.0)).alias("cost"),
        )
    )


def link_changes(links: DataFrame, snapshots: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    """Every change of a link's status, by the sync that found it, without folding the syncs one by one.

    ``links`` is the state before ``runs``, which are in time order.  A link that a sync doesn't list is UNLINKED
    from then on until one lists it again, so a gap between two listings holds a loss and a return.
    """
    times = F.array(*[ts_lit(t) for t in runs])
    columns = [*schemas.LINK_KEY, "sub_account_name", "status"]
    listed = with_status(snapshots).select(*columns, F.array_position(times, F.col("snapshot_at")).cast("int").alias("_run"))
    seen = links.select(*columns, F.lit(0).alias("_run")).unionByName(listed)
    by_link = Window.partitionBy(*schemas.LINK_KEY).orderBy("_run")
    around = (
        seen.withColumn("_last", F.lag("_run").over(by_link))
        .withColumn("_old", F.lag("status").over(by_link))
        .withColumn("_next", F.coalesce(F.lead("_run").over(by_link), F.lit(len(runs) + 1)))
    )
    before = F.when(F.col("_last") < F.col("_run") - 1, F.lit(schemas.UNLINKED)).otherwise(F.col("_old"))
    gone = F.lit(schemas.UNLINKED)
    found = F.struct(F.col("_run").alias("run"), before.alias("old_status"), F.col("status").alias("new_status"))
    lost = F.struct((F.col("_run") + 1).alias("run"), F.col("status").alias("old_status"), gone.alias("new_status"))
    steps = F.array(F.when(F.col("_run") > 0, found), F.when(F.col("_next") > F.col("_run") + 1, lost))
    return (
        around.select(*schemas.LINK_KEY, "sub_account_name", F.explode(steps).alias("_step"))
        .filter(F.col("_step").isNotNull() & ~F.col("_step.old_status").eqNullSafe(F.col("_step.new_status")))
        .select(
            F.element_at(times, F.col("_step.run")).alias("snapshot_at"),
            *schemas.LINK_KEY, "sub_account_name", "_step.old_status", "_step.new_status",
        )
    )


def monthly_churn(links: DataFrame, last_month: str, tz: str) -> DataFrame:
    """Per local month up to ``last_month``: links open at its start and end, gained and lost in it, and the churn rate.

    Links are counted by month first, so the running totals go over one row for each month.
    """
    linked, unlinked = (F.trunc(local_date(c, tz), "MM") for c in ("linked_at", "unlinked_at"))
    # A link stops counting as open in the month it was lost, which is never before the month it began.
    closed = F.when(unlinked.isNotNull(), F.greatest(linked, unlinked))
    events = F.array(*[F.struct(m.alias("month"), F.lit(k).alias("kind")) for m, k in ((linked, "linked"), (unlinked, "unlinked"), (closed, "closed"))])
    counts = (
        links.select(F.explode(events).alias("e"))
        .filter("e.month is not null")
        .groupBy("e.month")
        .agg(*[F.count_if(F.col("e.kind") == k).alias(k) for k in ("linked", "unlinked", "closed")])
    )
    end = F.to_date(F.lit(f"{last_month}01"), "yyyyMMdd")
    first = links.agg(F.min(linked).alias("first")).filter(F.col("first") <= end)
    months = first.select(F.explode(F.sequence("first", end, F.expr("interval 1 month"))).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_month = months.join(counts, "month", "left").fillna(0, ["linked", "unlinked", "closed"])
    closing = F.sum(F.col("linked") - F.col("closed")).over(so_far)
    return (
        per_month.withColumn("closing_links", closing)
        .withColumn("opening_links", F.col("closing_links") - F.col("linked") + F.col("closed"))
        .select(
            F.date_format("month", "yyyyMM").alias("month"), "opening_links", "linked", "unlinked", "closing_links",
            F.when(F.col("opening_links") > 0, F.col("unlinked") / F.col("opening_links")).alias("churn_rate"),
        )
    )

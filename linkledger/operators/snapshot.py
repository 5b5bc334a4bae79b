"""Link snapshots: what one sync listed under the parent account.

A snapshot row is one (sub-account, project) pair seen by a sync.  It is
built from the two listings the sync landed: the sub-accounts of the parent
and the projects linked to each sub-account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger import schemas
from linkledger.functions.timefn import ts_lit


def account_name(parent_id: str) -> str:
    return f"billingAccounts/{parent_id}"


def classify_status(billing_enabled: Column, sub_account_open: Column) -> Column:
    """Billing off gives BILLING_DISABLED (even on a closed account); else closed gives SUB_CLOSED; else ACTIVE."""
    return (
        F.when(~billing_enabled, F.lit(schemas.BILLING_DISABLED))
        .when(~sub_account_open, F.lit(schemas.SUB_CLOSED))
        .otherwise(F.lit(schemas.ACTIVE))
    )


def build_snapshots(
    accounts: DataFrame,
    projects: DataFrame,
    parent_id: str,
    snapshot_at: dt.datetime | str | None = None,
) -> DataFrame:
    """Snapshot rows of every sync (or of one sync when ``snapshot_at`` is given), with ``snapshot_at``.

    Sub-accounts of other parents are dropped, an account without projects
    emits nothing, the sub-account id is the last ``/`` segment of the account
    name, and an empty display name becomes NULL (no trimming).  Exactly
    repeated listing rows give one snapshot row.
    """
    acc = accounts.filter(F.col("master_billing_account") == account_name(parent_id))
    prj = projects
    if snapshot_at is not None:
        acc = acc.filter(F.col("snapshot_at") == ts_lit(snapshot_at))
        prj = prj.filter(F.col("snapshot_at") == ts_lit(snapshot_at))
    acc = acc.select(
        F.col("name").alias("billing_account_name"),
        "snapshot_at",
        F.nullif(F.col("display_name"), F.lit("")).alias("sub_account_name"),
        F.col("open").alias("sub_account_open"),
    )
    prj = prj.select("billing_account_name", "snapshot_at", "project_id", "billing_enabled")
    joined = prj.join(acc, ["billing_account_name", "snapshot_at"], "inner")
    return joined.select(
        "snapshot_at",
        F.lit(parent_id).alias("parent_account_id"),
        F.substring_index("billing_account_name", "/", -1).alias("sub_account_id"),
        "sub_account_name",
        "project_id",
        "billing_enabled",
        "sub_account_open",
    ).distinct()


def with_status(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn("status", classify_status(F.col("billing_enabled"), F.col("sub_account_open")))


def validate_snapshots(snapshots: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Per sync: distinct rows, rows missing a required field, and link keys carried by two or more rows.

    Input rows must already be distinct (as ``build_snapshots`` returns them).
    With ``runs`` (a frame of ``snapshot_at``), every run is reported, a run
    whose snapshot is empty with zero rows.
    """
    required_null = F.greatest(*[F.col(c).isNull() for c in schemas.SNAPSHOT_REQUIRED])
    per_key = snapshots.groupBy("snapshot_at", *schemas.LINK_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(required_null).alias("nulls")
    )
    per_run = per_key.groupBy("snapshot_at").agg(
        F.sum("n").alias("rows"),
        F.sum("nulls").alias("null_required"),
        F.count_if(F.col("n") > 1).alias("duplicate_keys"),
    )
    if runs is not None:
        per_run = runs.select("snapshot_at").distinct().join(per_run, "snapshot_at", "left")
    return per_run.select(
        "snapshot_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "null_required", "duplicate_keys")],
    )


def passing(validation: DataFrame) -> Column:
    return (F.col("null_required") == 0) & (F.col("duplicate_keys") == 0)


def snapshot_churn(snapshots: DataFrame, runs: list) -> DataFrame:
    """Per sync after the first: links listed, listed by the previous sync, added, dropped, dropped share.

    A sync that drops a large share of the previous sync's links is the sign
    of a partial listing, which would unlink those links.  Rows of every sync
    are joined with the rows of the sync before on (link key, run number), so
    the comparison is one distributed join; the run list is a small table.
    """
    spark = snapshots.sparkSession
    order = spark.createDataFrame([(t, i) for i, t in enumerate(runs)], "snapshot_at timestamp, run_no int")
    keyed = snapshots.select("snapshot_at", *schemas.LINK_KEY).distinct().join(F.broadcast(order), "snapshot_at")
    current = keyed.select(*schemas.LINK_KEY, "run_no", F.lit(True).alias("_now"))
    previous = keyed.select(*schemas.LINK_KEY, (F.col("run_no") + 1).alias("run_no"), F.lit(True).alias("_before"))
    pairs = current.join(previous, [*schemas.LINK_KEY, "run_no"], "full").filter(
        (F.col("run_no") >= 1) & (F.col("run_no") < len(runs))
    )
    now, before = F.coalesce(F.col("_now"), F.lit(False)), F.coalesce(F.col("_before"), F.lit(False))
    counts = pairs.groupBy("run_no").agg(
        F.count_if(now).alias("listed"),
        F.count_if(before).alias("previous"),
        F.count_if(now & ~before).alias("added"),
        F.count_if(before & ~now).alias("dropped"),
    )
    return (
        order.filter(F.col("run_no") >= 1)
        .join(counts, "run_no", "left")
        .select(
            "snapshot_at",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("listed", "previous", "added", "dropped")],
        )
        .withColumn("dropped_share", F.try_divide(F.col("dropped").cast("double"), F.col("previous").cast("double")))
    )

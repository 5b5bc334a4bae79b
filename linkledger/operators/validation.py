"""Checks of a link state table before a run resumes from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger import schemas

# The checks, in report order.
STATE_CHECKS = [
    "duplicate_key",
    "required_null",
    "bad_status",
    "unlinked_mismatch",
    "relink_mismatch",
    "billed_mismatch",
    "bad_month",
]


def is_true(e):
    """NULL-safe truth: a NULL condition counts as false."""
    return F.coalesce(e, F.lit(False))


def state_problems(links: DataFrame) -> DataFrame:
    """One row per check with the number of offending rows (for ``duplicate_key``: keys with 2+ rows).

    All seven checks are always reported, so a clean table gives seven zeros.
    """
    c = F.col
    row_checks = {
        "required_null": F.greatest(*[c(x).isNull() for x in schemas.LINK_REQUIRED]),
        "bad_status": is_true(~c("status").isin(schemas.STATUSES)),
        "unlinked_mismatch": is_true((c("status") == schemas.UNLINKED) != c("unlinked_at").isNotNull()),
        "relink_mismatch": is_true(
            (c("relinked_at").isNull() & (c("link_count") > 1))
            | (c("relinked_at").isNotNull() & (c("link_count") == 1))
            | (c("link_count") < 1)
        ),
        "billed_mismatch": is_true(
            (~c("ever_billed") & c("first_billed_month").isNotNull())
            | (c("ever_billed") & c("first_billed_month").isNull())
        ),
        "bad_month": c("first_billed_month").isNotNull()
        & ~is_true(c("first_billed_month").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$")),
    }
    per_key = links.groupBy(*schemas.LINK_KEY).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(e).alias(k) for k, e in row_checks.items()]
    )
    totals = per_key.agg(
        F.count_if(c("_n") > 1).alias("duplicate_key"), *[F.sum(k).alias(k) for k in row_checks]
    )
    stacked = ", ".join(f"'{k}', `{k}`" for k in STATE_CHECKS)
    return totals.select(
        F.expr(f"stack({len(STATE_CHECKS)}, {stacked}) AS (check, violations)")
    ).select("check", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))

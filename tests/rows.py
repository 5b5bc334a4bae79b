"""Small hand-built link rows for operator tests."""

import datetime as dt

from pyspark.sql import types as T

from linkledger import schemas

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def link(**kw):
    base = dict(
        parent_account_id="P",
        sub_account_id="S1",
        sub_account_name="Name",
        project_id="p1",
        billing_enabled=True,
        sub_account_open=True,
        status="ACTIVE",
        linked_at=ts("2026-01-01 00:00:00"),
        unlinked_at=None,
        relinked_at=None,
        link_count=1,
        last_fetched_at=ts("2026-01-01 00:00:00"),
        updated_at=ts("2026-01-01 00:00:00"),
        prev_month_cost=None,
        cost_currency=None,
        ever_billed=False,
        first_billed_month=None,
        billing_newly_started=False,
    )
    base.update(kw)
    return tuple(base[c] for c in schemas.LINK_COLUMNS)


def snap(**kw):
    base = dict(
        parent_account_id="P", sub_account_id="S1", sub_account_name="Name", project_id="p1",
        billing_enabled=True, sub_account_open=True,
    )
    base.update(kw)
    return tuple(base[c] for c in schemas.SNAPSHOT_COLUMNS)


def links_df(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.LINKS)


def snapshot_df(spark, *rows):
    """Snapshot rows; fields may be NULL, as a broken listing can produce them."""
    loose = T.StructType([T.StructField(f.name, f.dataType, True) for f in schemas.SNAPSHOT.fields])
    return spark.createDataFrame(list(rows), loose)


def export_df(spark, rows):
    """Export rows from (sub, project_id, month, cost, currency, export_time, service) tuples.

    A project id of ``...`` gives a NULL ``project`` struct.
    """
    data = [
        (
            sub,
            {"id": None, "description": service},
            None,
            None,
            None,
            None if project is ... else {"id": project, "number": None, "name": None},
            None,
            export_time,
            cost,
            currency,
            None,
            None,
            None,
            {"month": month},
            "regular",
        )
        for sub, project, month, cost, currency, export_time, service in rows
    ]
    return spark.createDataFrame(data, schemas.EXPORT)

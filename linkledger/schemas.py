"""Declared schemas and lifecycle constants.

Every reader applies one of these schemas; nothing is inferred.  Parquet does
not enforce ``NOT NULL``, so required columns are listed separately and
checked by the validation operators.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Link key: one row of the state table per (parent, sub-account, project).
LINK_KEY = ["parent_account_id", "sub_account_id", "project_id"]
# Cost facts join to links on this pair; the parent account is not part of it.
COST_KEY = ["project_id", "sub_account_id"]

# Link statuses.
ACTIVE = "ACTIVE"
BILLING_DISABLED = "BILLING_DISABLED"
SUB_CLOSED = "SUB_CLOSED"
UNLINKED = "UNLINKED"
STATUSES = [ACTIVE, BILLING_DISABLED, SUB_CLOSED, UNLINKED]

DEFAULT_TZ = "Asia/Tokyo"

ACCOUNTS = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("display_name", T.StringType(), True),
        T.StructField("open", T.BooleanType(), False),
        T.StructField("master_billing_account", T.StringType(), False),
        T.StructField("snapshot_at", T.TimestampType(), False),
    ]
)

PROJECTS = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("project_id", T.StringType(), False),
        T.StructField("billing_account_name", T.StringType(), False),
        T.StructField("billing_enabled", T.BooleanType(), False),
        T.StructField("snapshot_at", T.TimestampType(), False),
    ]
)

SNAPSHOT = T.StructType(
    [
        T.StructField("parent_account_id", T.StringType(), False),
        T.StructField("sub_account_id", T.StringType(), False),
        T.StructField("sub_account_name", T.StringType(), True),
        T.StructField("project_id", T.StringType(), False),
        T.StructField("billing_enabled", T.BooleanType(), False),
        T.StructField("sub_account_open", T.BooleanType(), False),
    ]
)
SNAPSHOT_COLUMNS = SNAPSHOT.fieldNames()
SNAPSHOT_REQUIRED = [f.name for f in SNAPSHOT.fields if not f.nullable]
# Attributes whose change moves updated_at on a refresh.
SNAPSHOT_ATTRIBUTES = ["sub_account_name", "billing_enabled", "sub_account_open"]

LINKS = T.StructType(
    [
        T.StructField("parent_account_id", T.StringType(), False),
        T.StructField("sub_account_id", T.StringType(), False),
        T.StructField("sub_account_name", T.StringType(), True),
        T.StructField("project_id", T.StringType(), False),
        T.StructField("billing_enabled", T.BooleanType(), False),
        T.StructField("sub_account_open", T.BooleanType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("linked_at", T.TimestampType(), False),
        T.StructField("unlinked_at", T.TimestampType(), True),
        T.StructField("relinked_at", T.TimestampType(), True),
        T.StructField("link_count", T.LongType(), False),
        T.StructField("last_fetched_at", T.TimestampType(), False),
        T.StructField("updated_at", T.TimestampType(), False),
        T.StructField("prev_month_cost", T.DoubleType(), True),
        T.StructField("cost_currency", T.StringType(), True),
        T.StructField("ever_billed", T.BooleanType(), False),
        T.StructField("first_billed_month", T.StringType(), True),
        T.StructField("billing_newly_started", T.BooleanType(), False),
    ]
)
LINK_COLUMNS = LINKS.fieldNames()
LINK_REQUIRED = [f.name for f in LINKS.fields if not f.nullable]

_ID_DESC = T.StructType([T.StructField("id", T.StringType()), T.StructField("description", T.StringType())])

EXPORT = T.StructType(
    [
        T.StructField("billing_account_id", T.StringType(), True),
        T.StructField("service", _ID_DESC, True),
        T.StructField("sku", _ID_DESC, True),
        T.StructField("usage_start_time", T.TimestampType(), True),
        T.StructField("usage_end_time", T.TimestampType(), True),
        T.StructField(
            "project",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("number", T.StringType()),
                    T.StructField("name", T.StringType()),
                ]
            ),
            True,
        ),
        T.StructField(
            "labels",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])),
            True,
        ),
        T.StructField("export_time", T.TimestampType(), True),
        T.StructField("cost", T.DoubleType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("currency_conversion_rate", T.DoubleType(), True),
        T.StructField(
            "usage", T.StructType([T.StructField("amount", T.DoubleType()), T.StructField("unit", T.StringType())]), True
        ),
        T.StructField(
            "credits",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("amount", T.DoubleType()),
                        T.StructField("type", T.StringType()),
                    ]
                )
            ),
            True,
        ),
        T.StructField("invoice", T.StructType([T.StructField("month", T.StringType())]), True),
        T.StructField("cost_type", T.StringType(), True),
    ]
)

# The flat export the jobs use, one row per export row.
FLAT_EXPORT = T.StructType(
    [
        T.StructField("sub_account_id", T.StringType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("invoice_month", T.StringType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("usage_start_time", T.TimestampType()),
        T.StructField("export_time", T.TimestampType()),
    ]
)
FLAT_EXPORT_COLUMNS = FLAT_EXPORT.fieldNames()

MONTHLY_COST = T.StructType(
    [
        T.StructField("project_id", T.StringType(), False),
        T.StructField("sub_account_id", T.StringType(), False),
        T.StructField("prev_month_cost", T.DoubleType(), True),
        T.StructField("cost_currency", T.StringType(), True),
        T.StructField("currency_count", T.LongType(), True),
    ]
)

RUN_LOGS = T.StructType(
    [
        T.StructField("insert_id", T.StringType(), False),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("receive_ts", T.TimestampType(), False),
        T.StructField("resource_type", T.StringType(), False),
        T.StructField("resource_name", T.StringType(), False),
        T.StructField("severity", T.StringType(), True),
        T.StructField("message", T.StringType(), False),
        T.StructField("batch_name", T.StringType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("payload", T.StringType(), False),
    ]
)

ALERT_RULES = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("description", T.StringType(), False),
        T.StructField("schedule", T.StringType(), False),
        T.StructField("query", T.StringType(), False),
        T.StructField("channel", T.StringType(), True),
        T.StructField("message", T.StringType(), False),
        T.StructField("enabled", T.BooleanType(), False),
    ]
)

ALERT_ROUTES = T.StructType(
    [
        T.StructField("rule_name", T.StringType(), False),
        T.StructField("channel", T.StringType(), False),
    ]
)

OUTBOX = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("result_count", T.LongType()),
        T.StructField("truncated", T.BooleanType()),
    ]
)

"""The flagship question on a landed folder made for the test: which projects started to cost in the latest sync?"""

from linkledger import schemas, settings
from linkledger.plans.reports import newly_started_latest
from tests.rows import export_df, link, links_df, ts

FIRST, LATEST = ts("2027-05-03 17:00:00"), ts("2027-05-04 17:00:00")
PARENT = settings.PARENT_ACCOUNT_ID


def test_only_billing_that_the_latest_sync_saw_first_is_reported(spark, scratch):
    folder = f"{scratch}/landed"
    projects = ["old", "early", "late", "free"]
    tables = {
        "billing_accounts": spark.createDataFrame(
            [("billingAccounts/S1", "Shop", True, f"billingAccounts/{PARENT}", t) for t in (FIRST, LATEST)], schemas.ACCOUNTS
        ),
        "project_billing": spark.createDataFrame(
            [(f"projects/{p}/billingInfo", p, "billingAccounts/S1", True, t) for t in (FIRST, LATEST) for p in projects], schemas.PROJECTS
        ),
        "link_state": links_df(
            spark, link(parent_account_id=PARENT, project_id="old", ever_billed=True, first_billed_month="202701")
        ),
        "cost_export": export_df(
            spark,
            [
                ("S1", "old", "202705", 5.0, "EUR", LATEST, None),
                ("S1", "early", "202705", 5.0, "EUR", FIRST, None),
                ("S1", "late", "202705", 5.0, "EUR", LATEST, None),
                ("S1", "free", "202705", 0.0, "EUR", LATEST, None),
            ],
        ),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    got = newly_started_latest(spark, folder).collect()
    assert [tuple(r) for r in got] == [("Shop", "late", "202705", "2027-05-04")]

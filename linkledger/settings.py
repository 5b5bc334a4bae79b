"""Deployment settings of the billing-link jobs.

These describe the reseller's setup and schedule, not the data: the parent
billing account whose sub-accounts are synced, the business time zone, and
the local hours at which the monthly close and the alerts run.
"""

# The parent billing account whose sub-accounts and projects are synced.
PARENT_ACCOUNT_ID = "01A7F3-9C2E4B-D05B18"
# Business dates and months are judged in this zone.
TIME_ZONE = "Asia/Tokyo"
# The monthly close runs at 03:00 local, after that day's 02:00 sync.
MONTHLY_CLOSE_HOUR = 3
# Alerts run at 09:00 local.
ALERT_HOUR = 9
# A surge is a rise above this ratio over the month before.
SURGE_RATIO = 1.3
# Digests print at most this many rows.
DIGEST_ROWS = 50
# The day of the month on which each alert rule runs; None runs it every morning.
ALERT_DAYS = {
    "newly_started": None,
    "never_billed": 1,
    "usd_accounts": 1,
    "zero_cost": 6,
    "closed_with_cost": 6,
    "cost_surge": 7,
    "subscription_surge": 7,
}

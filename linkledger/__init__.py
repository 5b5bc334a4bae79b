"""Billing-link analytics on Spark.

The package keeps a lifecycle table of cloud billing links (project to
sub-account), folds daily listing snapshots into it, latches first billing
from the cost export, closes monthly cost onto every link, evaluates alert
rules into chat digests, and monitors the jobs' own run logs.  Every step is
a DataFrame transformation on Spark built-ins.

Layout:

* ``schemas``    declared schemas and lifecycle constants
* ``functions``  scalar column helpers (local dates, months, rendering)
* ``sources``    readers and writers (listings, export, state, outbox, CSV)
* ``operators``  pure DataFrame-to-DataFrame steps
* ``plans``      jobs that wire sources and operators over a landed folder
* ``streaming``  Structured Streaming versions of the monitoring jobs
"""

__all__ = ["schemas"]

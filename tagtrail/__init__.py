"""tagtrail: web-analytics jobs on Spark.

Turns an analytics event export (nested, sharded by day) and raw browser
telemetry into report tables: user sessions, web-vitals summaries and
histograms, error and page-view logs, normalised telemetry events, JSON-LD
audits and incremental refreshes that tolerate late data.

Every job is a DataFrame -> DataFrame function (``tagtrail.operators``) or a
thin job wrapper of ``(spark, root)`` that reads the tables under ``root``
(``tagtrail.plans.jobs``).
"""

__version__ = "0.1.0"

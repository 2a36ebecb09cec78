"""Marketplace reliability analytics on Spark.

Facilities post shifts, workers book them, and some workers cancel late or do
not show up.  This package turns the three raw logs (shifts, bookings and
cancellations) into reliability reports: profiles, lead-time distributions,
cancellation and no-show rates by segment, worker and facility concentration,
value at risk, booking-cutoff sensitivity and an overall health summary.

Every report is a pure ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst plans it and it scales with the cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

"""Incident analytics on Spark.

Rolls monthly incident counts per small area up to a borough x month x
category grain, cleans landed extracts, writes RAW and READY CSV layers and
computes the trend, ranking, coverage, seasonality and headline tables of the
reporting dashboard.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark's own expressions, so Catalyst plans the whole job.
"""

__all__ = ["schema"]

"""Spark jobs for cumulative epidemic time series.

The package reads raw feeds of cumulative counts (daily bulletins of reporting
areas, wide per-place series, text lines of wide CSV files and a topic log),
cleans them, turns running totals into daily increments, ranks places by
least-squares trend, clusters monthly trends and exports the results as files,
messages or documents.  Every step is a DataFrame transformation, so Catalyst
plans it and Spark distributes it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

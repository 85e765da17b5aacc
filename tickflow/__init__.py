"""tickflow: a market-tick pipeline and analytics library on Spark.

Price-API snapshots become a keyed message topic; the topic feeds a
time-series point store, an append-only Parquet lake and a serving copy of the
lake; analytics jobs read the decoded ticks.  Every transform is a DataFrame
function, so one definition serves batch and streaming runs.
"""

__version__ = "0.1.0"

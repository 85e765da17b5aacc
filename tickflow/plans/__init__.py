"""Named jobs: each reads the tables under one root folder and returns a DataFrame.

Every job function takes ``(spark, tables)`` plus keyword parameters with the
documented defaults.  ``tables`` is the folder that holds ``<name>.parquet``
datasets.
"""

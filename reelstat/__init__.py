"""reelstat: rating analytics on Spark DataFrames.

Works on any table of (user, item, rating, time) plus an item catalogue:
ingest of raw delivery lines, cleaning, coverage-safe stratified splits,
features, exploratory statistics returned as DataFrames, and regularised
additive-effects models with batched penalty tuning.

Sub-packages:

* ``sources``   - reading tables and raw ``::``-delimited text
* ``functions`` - column expressions (release year, nearest week, RMSE, ...)
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans``     - the named jobs, each a function of (spark, data_dir)
* ``streaming`` - Structured Streaming jobs over delivery lines
"""

__version__ = "0.1.0"

"""Point-in-time value-investing research on Spark.

The package lands raw listed-company feeds (listing snapshots, company
registry, daily quotes, annual statement lines, dividend items, exchange
rates), cleans the daily price panel, derives yearly fundamentals and ratios,
joins prices and fundamentals as they were known at each rebalance date, ranks
companies by weighted factor percentiles or threshold rules and back-tests whole
strategy grids in one pass.

Every operator is a DataFrame-to-DataFrame function built from Spark SQL
expressions, joins, aggregates and windows; only the optional text operators
use Python, in Arrow batches.
"""

__version__ = "0.1.0"

"""barwise: Spark-native analytics for daily market bars and economic series.

The library turns raw bar-service and economic-series responses into clean,
deduplicated bar tables, lands them as comma-separated text, rebuilds a small
warehouse of models (bars, macro, per-bar metrics, per-date and per-symbol
summaries) and derives report, quality and monitoring tables from them.

Every function takes and returns Spark DataFrames (or Columns), so Catalyst
plans the whole job; nothing collects rows to the driver.
"""

__version__ = "0.1.0"

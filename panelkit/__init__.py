"""panelkit: regional panel analytics on Spark.

Functions from DataFrames to DataFrames for studying how measures change across
regions, categories and periods: cleaning census-style extracts, turning raw
weather API responses into complete region-by-year tables, joining geographic
and demographic indicators, comparing periods, and producing ranked totals,
correlations, per-group regressions and map-ready tables.

Subpackages:

* ``sources``   – explicit schemas, table loaders, CSV/Parquet/table sinks.
* ``functions`` – column expressions (number parsing, tokens, rounding, bins).
* ``operators`` – table operators (cleaning, joins, reshaping, ordering,
  statistics, geometry).
* ``plans``     – end-to-end jobs built from the operators.
* ``streaming`` – the incremental weather-response ingest.
"""

__version__ = "0.1.0"

"""panelspark: panel-data analytics on Apache Spark.

Panel data are numeric measures recorded per entity (a country, a region)
and per period (a year, a month).  The package merges a daily feed and an
annual wide table into one panel, totals and reshapes it, reads nested JSON
documents and GeoJSON boundaries to build map layers, and runs stationarity
tests and ARIMA models over every entity-measure series in parallel.

Every public function takes and returns Spark DataFrames; callers own the
session and the actions.
"""

__version__ = "0.1.0"

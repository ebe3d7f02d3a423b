"""fundscope: venture-market warehouse, monitoring and mesh analytics on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

- ``functions``: column expressions (key cleaning, flag and date parsing, labels).
- ``sources``: reading and writing tables, CSV staging, folder import, JDBC, exports.
- ``operators``: reusable relational, statistical, time-series and geometry operators.
- ``plans``: the named jobs (reports, checks, loads, KPIs, mesh pipelines) that read
  a data folder and return a DataFrame.
- ``streaming``: Structured Streaming versions of the monitoring jobs.
"""

__version__ = "0.1.0"

"""Retail analytics on Spark: order counts, revenue and price statistics.

Subpackages:

* ``functions`` -- built-in column expressions (money, time, periods, text);
* ``sources`` -- readers for typed (Parquet, Avro) and delimited text exports;
* ``operators`` -- the reports, as functions from DataFrames to DataFrames;
* ``sinks`` -- CSV and Parquet exports;
* ``plans`` -- whole jobs, SQL reports and the table-folder entry points;
* ``streaming`` -- incrementally maintained reports over arriving files.
"""

__version__ = "0.1.0"

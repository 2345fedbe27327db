"""cellpulse: cleaning and analysis of telecom activity records on Apache Spark.

Records carry SMS, call and data volumes per grid cell, ten-minute slot and
country code.  Every operator is a lazy ``DataFrame -> DataFrame`` function
built from Spark's own expressions, so Catalyst plans it and the same code runs
on a laptop or a cluster.

Sub-packages:

* ``functions``  column expressions (fill, totals, bands, flags, time, masking)
* ``operators``  table operators (cleaning, usage, baselines, countries, ...)
* ``sources``    raw line files, landing copies and Parquet input/output
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  incremental jobs driven by Structured Streaming
"""

__version__ = "0.1.0"

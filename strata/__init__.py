"""strata: data-lake analytics jobs written as Spark DataFrame and SQL plans.

Raw CSV/JSON-shaped tables move through raw, trusted and refined zones and are
answered by composable DataFrame functions.  Sub-packages:

* ``sources``   - readers and writers (delimited text, JSON, Parquet zones).
* ``functions`` - column expressions (exact decimals, text, dates, arrays).
* ``operators`` - reusable table operators (ranking, cleaning, quality checks,
  synthetic draws, dimensional modelling).
* ``plans``     - the end-to-end jobs per domain.
* ``streaming`` - incremental jobs on Structured Streaming.
"""

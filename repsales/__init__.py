"""repsales: repeat-sale analytics on Spark.

The package turns a registered property sale history, monthly change files,
house price index payloads and a postcode-area web page into a forced sale
discount benchmark and a set of reports around it. Every job is a chain of
DataFrame operations that Spark plans, partitions and shuffles itself.

Layout:

* ``functions`` - Column expressions (cleaning, dates, JSON, HTML, CSV lines).
* ``sources``   - reading raw tables and files, storing prepared tables once.
* ``operators`` - DataFrame -> DataFrame building blocks (sale sequencing,
  dimensions, joins, ranking, change merging, regressions).
* ``plans``     - the jobs users run, each a function of (spark, data_dir).
* ``streaming`` - Structured Streaming versions of the change-file jobs.
"""

__version__ = "0.1.0"

"""skyrate: a Spark-native review and weather warehouse.

The package turns raw review-site feeds (businesses, reviewers, reviews, tips,
check-ins) and a daily weather export into a staging layer, a clean layer and
a star schema, and answers the question the warehouse exists for: do review
ratings change with the weather in the business's city on the review day?

Sub-packages:

* ``functions``  Column -> Column helpers (title case, literal clean-up,
  strict casts, hashed keys, opening-hours parsing).
* ``operators``  DataFrame -> DataFrame building blocks (flattening,
  unpivoting, list splitting, latest-version selection, graph and
  similarity algorithms).
* ``sources``    readers and writers: declared-schema inputs, gzip CSV
  export, JDBC, layered parquet tables.
* ``plans``      the tables and reports themselves, each a function of
  ``(spark, input_dir)`` that returns a DataFrame.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

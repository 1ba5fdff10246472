"""riskframe: credit-risk profiling, feature building and scoring on Apache Spark.

The package turns a loan-application table and six one-to-many credit-history
tables into one feature row per applicant, profiles the inputs, and trains and
evaluates boosted-tree default models. Every step is a DataFrame or MLlib job:

* ``sources``    -- declared schemas, typed reads, quarantine of keyless rows, CSV sink.
* ``functions``  -- column expressions (ratios, sentinels, recodes, bins, flags).
* ``operators``  -- generic DataFrame-to-DataFrame building blocks (profiling,
                    aggregation, cleaning, joins, splits, models).
* ``plans``      -- the credit jobs, each a function of ``(spark, tables_dir)``.
* ``streaming``  -- incremental roll-ups over history tables read as streams.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

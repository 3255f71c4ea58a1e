"""Payment-route risk monitoring on Spark.

The package turns a raw mobile-money transaction feed into route-level risk
tables: it cleans and deduplicates the feed, assigns each transaction a route
and provider, scores route stress by time of day, derives load and anomaly
features, labels and rebalances training data, trains tree-based risk
classifiers, evaluates them, and publishes a forecast per route, channel,
three-hour window and provider with a likely reason and a suggested action.

Layout:

* ``functions``  - column expressions (time buckets, keyed draws, formats).
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``sources``    - declared schemas, readers, writers and keyed tables.
* ``plans``      - the jobs, each a function of ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming versions of ingestion and alerts.
"""

__version__ = "0.1.0"

"""Spark-native fraud analytics for card transactions.

The package turns raw landed transaction text into typed, cleaned and
enriched rows (Bronze -> Silver), scores them against weighted rules and
summarises the result per merchant category and month (Gold).  Every
operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst plans, prunes and pushes down the work.

Sub-packages:

* ``functions`` - column expressions: strict text parsing, exact half-up
  rounding, zone-free calendar parts.
* ``sources``   - declared schemas, readers, writers, stored layers and
  versioned snapshots.
* ``operators`` - cleaning, features, rules, reports, quality checks,
  sketches, evaluation, graph and model jobs.
* ``plans``     - stored multi-stage jobs (Bronze, Silver, Gold, restartable
  batch run, incremental load).
* ``streaming`` - Structured Streaming versions of ingestion, summaries and
  alerts.
* ``jobs``      - one function per job, taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]

"""Spark jobs that turn saved health-insurance API responses and framed CSV reports into
tidy (location, period, measure) tables.

Sub-packages:

* ``functions`` - column expressions (strict numeric casts, rescaling, code maps, ...).
* ``sources``   - readers for the raw tables: JSON row-array responses, framed CSV reports,
  county records, and the CSV sink.
* ``operators`` - DataFrame-to-DataFrame building blocks (projections, filters, cleaning,
  reshapes, lookups, latest-record selection, keyed persisted tables).
* ``plans``     - the chart tables and audits composed from the operators.
* ``streaming`` - Structured Streaming versions of the landing jobs.
* ``jobs``      - one function per job taking ``(spark, source_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]

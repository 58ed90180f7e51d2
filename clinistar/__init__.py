"""Spark jobs for clinical records delivered as FHIR JSON bundles.

The package turns landed bundle files into a raw layer, extracts ten kinds of
resource into typed DataFrames, upserts them into a patient-centred star schema
and reports on it, with data-quality checks, masking and audit history.

Modules:

* ``functions`` - column expressions (JSON paths, typed casts, dates, masks).
* ``sources``   - landed files, the raw layer and the table warehouse.
* ``operators`` - reusable DataFrame operators (flattening, upserts, top-k,
  history, quality checks).
* ``plans``     - the resource extractors, star-schema loads and reports.
* ``streaming`` - Structured Streaming versions of ingestion and upserts.
* ``jobs``      - entry points taking ``(spark, tables_dir)`` that read the
  stored tables, run one job and return its result.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]

"""cohortlens: Spark-native review analytics.

Ingest landed review records and store details, clean them into typed tables,
check a data contract before publishing, and run confounder-aware cohort
statistics whose central question is whether an effect holds *inside*
individual games rather than only in the pooled corpus.

Subpackages
-----------
sources    explicit schemas, readers and writers for landed and clean tables
functions  column expressions and small per-row helpers (names, rates)
operators  DataFrame -> DataFrame operators (cleaning, cohorts, within-group
           tests, ranks, model, matching, page logs, contract)
plans      end-to-end jobs that read a folder of tables and return results
streaming  incremental ingest and continuously updated aggregates
"""

__version__ = "0.1.0"

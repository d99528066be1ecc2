"""cohortkit: cohort analytics and binary risk modelling on Spark DataFrames.

The package ingests differently shaped clinical sources, harmonises them into
one cohort schema, fills missing columns with reproducible keyed draws,
validates and scores records (batch and streaming), trains and evaluates
MLlib classifiers, and reports outcome rates by segment.

Layout:

* ``functions`` - Column expressions (band parsing, clipping, tokens, keyed
  draws, rounding, risk rules).  They never trigger a job.
* ``operators`` - DataFrame -> DataFrame operators (harmonise, validate,
  sampling, feature encoding, SMOTE, metrics, models, reports).
* ``sources`` - readers and writers (optional sources, idempotent landing,
  CSV / JSON reports, model artifacts).
* ``plans`` - end-to-end jobs over a folder of Parquet tables; each takes
  ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming jobs over the request feed.
* ``presets`` - the clinical vocabulary: schema, domains, weights and rules.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "presets"]

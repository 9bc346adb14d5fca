"""icuflow: intensive-care record analytics on Spark.

The package turns raw hospital tables (patients, admissions, ICU stays, services, diagnoses and
the chart, lab and output event feeds) into cohorts, vital-sign series, coma scores, comorbidity
flags, imputed hourly matrices, outcome models and patient-similarity graphs. Every step is a
DataFrame or MLlib job that Spark plans and distributes; Python only runs inside tasks where a
numeric kernel (the recurrent network) has no built-in equivalent.

Layout:

* ``sources``   - declared schemas, table readers, CSV ingest and the table writers (sinks).
* ``functions`` - column expressions (number parsing, durations, code ranges, slots, ...).
* ``operators`` - relational building blocks: signals, cohort, coma score, comorbidities,
  admission class, hourly matrix, datasets, metrics, patient graph and reports.
* ``models``    - logistic regression on MLlib and the recurrent sequence classifier.
* ``plans``     - whole jobs that read tables from a folder and write their results.
* ``streaming`` - the same extraction and scoring run as Structured Streaming queries.
"""

from icuflow.dictionaries import FEATURES, MEASURED_FEATURES

__all__ = ["FEATURES", "MEASURED_FEATURES"]

"""churnlab: subscription churn features, normalisation and models on Spark.

The library turns member, payment and daily-usage tables into per-member
feature matrices measured against a reference date, profiles and normalises
them, and fits cross-validated lasso logistic regression and regression
forests. Every step is a DataFrame or MLlib job; nothing passes whole through
the driver.

Packages:

- ``sources``: table schemas, typed readers, CSV scans and sinks, committed
  (restart-safe) writes.
- ``functions``: column expressions (date decoding, tenure, encodings, caps).
- ``operators``: table operators (latest rows, fused aggregates, dedupe,
  profiles, the normaliser).
- ``plans``: end-to-end jobs, one per query, and the matrix builder.
- ``models``: lasso path with cross-validation, forests, metrics.
- ``streaming``: incremental usage features and latest payments.
"""

AS_OF = "2017-03-31"

"""caliper: train, evaluate and monitor a readmission model and a retrieval service on Spark.

Every public function takes and returns Spark DataFrames (or writes them), so the same code runs
on a laptop in ``local[*]`` mode and on a cluster over very large tables.

Sub-packages:

- ``caliper.sources``: typed table loading, CSV / JSON / ``.npy`` / file-inventory I/O and a
  small versioned snapshot table used for idempotent upserts.
- ``caliper.functions``: column expressions (NaN handling, clipping, KL terms, vector maths,
  id-list parsing, canonical row text).
- ``caliper.operators``: DataFrame-to-DataFrame building blocks (exact quantiles, PSI, stratified
  split, scaling, logistic fit, ROC-AUC, fairness rates, top-k retrieval, IVF index, TF-IDF/SVD).
- ``caliper.plans``: the named jobs, each a function of ``(spark, data_dir)``.
- ``caliper.streaming``: Structured Streaming versions of the intake, scoring and monitoring jobs.
"""

__version__ = "0.1.0"

LAYOUT_VERSION = "layout-4"
"""Version of the on-disk layout of job outputs, checkpoints and markers."""

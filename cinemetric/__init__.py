"""cinemetric: user similarity and movie recommendation on Spark.

The package turns a raw movie-rating log into clean ratings, finds the most
similar users with MinHash and banded locality-sensitive hashing, checks those
pairs by rating correlation, splits ratings per user into train, validation
and test sets, and builds and scores a damped-popularity baseline and an
implicit-feedback ALS recommender with ranking metrics.

Layout:

* ``sources``    -- readers and writers with declared schemas
* ``functions``  -- column expressions (validity, MinHash, text, ranking)
* ``operators``  -- DataFrame-to-DataFrame building blocks
* ``plans``      -- end-to-end jobs, each a function of (spark, data_dir)
* ``streaming``  -- Structured Streaming versions of the ingest and
  aggregation jobs
"""

import sys

from pyspark import cloudpickle

# The few Python functions that run inside tasks (Unicode NFC, the streaming
# per-key state) are shipped by value, so executors do not need this package
# installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

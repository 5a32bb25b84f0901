"""raretrace: rare-failure detection, drift monitoring and root-cause analysis on Spark.

The library works on wide, time-ordered sensor tables (one row per production
unit, hundreds of sensor columns) and keeps every step a DataFrame job:

* ``sources``   - readers and writers: unit loads, raw text deliveries, the
  JSON Lines result log, file fingerprints and report exports.
* ``functions`` - column expressions shared by the operators (missing values,
  sensor names, cycle features) and distributed exact quantiles.
* ``operators`` - DataFrame-to-DataFrame building blocks: time index and
  folds, leak-free cleaning, feature statistics, correlation clusters,
  rare-event metrics, drift, root-cause roll-ups and detectors.
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``
  that reads the input tables and returns the result DataFrame.
* ``streaming`` - Structured Streaming versions of the ingest and monitoring
  jobs, checkpointed so that they survive restarts.
"""

import sys

from pyspark import cloudpickle

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

# Functions that run inside tasks (Arrow and pandas batch functions) are
# shipped by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

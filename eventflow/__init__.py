"""eventflow: clickstream ingestion on Spark.

Generate click events, turn tables into keyed Avro messages, publish and read them through
message tables, decode them into typed columns, land them in Parquet with checkpointed
recovery, and analyse the landed events, all as Spark DataFrame and Structured Streaming jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run inside Spark tasks (the Avro codec, small per-row helpers) are
# shipped by value with each job, so executors do not need the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

"""tractlab: profile, clean, compare and classify area-level tables on Spark.

Every public function takes and returns Spark DataFrames (or plain Python
settings), so steps chain with ``DataFrame.transform`` and run unchanged on a
laptop session or a cluster.
"""

__version__ = "0.1.0"

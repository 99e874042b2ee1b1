"""linemill: batch and streaming jobs over line-oriented files on Spark.

Word counts, integer statistics, range-sharded sorts, secondary sorts,
broadcast lookups, record search, key-length shares, small-file compaction
and SequenceFile packing, written as Spark DataFrame jobs.
"""

__version__ = "0.1.0"

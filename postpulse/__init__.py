"""postpulse: Spark-native analytics for a feed of short social posts.

The package parses raw JSON feed records, scores each post by how likely it is
a job posting, extracts lexicon keywords, evaluates Boolean filter rules, keeps
per-minute counters in batch and Structured Streaming, and plans rule-set
synchronisation.  Everything is expressed with DataFrame operations and
built-in column functions so Catalyst can push down, prune and code-generate.

Layout:
    functions/  Column -> Column builders (scoring, time parsing, payload fields)
    operators/  DataFrame -> DataFrame transformations
    sources/    readers and writers (tables, topic records, lines, JDBC, Parquet)
    streaming/  the streaming job, sinks and stream-only operators
    plans/      named queries over a folder of tables: (spark, base_dir) -> DataFrame
"""

__version__ = "0.1.0"

"""postwave: social-media post analytics on Spark.

The package turns raw JSON post lines and extracted post streams into the
tables a social-media analytics team reads: validated post tables, language
exports, word-bigram rankings, most-retweeted authors, windowed language and
volume counts, running user leaderboards and a durable hashtag table.

Layout:

- ``functions``  column expressions (JSON field access, tokenizing, formatting)
- ``sources``    readers for landed lines, lookup files, tables and streams
- ``operators``  ``DataFrame -> DataFrame`` building blocks shared by batch and streaming
- ``sinks``      writers: JSON-line exports, rankings, publishing
- ``streaming``  checkpointed Structured Streaming jobs and their output tables
- ``plans``      ready-made jobs that take ``(spark, table_dir)`` and return a DataFrame
"""

__version__ = "0.1.0"

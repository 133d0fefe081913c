"""tweetlens: tweet and profile analytics as Spark DataFrame jobs.

The library reads raw tweet lines and user profile lines (tab-separated dumps, or the same
lines held in Parquet tables), and builds rankings, ingest tables, activity reports, place
resolution, graph measures, sketches and streaming jobs from them. Every job is a plan of
built-in Spark operators, so Catalyst and adaptive execution choose the physical strategy.

Sub-packages:

- ``functions``: column expressions for the text rules (tokens, hashtags, mentions, trimming,
  dates) shared by every job.
- ``sources``: table loading, text and TSV readers, and the text sinks.
- ``operators``: reusable DataFrame -> DataFrame steps (counting, top-k, joins, sequences).
- ``plans``: the jobs themselves, each callable as ``job(spark, tables_dir, ...)``.
- ``streaming``: Structured Streaming versions of the ingest and counting jobs.
"""

__version__ = "0.1.0"

"""tallyloom: word counts, rankings, link analysis, text streams and wide-column
cell tables, written as Spark DataFrame jobs.

Subpackages:

- ``functions``: column expressions (token patterns, trimming, seeded digests, formats).
- ``sources``: readers of the raw inputs (lines, count files, side lists, link text) and
  text sinks.
- ``operators``: DataFrame-to-DataFrame building blocks (tokenize, count, rank, graph,
  positions, cell tables).
- ``streaming``: Structured Streaming sources, stateful counts and idempotent sinks.
- ``plans``: end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame.
"""

__version__ = "0.1.0"

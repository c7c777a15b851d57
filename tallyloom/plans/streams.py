"""Streaming jobs over the synthetic sentence stream, drawn from the phrase table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import new_work_dir
from tallyloom.sources.tables import read_table
from tallyloom.streaming.jobs import StreamRun, run_phrase_stream

DEFAULT_SEED = "42"
DEFAULT_EVENTS = 1000


def _run(spark: SparkSession, label: str) -> StreamRun:
    return StreamRun(checkpoint=new_work_dir(spark, f"{label}-checkpoint"), out_dir=new_work_dir(spark, label))


def stream_phrases(
    spark: SparkSession, data_dir: str, seed: str = DEFAULT_SEED, events: int = DEFAULT_EVENTS
) -> DataFrame:
    """``events`` seeded draws from the phrase table, as a stream: ``seq, phrase_id, line``."""
    sink = run_phrase_stream(spark, read_table(spark, data_dir, "phrases"), seed, events, _run(spark, "phrases"))
    return sink.rows(spark, "seq bigint, phrase_id int, line string")


def stream_phrase_count(
    spark: SparkSession, data_dir: str, seed: str = DEFAULT_SEED, events: int = DEFAULT_EVENTS
) -> DataFrame:
    """Running count per sentence token (case kept) over the synthetic stream: ``word, cnt``."""
    publisher = run_phrase_stream(
        spark, read_table(spark, data_dir, "phrases"), seed, events, _run(spark, "phrase_counts"), count_words=True
    )
    return publisher.current_counts(spark)


_SENTENCE = r"[\x09-\x0d\x20-\x2c\x2e-\x40\x5b-\x60{}~]+"

_EVENTS = f"""
WITH p AS (SELECT row_number() OVER (ORDER BY phrase_id) - 1 AS idx, phrase_id, phrase FROM phrases)
SELECT i::BIGINT AS seq, p.phrase_id, p.phrase AS line
FROM range({DEFAULT_EVENTS}) t(i)
JOIN p ON p.idx = ('0x' || substr(md5('{DEFAULT_SEED}:' || i::VARCHAR), 1, 15))::BIGINT % (SELECT count(*) FROM phrases)
"""

STREAM_PHRASES_SQL = _EVENTS

STREAM_PHRASE_COUNT_SQL = f"""
WITH s AS (SELECT line, regexp_replace(line, '{_SENTENCE}$', '') AS body FROM ({_EVENTS})),
a AS (SELECT CASE WHEN length(line) > 0 AND length(body) = 0 THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(body, '{_SENTENCE}') END AS t FROM s)
SELECT word, count(*)::BIGINT AS cnt FROM (SELECT unnest(t) AS word FROM a) GROUP BY word
"""

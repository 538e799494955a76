"""tidemark: content-engagement analytics on Spark.

The library turns database change records of an ``engagement_events`` table into
enriched, deduplicated engagement rows, keeps per-content counters, latest events,
per-minute buckets and a rolling ten-minute leaderboard, and delivers results to an
analytics table, a key-value store and an HTTP receiver.  Batch jobs (history,
backfills, reports) and Structured Streaming jobs share the same DataFrame
operators.

Layout:

* ``tidemark.functions``  - column expressions (time parsing, metrics, payloads)
* ``tidemark.sources``    - readers for the dimension, the source table and the topic
* ``tidemark.operators``  - DataFrame -> DataFrame operators (decode, dedup, joins,
  aggregates, ranking, state, delivery)
* ``tidemark.sinks``      - analytics table, key-value store and HTTP writers
* ``tidemark.streaming``  - checkpointed stream runners and per-batch handlers
* ``tidemark.plans``      - end-to-end jobs that take a folder of tables
"""

__version__ = "0.1.0"

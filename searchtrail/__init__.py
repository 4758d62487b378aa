"""Search-behaviour analytics on Spark.

Turns raw message topics of a web-search study platform (page visits, bookmarks,
keystrokes, submitted queries and application events) into per-participant
metrics, in batch with the DataFrame API and live with Structured Streaming.

Subpackages:
    sources    decode Kafka-shaped topic tables, quarantine bad records, publish metrics
    functions  column expressions shared by the jobs
    operators  reusable sequence operators (bucketed scans, dedup, toggles, pairing, as-of)
    plans      the batch queries: metrics, changelogs, audits, state lookups, reports
    streaming  the streaming forms of ingest, cover, snapshots, timers and all metrics
"""

__version__ = "0.1.0"

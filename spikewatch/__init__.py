"""spikewatch: keyword-spike detection and engagement analytics for short-video posts on Spark.

Posts arrive as nested records (from a message log, NDJSON dumps or a Parquet archive).
The library parses and flattens them, counts word mentions per day and per 15-minute
event-time window, keeps rolling per-word baselines, flags windows whose counts spike
above a word's baseline, and rolls up engagement per challenge, author and music track.
Every operator is a ``DataFrame -> DataFrame`` function, shared by batch jobs and
Structured Streaming queries.
"""

__all__ = ["session"]

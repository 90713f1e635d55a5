"""Structured Streaming jobs: the archive writer, the spike detector and the message
publishers. Every query has its own checkpoint and idempotent sinks, so a restart
resumes from committed offsets and state without losing or repeating rows."""

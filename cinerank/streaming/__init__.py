"""Structured Streaming jobs over the rating event log.

``ingest`` appends clean, de-duplicated events and rejects with exactly-once
micro-batches.  ``aggregates`` recomputes the per-movie, per-user and per-window
statistics that a batch touches from the ingested events and upserts them into
current tables, so late events update rows already written.
"""

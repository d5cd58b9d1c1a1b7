"""Structured Streaming forms of ingest, counting, export, collection and training.

Each job takes a streaming DataFrame, so any source works (files, Kafka, a broker bridge).
Sinks written from ``foreachBatch`` are keyed by the micro-batch id and overwrite that key on a
replay, and the series store only ever appends keys it does not hold, so a restart from the
checkpoint neither loses nor repeats rows.
"""

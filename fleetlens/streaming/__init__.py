"""Structured Streaming jobs: device-message triage and shadow state,
watchlist alerts, telemetry upserts, live window statistics and PEWMA with
per-machine state.

Every job reads a file source with a declared schema, keeps its progress in a
checkpoint folder and writes through a sink that is exactly-once under
restarts: either Spark's file sink, or ``foreachBatch`` writing each
micro-batch to a folder named by its batch id (a replayed batch overwrites
its own folder).  ``trigger(availableNow=True)`` processes what has landed and
stops, so the same code serves scheduled and continuous runs.
"""

"""Structured Streaming jobs: trip files as they land, and event-log lines as they are shipped.

Every job writes through ``foreachBatch`` into tables keyed by the micro-batch id, so a batch
replayed after a restart rewrites exactly what it wrote before: nothing is lost or doubled.
"""

"""Structured Streaming jobs: ingest, scoring, alerting and the full consumer.

Each job reads a bus or table folder with ``readStream``, does its work with
the same DataFrame operators the batch jobs use, and writes through
``foreachBatch`` sinks that publish every micro-batch's outputs once, by
batch id, so a replayed batch after a failure or restart adds nothing.
"""

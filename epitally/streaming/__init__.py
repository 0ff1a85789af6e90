"""Continuous jobs: the current counter table, weekly means, topic counts and the cell relay.

Each job reads its source as a file stream, keeps its progress in a
checkpoint folder and writes through ``foreachBatch`` with idempotent steps
(keyed upserts, per-batch folders overwritten on retry) or through the
exactly-once file sink, so a restart after a stop or a failure neither loses
nor duplicates rows.
"""

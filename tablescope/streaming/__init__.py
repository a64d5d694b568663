"""Structured Streaming jobs: running profiles as rows or uploads arrive.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch's result to a new folder ``<out>/epoch=<batch id>/attempt=<id>``.
A batch that runs again after a restart writes the same rows into a second
attempt, and readers take one committed attempt per batch. With the offsets
log of the checkpoint this makes every result exactly-once: a stop and
restart neither loses nor counts twice any row, and nothing is overwritten. No job uses a watermark, since no row may be
dropped for lateness; the state that exact repeat counting needs (every
distinct row seen) grows with the data and lives in the state store.
"""

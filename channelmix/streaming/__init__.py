"""Incremental and streaming jobs.

Export files land in a folder over time. Structured Streaming picks them up
(file source, progress in a checkpoint folder) and each micro-batch is
written by ``foreachBatch`` into a change log partitioned by batch id. A
retried batch overwrites its own folder, so every write is idempotent and a
restart neither loses nor repeats rows. Readers fold the log with an ordinary
aggregate that does not depend on batch order (minimum, distinct, sum, or latest by
a key).
"""

"""Structured Streaming jobs that incrementally update a table as files land.

Accounting rows can arrive months late and must still be counted, so a watermark could never evict state.
State is therefore stored in the output tables rather than in executor memory. Each table commits the last
batch id atomically with its data, so a batch that is replayed after a restart is skipped.
The tables are partitioned, and a batch reads and rewrites only the affected partitions.
"""

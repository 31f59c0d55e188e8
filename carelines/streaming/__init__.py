"""Tables maintained incrementally from streams of records.

Claims can arrive years late and must not be dropped, so no job sets a watermark. Per-person state is kept off-heap
in Spark's RocksDB state store; per-record state is read from the stored table.
Stored tables and static join inputs are partitioned by month or person bucket, so a batch reads only what it needs.
Every sink is idempotent, so a job that restarts from its checkpoint neither loses nor duplicates rows.
"""

"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job stores its checkpoints under its ``out_dir`` and resumes from them. No job sets a
watermark, so late data is never dropped and results match the batch jobs on the same input. The
trade-off is that state grows with the number of keys; on a cluster, use the RocksDB state store.
"""

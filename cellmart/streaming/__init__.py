"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Data can arrive months late and must not be dropped, so the jobs do not use watermarks. Each job
checkpoints to its store, so restarting with the same ``store_dir`` processes only new files.
Batch writes are idempotent.

By default, a job processes all available files, ``files_per_batch`` at a time, and returns its
target table. With ``poll_seconds`` set, it keeps running and polls for new files.
"""

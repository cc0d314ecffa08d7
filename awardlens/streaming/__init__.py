"""Structured Streaming jobs that incrementally update tables as files arrive.

Each call processes the available files and returns; the next call with the same checkpoint
resumes from there. Late data is never dropped, so state has no watermark and is stored on
disk in RocksDB. All sinks are idempotent, so replaying a micro-batch is safe.
"""

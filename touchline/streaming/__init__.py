"""Structured Streaming versions of the load and its reports, for unbounded feeds.

Valuations can arrive years late and must still be processed, so no job sets a watermark, and state is
kept in RocksDB rather than on the heap. Each job stores its checkpoint alongside its output, so
restarting with the same directory resumes with exactly-once semantics.
"""

"""Structured Streaming jobs that process the feeds incrementally.

Each job stores its checkpoint and result under ``out_dir`` and returns the result once it has
caught up. Rerunning with the same ``out_dir`` reads only the files that have landed since.

Pages and records can arrive weeks late and must still be counted, so no job can use a watermark,
and Spark's state store would grow without bound. State is therefore kept in tables: each batch is
deduplicated against a log and appended to it, and the result is updated from that log.
"""

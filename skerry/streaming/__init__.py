"""Structured Streaming jobs that keep graph tables up to date.

Late events are never dropped, so the jobs use no watermark and their state grows with the number of
distinct keys. For large streams, use the RocksDB state store, as ``StreamJob.start`` does by default.
"""

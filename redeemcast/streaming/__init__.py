"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark: rows can arrive weeks late, outlier dates would advance it by years, and
no row may be dropped. State is therefore kept on disk, and each period starts with a fresh job.
"""

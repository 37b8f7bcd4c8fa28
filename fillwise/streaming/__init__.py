"""Structured Streaming jobs over export files as they arrive.

Delivered export files land in a folder, one Parquet file per export file,
holding that file's lines (``file_id``, ``line_no`` and the business
columns as text). Streams read the folder one file per micro-batch, in
arrival order, and checkpoint their progress and state so that a restart
neither loses nor repeats a line.
"""

__all__ = [
]

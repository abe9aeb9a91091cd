"""Structured Streaming jobs that incrementally update stored tables as new data arrives.

Rows may arrive weeks late and must still be processed, so no job uses a watermark. State is keyed, stored in RocksDB
and never includes file contents.
"""

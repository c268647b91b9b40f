"""Structured Streaming jobs that process files incrementally as they arrive.

Files can arrive arbitrarily late, so no watermark could safely evict state. State is therefore kept in the stored
tables themselves, and every micro-batch write is idempotent. Together with the stream's checkpoint in
``output_dir``, this gives exactly-once processing of each file.
"""

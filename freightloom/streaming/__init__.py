"""Structured Streaming jobs that update tables incrementally as messages and files arrive.

Messages can arrive weeks late and must still be processed, so no job drops rows based on
``changed_at``. Results are updated in place instead, and do not depend on input order or batching.
"""

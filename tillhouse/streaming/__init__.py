"""Structured Streaming jobs that update tables as files arrive.

Changes can arrive months late and must still be applied, so no job drops rows by watermark. Each job
resumes from its checkpoint in the lake, and reprocessing a micro-batch after a restart is idempotent.
"""

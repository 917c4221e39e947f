"""Streaming jobs that incrementally update a stored table as files arrive.

No watermark is set, because late rows must never be dropped. State is one small entry per key and
is checkpointed in the job's directory, so a stopped job resumes where it left off.
"""

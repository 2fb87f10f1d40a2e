"""Streaming jobs that incrementally update tables as files arrive.

Each ``keep_*`` function takes a stream and an output folder, which also holds the streaming
checkpoint. When rerun after a stop or after new files arrive, it resumes without losing or
duplicating rows. Late data is always accepted, so none of the jobs sets a watermark.
"""

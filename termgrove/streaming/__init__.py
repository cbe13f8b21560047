"""Streaming jobs that incrementally update stored tables as new files arrive in one input table.

Each job is called like a batch job, processes all available input and returns the stored result.
Rerun it with the same ``store_dir`` to process new files, or pass ``interval`` to keep it
running. Results are independent of arrival order and micro-batch boundaries.
"""

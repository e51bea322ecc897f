"""Structured Streaming jobs.

Each `start_*` function takes streaming DataFrames and an output directory, and returns the running
query. Checkpoints are stored under `<output>/checkpoints`, so restarting a job with the same
directory resumes it. By default a job processes the available data and stops (`availableNow`); pass
a trigger interval such as `every="1 minute"` to keep it running.
"""

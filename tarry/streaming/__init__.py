"""Structured Streaming jobs. Each takes ``(spark, data_dir)`` and returns a snapshot of its table after the run.

``output_dir`` holds a job's checkpoint and tables; rerunning the job with the same directory resumes it.
:class:`StreamOptions` configures the input source and how long the job runs.
"""

from tarry.streaming.runner import StreamOptions

__all__ = ["StreamOptions"]

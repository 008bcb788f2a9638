"""Structured Streaming jobs that maintain tables incrementally.

Every job takes a streaming DataFrame and a directory for its tables and checkpoint, and returns a
:class:`~linkloom.streaming.runner.RunningJob`. A job restarted on the same directory resumes from
its checkpoint. Results are independent of micro-batch boundaries and arrival order, so no job uses
a watermark, which would drop late rows based on what had already arrived.
"""

"""Structured Streaming jobs.

Each job owns an output folder containing its checkpoint and tables. Pass a streaming DataFrame with
the expected schema to ``start`` (run continuously) or ``drain`` (process available data and stop),
and query the results with ``read``. A new job on the same folder resumes from the checkpoint.
"""

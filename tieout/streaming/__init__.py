"""Structured Streaming jobs that update results incrementally.

Late data is never dropped, so these jobs set no watermark. Results are independent of arrival order
and batch boundaries, and a stream restarted on the same directory resumes from its checkpoint.
"""

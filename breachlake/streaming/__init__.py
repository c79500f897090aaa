"""Structured Streaming jobs that process the incident feed and CSV deliveries as files arrive.

Results are independent of arrival order, duplicates and batch size. Late data is never dropped, so the jobs
use no watermark. A job restarted with the same ``output_dir`` resumes from its checkpoint.
"""

"""Structured Streaming jobs that maintain tables incrementally.

Records for one order can arrive months apart, so the streams use no watermark and never drop late
data. Each job stores its table and checkpoint in one folder and resumes from there on restart.
"""

"""Structured Streaming jobs that update tables incrementally as rows arrive.

No job drops late data unless configured to. After a stop or failure at any point, each job
resumes from its checkpoint with exactly-once semantics.
"""

"""Structured Streaming jobs that update tables incrementally as files arrive.

Files can arrive days late and out of order, so no job sets a watermark. Each job stores its checkpoint
next to its output, so restarting with the same output directory resumes without data loss or duplicates.
"""

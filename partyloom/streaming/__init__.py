"""Structured Streaming jobs that update results incrementally as files arrive.

Each job stores its checkpoint and prepared inputs alongside its output, and resumes on restart.
No job uses a watermark: results do not depend on arrival order or batching, and late rows are never dropped.
"""

"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame and a folder for its checkpoint and tables.
When restarted with the same folder, it resumes from the checkpoint without losing or
double-counting rows. Arbitrarily late data is accepted, so no job uses a watermark.
"""

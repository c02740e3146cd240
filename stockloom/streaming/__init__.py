"""Structured Streaming jobs that incrementally update stored tables.

Each job takes streaming DataFrames and returns a ``DataStreamWriter``, so the caller chooses the
source, the trigger and the checkpoint location. No job uses a watermark: duplicates and late data
must be handled correctly however late they arrive. State that grows with transaction volume is
therefore kept in stored tables rather than in executor memory. A job's tables and its checkpoint
both track progress by batch ID, so keep or delete them together.
"""

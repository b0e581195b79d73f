"""Structured Streaming jobs over arriving flight files.

Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off: files already committed are not read again and
no row is lost or written twice. File sinks commit each micro-batch
atomically; jobs that write through `foreachBatch` write each attempt of a
batch to its own folder, and readers keep the newest attempt per batch, so
a replayed batch supersedes its earlier attempt without deleting anything.
"""

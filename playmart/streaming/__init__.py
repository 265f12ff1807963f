"""Structured Streaming jobs over log deliveries landing in a folder.

Each job reads new files from a landing folder (one micro-batch per file with
``maxFilesPerTrigger=1``), keeps its progress in a checkpoint folder, and
writes an output table that a restart never duplicates: batch outputs are
written under a ``batch_id`` partition with dynamic partition overwrite, so a
replayed batch replaces its own output, and a stopped write stays invisible
until its job commits. ``read_*`` functions turn an output folder into the
job's result.
"""

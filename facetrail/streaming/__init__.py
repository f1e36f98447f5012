"""Structured Streaming jobs over landing folders.

Every job reads files as they land with ``readStream`` (the file source's
checkpoint log is the durable record of which files were processed), keeps
running state in Spark's state store, and writes each micro-batch into its
own ``batch_id=N`` folder with overwrite, so a batch replayed after a crash
replaces its earlier attempt instead of duplicating it.  The current table
is the latest row per key across batch folders.
"""

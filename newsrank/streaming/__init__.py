"""Structured Streaming jobs over arriving segment deliveries.

Deliveries land as files in a folder (rows ``segment, arrived_at, line_no,
value``).  Each job reads the folder with the file stream source, processes
every micro-batch with ``foreachBatch`` and records progress in the query's
checkpoint, so a stopped job resumes where it left off.  Every write of a
micro-batch goes to a partition named by its batch id with dynamic partition
overwrite: when Spark replays the last batch after a restart, the replay
replaces its own partitions instead of adding rows a second time.
"""

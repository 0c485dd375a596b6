"""Structured Streaming jobs over landed rows and intraday polls.

Each stream reads new files of a landed table as they appear and updates a
stored table per micro-batch through ``foreachBatch``.  Every update is a
merge by the same maximum rule as the batch job, applied to whole storage
partitions, so replaying a batch after a failure writes the same result:
together with the checkpointed source offsets this makes every stream
restartable with exactly-once effect on its tables.
"""

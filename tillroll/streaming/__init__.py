"""Structured Streaming versions of the monthly report and the loads.

Every stream writes through ``foreachBatch`` into folders keyed by the batch
id, overwriting that batch's folder. A batch that is replayed after a failure
(Spark replays the last uncommitted batch from the checkpoint) rewrites the
same folder with the same rows, so a restart neither loses nor repeats rows.
The current result is read back with ``max_by`` over the batch id per key.
"""

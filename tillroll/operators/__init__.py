"""DataFrame -> DataFrame building blocks of the reports and loads.

Every operator is lazy: it only adds to the logical plan, so Catalyst can push
date filters into the Parquet scans, prune unused columns and pick the join
strategy. ``by`` arguments list extra grouping columns: ``by=()`` reports over
all rows together, ``by=("user_id",)`` reports on every user in one job.
"""

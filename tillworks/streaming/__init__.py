"""Streaming jobs that consume a log directory and incrementally update tables in a target.

The final table contents do not depend on batch boundaries, arrival order, duplicate deliveries or
restarts. By default a job processes the available data and returns; rerunning it with the same
target resumes where it left off.

All state is stored in the target's tables rather than in Spark's state store, so there is no
watermark and late data is never dropped.
"""

"""Structured Streaming jobs that keep trends, totals, reports and alerts
current while order lines arrive.

Lines are read as a file stream with the declared schema.  Running totals live
in Spark's state store, and each micro-batch writes what it changes to a
partition of its own.  Together with the stream checkpoint, a stop and restart
at any point neither loses nor double-counts a line.
"""

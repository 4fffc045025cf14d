"""Sales analytics over a star schema of order lines, customers and products.

Every analysis is a pure function from DataFrames to a lazy DataFrame built
from Spark's own expressions, so Catalyst plans it and Tungsten runs it at
cluster scale.  ``starledger.jobs`` wraps each analysis as a job that reads
the three tables from a folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]

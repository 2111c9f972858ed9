"""sessionlens: clickstream session analysis and related business reports on Spark.

Every job is a DataFrame-to-DataFrame function so that Catalyst sees the whole
plan; only sinks, the end-to-end task runner and the iterative graph jobs run
Spark actions themselves.
"""

__version__ = "0.1.0"

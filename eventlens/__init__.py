"""eventlens: Spark-native analytics over code-hosting activity logs.

The library turns nested JSON activity events into tables, ranks repositories,
languages, accounts and event types by activity, derives commit-message and
hourly commit metrics, and estimates means from samples sized to meet a
relative error tolerance.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst can push filters and
column selections down to the scan and plan the shuffles.
"""

__version__ = "0.1.0"

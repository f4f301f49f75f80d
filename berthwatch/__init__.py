"""berthwatch: port-congestion analytics on Spark.

Turns a log of vessel arrival and departure events into staged events, port
stays, hourly congestion scores, a level history, threshold alerts and the
figures of an operations dashboard.  Every step is a DataFrame-to-DataFrame
function, so the same logic serves full rebuilds, incremental runs and
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"

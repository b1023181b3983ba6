"""txnlake: a Spark-native card-transaction lakehouse.

The library replays a transaction export as JSON events onto a message
topic, lands the topic exactly once in an append-only Bronze table with
Structured Streaming, refines Bronze into a typed, deduplicated Silver
table with time, amount, rolling-average and outlier features, trains and
applies MLlib fraud classifiers, and builds Gold tables and dashboard data
on top.  Every transformation is a lazy ``DataFrame -> DataFrame`` function
so it can be chained with ``DataFrame.transform`` and planned by Catalyst
as one query.
"""

__version__ = "0.1.0"

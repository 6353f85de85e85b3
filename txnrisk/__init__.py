"""Payment-fraud analytics on Spark.

Raw feeds (transactions, customer profiles, merchants, fraud reports, device
sessions, legacy alerts and the transaction topic) are cleaned, labelled,
joined and turned into features, risk reports and rule scores with the
DataFrame API, in batch and in Structured Streaming.
"""

__version__ = "0.1.0"

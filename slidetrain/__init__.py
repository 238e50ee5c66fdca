"""slidetrain: next-token sample preparation and small-regressor training on Spark.

The library turns ordered token text and embedding tables into (context, next
token) training samples, writes them in numbered batches with run statistics,
and fits, saves and scores a small ReLU regressor on them. Every step is a
DataFrame transformation planned by Catalyst; only model parameters and
per-epoch metrics ever reach the Spark driver.
"""

__version__ = "0.1.0"

"""pricelake: a Spark engine for daily asset prices.

It ingests quotes from a primary service with a fallback, seeds history from
per-asset CSV files, keeps an append-only raw price table and builds a fact
table holding each asset's daily price beside its trailing 28-observation
low, mean and high.  Everything is expressed with DataFrames so Catalyst and
the shuffle service do the heavy lifting on a cluster.
"""

__version__ = "0.1.0"

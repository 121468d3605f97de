"""craftmart: a Spark-native star-schema warehouse for a handmade-goods marketplace.

The library checks raw order and customer extracts, upserts them into three
type-1 dimensions and one order fact with stable surrogate keys, and keeps a
monthly per-customer report current by recomputing only the customers whose
warehouse lines changed since the last logged high-water mark.

Everything is expressed with the DataFrame API so that Catalyst and adaptive
query execution choose join strategies, prune columns and push filters into
the Parquet scans.
"""

__version__ = "0.1.0"

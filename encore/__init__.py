"""encore: sales and customer analytics for a digital music shop, on Spark.

Every analysis is a lazy function from a :class:`~encore.sources.store.Store`
of DataFrames to a DataFrame, built from Spark's own operators.
"""

from encore.sources.store import Store, load_store

__all__ = ["Store", "load_store"]

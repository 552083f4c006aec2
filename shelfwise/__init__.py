"""shelfwise: retail sales and stock analytics on Spark.

Raw store extracts (Bronze) are typed and deduplicated into Silver, modelled as
a star schema (Gold), and queried for period comparisons, trends and stock
health. Every step is a DataFrame -> DataFrame function built from Spark
built-ins, so Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["session"]

"""tallyhouse: a retail sales lakehouse on Spark.

Raw customer, product, store and transaction feeds are landed in bronze,
cleaned and deduplicated into typed silver tables, modelled as a star schema
with a type-2 customer dimension in gold, and answered by revenue, customer,
returns, channel and data-quality reports.  Every step is a DataFrame
transformation, so Spark plans, partitions and scales it.
"""

__version__ = "0.1.0"

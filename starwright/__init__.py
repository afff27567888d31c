"""starwright: load and maintain a sales star schema on Apache Spark.

The package turns operational extracts (customer and product snapshots, order
lines, raw order export files) into a dimensional warehouse: slowly changing
customer and product dimensions, an order dimension, a calendar, a day-partitioned
sales fact and a product-pair fact. Every operator is a DataFrame function, so
Catalyst plans, prunes and parallelises the work; I/O happens only at the edges.

Layout
    functions/  column-level helpers: dates, comparisons, repeatable draws, keys
    operators/  DataFrame -> DataFrame building blocks (dimensions, facts, checks)
    sources/    readers and writers: tables, delimited text, imports, export feed
    plans/      jobs over a folder of source tables, and the daily warehouse load
    streaming/  Structured Streaming versions of the order and extract loads
"""

__version__ = "0.1.0"

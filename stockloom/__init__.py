"""Retail demand, inventory and profit analytics on Apache Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` provides
DataFrame transformations, ``streaming`` updates tables incrementally from streams, and ``plans``
composes these into jobs that take a session and a data directory.
"""

__version__ = "0.2.0"

"""lakesmith: warehouse modelling on plain Apache Spark.

Composable DataFrame operators for a medallion pipeline (Bronze ingest with
file lineage, Silver star schema, masked Gold views), slowly changing
dimensions of types 0, 1, 2 and 3, and an insert-only Data Vault (hubs,
links, satellites).  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark's own expressions, so Catalyst plans and distributes the
work; only the modules in :mod:`lakesmith.sources` write storage.
"""

__version__ = "0.1.0"

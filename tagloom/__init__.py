"""tagloom: Spark jobs for a smart-TV device warehouse.

The library builds weighted tag profiles per device and day, tests set
membership with Bloom filters, flattens nested records, shapes and merges
tables for wide-column, document, key-value, search and message stores, and
runs date-partitioned warehouse loads with delimited-file and relational
transfer, reconciliation, retention and backfill.

Every operator is a function from DataFrame to DataFrame built from Spark's
built-in expressions, so Catalyst can push filters into scans, prune columns
and plan partial aggregation. Jobs in :mod:`tagloom.plans` take the folder
holding the source tables as their argument.
"""

__version__ = "0.1.0"

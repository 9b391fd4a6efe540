"""Routing predicates of a migration inventory.

A row takes the external route when its type is ``EXTERNAL`` or its files lie
under a mount or an abfss URI, whatever its type; the managed route when it is
``MANAGED`` with a known location outside those prefixes; the view route when
it is a ``VIEW``.  Tests are exact: case-sensitive and untrimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Location prefixes whose files are adopted in place rather than copied.
EXTERNAL_PREFIXES = ("dbfs:/mnt", "abfss://")


# The predicates are plain comparisons and prefix tests, so a filter on them
# reaches the Parquet scan.  A NULL makes its own test NULL, which a filter
# drops and ``when`` treats as false.

def _under_prefix(prefixes=EXTERNAL_PREFIXES) -> Column:
    loc = F.col("table_location")
    cond = None
    for p in prefixes:
        c = loc.startswith(p)
        cond = c if cond is None else (cond | c)
    return cond


def is_external(prefixes=EXTERNAL_PREFIXES) -> Column:
    return (F.col("table_type") == "EXTERNAL") | _under_prefix(prefixes)


def is_managed(prefixes=EXTERNAL_PREFIXES) -> Column:
    # The location is not NULL here, so the negated prefix tests are never NULL.
    return (F.col("table_type") == "MANAGED") & F.col("table_location").isNotNull() & ~_under_prefix(prefixes)


def is_view() -> Column:
    return F.col("table_type") == "VIEW"


def route(prefixes=EXTERNAL_PREFIXES, views_first: bool = True) -> Column:
    """One route per row; a view under a mount goes the view route."""
    if views_first:
        expr = F.when(is_view(), "VIEW").when(is_external(prefixes), "EXTERNAL")
    else:
        expr = F.when(is_external(prefixes), "EXTERNAL").when(is_view(), "VIEW")
    return expr.when(is_managed(prefixes), "MANAGED")

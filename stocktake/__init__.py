"""stocktake: catalog inventory and table migration as Spark DataFrame jobs.

The library takes stock of a Hive-style metastore (what is listed, how each
object is described, where its files live), checks and routes a migration
inventory, plans every action as an inspectable DataFrame, carries the plan
out, and keeps an append-only audit log of every attempt.
"""

__all__ = ["jobs"]

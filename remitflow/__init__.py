"""remitflow: payment ingestion and reconciliation as Spark DataFrame jobs.

The library turns a payment provider's e-mailed daily payment registers, refund
registers and per-payment notices into typed, key-checked ledger tables, links
payments to open bills, raises order statuses, and finds and repairs bill lines
whose names differ from the fiscal receipt.  Every step is a function from
DataFrames to DataFrames built from Spark's own functions, so Catalyst plans it
and the same code runs in batch or inside Structured Streaming micro-batches.
"""

from remitflow.config import Config

__all__ = ["Config"]

"""Structured Streaming jobs that incrementally update warehouse tables.

Each job starts and returns a query. With a trigger interval in ``every``, such as "15 minutes", it
keeps running; otherwise it processes all available data and stops. Both modes resume from a
checkpoint in the warehouse.

Late data is always accepted, so there are no watermarks. Micro-batches are idempotent, and the
output matches the batch job's regardless of batch boundaries or restarts.

Additive counts are kept in Spark's state store, with one entry per output row. Operations that would
need an entry per fact row, such as counting distinct riders or deduplicating records, instead
look up the micro-batch's keys in the stored facts for the same dates.
"""

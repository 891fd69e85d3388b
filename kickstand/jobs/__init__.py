"""Batch jobs: the entry points that change a warehouse or write outputs."""

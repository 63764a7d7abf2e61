"""Incremental updates after the initial extract: late payments and trip revisions.

All jobs are idempotent, safe to interrupt, and accept overlapping or out-of-order batches.
"""

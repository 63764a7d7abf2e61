"""Batch jobs that populate the warehouse, one per phase, and the pipeline that orchestrates them."""

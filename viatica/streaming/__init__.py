"""Structured Streaming jobs.

Source data can arrive arbitrarily late, so no job uses a watermark and late data is never
dropped. Every job can be restarted without losing or duplicating rows.
"""

"""The three medallion layers: raw text, cleaned silver rows and gold aggregates."""

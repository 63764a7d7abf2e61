"""Data sources and sinks: input tables, archives, CSV folders and the warehouse."""

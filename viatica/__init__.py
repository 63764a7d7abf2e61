"""Viatica: a Spark warehouse for the official travel of public servants.

Extracts of trips, payments, tickets and legs land as text in a raw layer, are cleaned and
typed into a silver layer, and feed gold tables, reports, audits and models.
"""

__version__ = "0.1.0"

"""Reports over the silver and gold layers, implemented as DataFrame transformations.

Functions that take both ``trips`` and a child table pre-aggregate the child rows per trip and
then join them to the trips, so the child table passed in may still contain orphans.
"""

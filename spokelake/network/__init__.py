"""Graph algorithms with stations as nodes and observed routes as edges.

Trips are scanned once and aggregated to one row per route. Iterative jobs run on that table and
checkpoint to shared scratch storage, so losing an executor costs at most a few iterations.
"""

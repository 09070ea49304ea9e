"""Models trained on trip data.

Per-station and per-route parameters are stored in tables and applied with joins, so a model
does not need to fit on one machine.
"""

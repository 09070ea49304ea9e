"""Structured Streaming jobs for incoming trips and corrections.

Docks can deliver trips weeks late and none may be dropped, so no job uses a watermark. Results are
independent of micro-batch boundaries, input order and restarts.
"""

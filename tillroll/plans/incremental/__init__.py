"""Incremental updates to published tables as deliveries arrive, without a full rebuild.

Each delivery is committed in a single store release, together with a marker recording that it was applied.
It is therefore counted exactly once, even after a replay or a restart.
"""

"""Approximate aggregations using bounded-size sketches, for queries where exact results are too expensive."""

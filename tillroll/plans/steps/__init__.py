"""Core order, customer, refund and sales transformations shared by all jobs."""

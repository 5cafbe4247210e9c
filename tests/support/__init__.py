"""Test helpers: small synthetic inputs, pure-Python reference implementations of the jobs, and assertions."""

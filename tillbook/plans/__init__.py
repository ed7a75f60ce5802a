"""Batch jobs: each reads its inputs, applies operators, and writes or returns the result."""

"""Structured Streaming jobs over the clinic tables.

Sources are file streams over the table folders; state lives in checkpoint
folders under the shared checkpoint root, and results are written to versioned
tables so that a restarted query neither loses nor repeats rows.
"""

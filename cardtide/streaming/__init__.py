"""Structured Streaming jobs over landed files.

Each job processes the available data and stops. Checkpoints are kept in the store, so the next run
resumes from there. No job uses a watermark, so late rows are never dropped.
"""

"""Batch jobs that merge landed data into a store and report what was saved and what was missed.

Every load takes the landing area, which also holds the watchlists, and the store. Loads are safe to
rerun or interrupt at any point: merges are idempotent, ignoring writes that were already applied,
and each table write is committed atomically.
"""

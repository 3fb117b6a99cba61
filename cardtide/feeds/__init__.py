"""Parse landed responses and frames into flat rows and ordered writes.

Large inputs are parsed map-side, without a shuffle, so duplicate deliveries of a response remain
in the output unless a function documents otherwise. Merges tolerate duplicates, while counts and
listings deduplicate after projecting to narrow rows.
"""

"""Structured Streaming loads that process only the files that have arrived since the last run.

Every job takes a streaming DataFrame and a ``Schedule`` and returns the started query. No job sets
a watermark, because sales can arrive over a year late and must not be dropped.
"""

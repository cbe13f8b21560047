"""DataFrame-to-DataFrame transformations that do not read or publish tables.

Inputs must match ``termgrove.sources.schemas``; pass external DataFrames through ``conform_to_schema`` first.
"""

"""The training table and its variants, as functions from events to lazy DataFrames."""

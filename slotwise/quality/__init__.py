"""Checks on the raw events and on the training table built from them."""

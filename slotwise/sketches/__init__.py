"""Approximate aggregations using mergeable, bounded-size sketches. Data is scanned once; only sketches are shuffled."""

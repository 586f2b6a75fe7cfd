"""Structured Streaming jobs. Each call processes the data that has arrived since the last run, then returns."""

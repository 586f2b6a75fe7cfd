"""Metrics and reports for the dashboard and for analysts."""

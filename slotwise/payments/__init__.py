"""Carousel revenue attribution, uplift and payer analytics."""

"""Spark jobs that turn the logs of an offer carousel into training tables, reports and models.

A *print* is one offer shown to a user, a *tap* is a click on one and a *pay* is a payment.
``value_prop`` is the offer's code and ``position`` its slot in the carousel.
"""

from slotwise.events import Events
from slotwise.features.training import build_features
from slotwise.periods import Periods
from slotwise.storage.lake import Lake

__all__ = ["Events", "Lake", "Periods", "build_features"]

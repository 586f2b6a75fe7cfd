"""Predefined queries that inspect delivered files without ingesting them."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.dataset import Dataset
from slotwise.sources.deliveries import filter_by_manifest
from slotwise.sources.refusals import count_lost_rows_by_day

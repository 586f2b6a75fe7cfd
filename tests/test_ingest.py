"""Tests for file ingestion. The malformed lines are synthetic."""

import gzip
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from slotwise.dataset import Dataset
from slotwise.plans.build import ingest_and_build
from slotwise.storage.table import Table


def test_small_archive_is_decoded_on_every_core(spark, small_folder):
    archive = Dataset(spark, small_folder).archive()
    partition_ids_df = (
        archive.lines(archive.listing()).select(F.spark_partition_id()).distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism

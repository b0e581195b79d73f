"""Reproducible random samples and splits of completed flights."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.sampling import assign_parts, sample_rows
from tarmac.plans.training import completed_flights
from tarmac.sources import tables

log = logging.getLogger(__name__)


def sample_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each completed flight kept independently with probability 0.2 (seed 42)."""
    return sample_rows(completed_flights(tables.flights(spark, base_dir)), 0.2, seed=42)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed flights labelled 'train' (probability 0.8) or 'test' (seed 42); the size
    of each part is logged."""
    out = assign_parts(completed_flights(tables.flights(spark, base_dir)), (0.8, 0.2), ("train", "test"), seed=42)
    sizes = {r["part"]: r["count"] for r in out.groupBy("part").count().collect()}
    log.info("split sizes: %s", sizes)
    return out

"""Intermediate results kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerolake.settings import shared_dir


def kept(frame: DataFrame) -> DataFrame:
    """The same rows read from a reliable checkpoint, so later steps neither repeat the work nor depend on one executor."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()

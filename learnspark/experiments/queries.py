"""Experiment reports on the benchmark runs and holdout scores in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from learnspark.session import new_scratch_dir
from learnspark.sources.tables import read_table

"""Lineage of the tables in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from learnspark.session import new_scratch_dir
from learnspark.sources.tables import STUDENT_TABLE_NAMES, read_table

DATASETS = (*STUDENT_TABLE_NAMES, "purchase_training", "onboarding_survey")

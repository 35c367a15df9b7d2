"""Queries that run each streaming job over a dataset's exports in its own empty warehouse."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import tables
from orderlake.plans.dataset_runs import create_landing_folder
from orderlake.sources.datasets import read_table, stream_table
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming import events, ingest, monitors

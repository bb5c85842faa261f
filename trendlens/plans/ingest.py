"""Ingesting raw trending CSV exports into a typed snapshot table.

Exports are whole CSV files held one per row (``export_id``, ``content``).
Records are cut out of each file, typed with the declared 12-field layout,
and appended to the snapshot table under the key (export_id, record_no);
records that fail are written to a quarantine table with the reason.  The
append skips keys the table already holds, so rerunning over the same files
adds nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendlens.session import new_folder
from trendlens.sources import csv_files
from trendlens.sources.tables import Tables

EXPORT_KEYS = ("export_id", "record_no")


@dataclass
class IngestTables:
    snapshots: str
    quarantine: str


def ingest_exports(spark: SparkSession, exports: DataFrame, tables: IngestTables) -> DataFrame:
    """Parse ``exports``, append new typed records and quarantine bad ones; returns the snapshot table."""
    good, bad = csv_files.parse_exports(exports)
    csv_files.append_new(spark, bad, tables.quarantine, EXPORT_KEYS)
    return csv_files.append_new(spark, good, tables.snapshots, EXPORT_KEYS)


def trending_csv_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = IngestTables(new_folder(spark, "trending-snapshots"), new_folder(spark, "trending-quarantine"))
    return ingest_exports(spark, Tables(spark, base_dir).trending_exports, tables)

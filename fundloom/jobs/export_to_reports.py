"""Resumable end-to-end pipeline from the raw export to the transaction reports."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.conventions import CUTOFF_DATE
from fundloom.jobs.clean_export import CLEAN_FILE, clean_export
from fundloom.jobs.star_load import load_transactions
from fundloom.jobs.warehouse_reports import read_overview, write_transaction_reports
from fundloom.sources import files
from fundloom.sources.database import Database
from fundloom.star_schema import STAR_TABLES

log = logging.getLogger(__name__)

PROGRESS_FILE = "progress.txt"


def export_to_reports(
    warehouse: Database, export_path: str, output: str, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Clean the export, load the warehouse and write the six transaction reports from it.

    Completed stages are checkpointed in ``progress.txt``. A restart skips them and reruns the next
    stage from the beginning; if the export or an argument has changed, all stages are rerun.
    Returns the count and total for each report group, read back from the written reports.
    """
    spark = warehouse.spark
    progress_path = f"{output}/{PROGRESS_FILE}"
    clean_dir = f"{output}/clean"
    report_dir = f"{output}/reports"
    clean_path = f"{clean_dir}/{CLEAN_FILE}.csv"
    results = {}
    stages = {
        "clean": partial(clean_export, spark, export_path, clean_dir, cut_off),
        # The clean stage returns its output as a DataFrame, so the file is only reopened on restart.
        "load": lambda: load_transactions(warehouse, results.get("clean", clean_path)),
        "report": partial(write_transaction_reports, warehouse, report_dir),
    }
    run_key = f"export {_fingerprint_files(spark, export_path)} into {warehouse.location} as of {cut_off}"
    progress = (
        files.read_text(spark, progress_path).splitlines()
        if files.exists(spark, progress_path)
        else []
    )
    if progress[:1] != [run_key]:
        progress = [run_key]
        files.write_text(spark, progress_path, run_key)

    warehouse.create_tables(STAR_TABLES)
    for name, run_stage in stages.items():
        if name in progress:
            log.info("Stage %s has already finished", name)
            continue
        log.info("Stage %s starts", name)
        results[name] = run_stage()
        progress.append(name)
        files.write_text(spark, progress_path, "\n".join(progress))
    return read_overview(warehouse, report_dir)


def _fingerprint_files(spark: SparkSession, path: str) -> int | None:
    """Hash the metadata of the files under ``path`` to detect changes without reading their contents."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]

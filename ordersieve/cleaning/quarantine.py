"""Quarantine orphan orders instead of deleting them, because their customer records may arrive late."""

from pyspark.sql import DataFrame

from ordersieve.sources.csv_files import read_output_csv, write_csv

ORPHAN_FOLDER = "orphan_orders"


def quarantine_orphans(orphans: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the CSV quarantine under ``output_dir`` with these orders and read it back."""
    quarantine_dir = f"{output_dir}/{ORPHAN_FOLDER}"
    # Each cleaning task produces only a few orphans, so rebalance to avoid writing many small files.
    write_csv(orphans.hint("rebalance", "order_id"), quarantine_dir)
    return read_output_csv(orphans.sparkSession, quarantine_dir, orphans.schema)

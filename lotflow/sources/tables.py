"""Reading the factory tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Readers are lazy:
projections and filters applied afterwards reach the Parquet scan as
``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layouts of the input tables, used where a reader needs a schema up
# front (streaming sources) and to document what each job expects.
SCHEMAS = {
    "work_orders": "order_no string, plant string, controller string, mo_no string, material string, "
    "planned_qty bigint, status string, status_ts timestamp_ntz, order_text string",
    "receipts": "batch_id string, tenant string, plant string, order_no string, material string, receipt_no string, "
    "lot_no string, box_no string, customer_lot string, scan_status string, scan_ts timestamp_ntz, "
    "created_ts timestamp_ntz, qty bigint",
    "return_events": "batch_id string, tenant string, plant string, order_no string, event_ts timestamp_ntz, "
    "qty bigint, reason string",
    "outcome_log": "order_no string, box_no string, customer_lot string, event_ts timestamp_ntz, status string, "
    "direction string, message string, run_ts timestamp_ntz",
    "confirmations": "order_no string, plant string, operation_no string, counter bigint, rework_flag string, "
    "yield_qty decimal(13,3), scrap_qty decimal(13,3), posting_date string, event_ts timestamp_ntz, "
    "material string, components array<struct<material: string, material_lot: string>>",
    "ledger": "batch_id string, order_no string, counter bigint, posting_date string, tenant string, action string, "
    "status string, original_posting_date string",
    "acks": "batch_id string, tenant string, plant string, order_no string, operation_no string, counter bigint, "
    "posting_date string, action string, status string, message string",
    "label_changes": "seq bigint, op string, modify_ts timestamp_ntz, lot_no string, qty bigint, ro_no string, "
    "component_no string, product_no string, customer_pn string, label_text string, print_count int, "
    "datecode string, expire_date string",
    "lot_labels": "lot_no string, lot_qty bigint, product_no string, customer_pn string, label_text string, "
    "print_count int, datecode string, expire_date timestamp_ntz",
    "hold_changes": "seq bigint, op string, modify_ts timestamp_ntz, lot_no string, hold_no string, "
    "hold_code string, equipment string, hold_reason string, hold_user string, hold_ts timestamp_ntz, "
    "release_ts timestamp_ntz",
    "time_settings": "setting_id bigint, keep string, product_no string, product_version string, process_no string, "
    "op_group string, unit_no string, attr string, value string, formula string, gross_die double, "
    "frame_die double, product_size double, ratio double, area_no string, op_no string, equipment_no string, "
    "equipment_type string, op_unit_qty double",
    "readings": "device string, value double, time string, feed string",
    "staging_outcomes": "batch_id string, tenant string, order_no string, posting_date string, record_set string, "
    "outcome string, counters array<bigint>, message string, staged_ts timestamp_ntz",
    "closures": "batch_id string, tenant string, order_no string, record_set string, sent_ts timestamp_ntz",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily reads table ``name`` from ``root``."""
    return spark.read.parquet(table_path(root, name))


def load_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads table ``name`` as a file stream, whether it is one file or a folder of files.

    The last letter is written as a pattern because a stream takes a plain path
    for a folder. New files of the folder are read as they arrive.
    """
    path = table_path(root, name)
    return load_folder_stream(spark, f"{path[:-1]}[{path[-1]}]", name, max_files_per_trigger)


def load_folder_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads a folder of Parquet files holding rows of table ``name`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)

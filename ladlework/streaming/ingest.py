"""Ingestion of raw website activity from JSON Lines files with the activity log's schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.plans.activity.events import event_day, with_payload_fields
from ladlework.sources.store import BulkLoad, Store, StoredTable
from ladlework.sources.tables import SCHEMAS
from ladlework.streaming.runner import run_available_now

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
STATUS_LOADED = "loaded"

_ACTIVITY_SCHEMA = SCHEMAS["website_activity"]

ACTIVITY = StoredTable(
    "activity", f"{_ACTIVITY_SCHEMA}, event_day date", day_column="event_day"
)
QUARANTINE = StoredTable(
    "quarantine", f"{_ACTIVITY_SCHEMA}, status string, raw_line string"
)


def with_status(lines: DataFrame) -> DataFrame:
    """Add `status`: the row's first validation failure, or `loaded` if it is valid."""
    status = (
        F.when(F.col("raw_line").isNotNull(), "unreadable_line")
        .when(F.col("event_timestamp").isNull(), "no_timestamp")
        .when(F.col("session_id").isNull(), "no_session")
        .when(~F.col("payload_ok"), "bad_payload")
        .when(
            F.col("event_id").isNull() | F.col("loaded_at").isNull(),
            "no_delivery_stamp",
        )
        .otherwise(STATUS_LOADED)
    )
    return with_payload_fields(lines, "event_name").select(
        *lines.columns, status.alias("status")
    )


def sort_out_lines(_: Store, lines: DataFrame) -> BulkLoad:
    """Route valid rows to the activity table and invalid rows to the quarantine table."""
    day_if_valid = F.when(F.col("status") == STATUS_LOADED, event_day())
    validated = with_status(lines).withColumn("event_day", day_if_valid)
    return BulkLoad(validated, ACTIVITY, undated=QUARANTINE)


def load_activity_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Load each raw JSON file in a directory once, quarantining invalid rows with a reason.

    Return all rows ingested so far, from the activity and quarantine tables, with their `status`.
    """
    lines = (
        spark.readStream.schema(f"{_ACTIVITY_SCHEMA}, raw_line string")
        .option("columnNameOfCorruptRecord", "raw_line")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("maxFilesPerTrigger", files_per_batch)
        .json(data_dir)
    )
    store = run_available_now(lines, sort_out_lines, output_dir)
    loaded = (
        store.read(ACTIVITY)
        .drop("event_day")
        .withColumn("status", F.lit(STATUS_LOADED))
    )
    return loaded.unionByName(store.read(QUARANTINE).drop("raw_line"))

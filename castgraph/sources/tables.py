"""Input table schemas and reader. Each table is a file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_RECORDS = "record_no BIGINT, record_text STRING"

SCHEMAS = {
    "actor_records": _RECORDS,
    "actress_records": _RECORDS,
    "record_updates": (
        "update_id BIGINT, cohort INT, change_kind STRING, record_text STRING, "
        "issued_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "list_files": (
        "file_id BIGINT, file_name STRING, cohort INT, text_encoding STRING, file_bytes BINARY"
    ),
    "appearances": (
        "credit_id BIGINT, person_id BIGINT, title STRING, release_year INT, episode INT, "
        "role_name STRING, billing INT, credited_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "people": "person_id BIGINT, person_name STRING, cohort INT",
    "anchors": "person_id BIGINT, added_at TIMESTAMP",
    "distance_requests": (
        "request_id BIGINT, from_name STRING, to_name STRING, requested_at TIMESTAMP"
    ),
    "orders": "o_orderkey BIGINT, o_custkey BIGINT",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")

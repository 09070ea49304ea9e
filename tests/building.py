"""Helpers for building small test inputs and inspecting job output files."""

import os
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spokelake.operators.trips import to_published
from spokelake.sources.tables import TABLE_SCHEMAS

SCHEMAS = {name: to_arrow_schema(schema) for name, schema in TABLE_SCHEMAS.items()}
SCHEMAS["load_runs"] = pa.schema(
    {
        "attempt_id": "int64",
        "run_date": "date32",
        "task_name": "string",
        "outcome": "string",
    }
)


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp as a naive UTC datetime, the form used to compare results."""
    return datetime.fromisoformat(text)


def _to_utc(ts: str | datetime | None) -> datetime | None:
    return ts and (parse_timestamp(ts) if isinstance(ts, str) else ts).replace(
        tzinfo=timezone.utc
    )


def trip(
    trip_id="1",
    start="2024-04-29 08:00",
    minutes=10,
    bike="7",
    route=(1, 2),
    **overrides,
):
    """Build a raw trip row. Ids may be passed as numbers."""

    def to_str(value):
        return None if value is None else str(value)

    return {
        "trip_id": to_str(trip_id),
        "subscriber_type": "Annual Pass",
        "bike_id": to_str(bike),
        "bike_type": "classic",
        "start_time": _to_utc(start),
        "start_station_id": route[0],
        "start_station_name": f"Station {route[0]}",
        "end_station_id": to_str(route[1]),
        "end_station_name": f"Station {route[1]}",
        "duration_minutes": minutes,
    } | overrides


def delivery(delivery_id: int, row: dict, received="2024-05-06 00:00") -> dict:
    """Build a trip_feed row from a trip row."""
    return {"delivery_id": delivery_id, "received_at": _to_utc(received)} | row


def change(
    change_id: int, change_type: str, row: dict, issued="2024-05-06 00:00"
) -> dict:
    """Build a trip_changes (CDC) row from a trip row."""
    return {
        "change_id": change_id,
        "changed_at": _to_utc(issued),
        "change_type": change_type,
    } | row


def station(station_id: int, latitude=0.0, longitude=0.0, docks=10) -> dict:
    """Build a row for the stations table."""
    coordinates = {"latitude": latitude, "longitude": longitude}
    return {
        "station_id": station_id,
        "station_name": "Quay",
        **coordinates,
        "dock_count": docks,
    }


def make_raw_df(
    spark: SparkSession, rows: list[dict], table_name: str = "trips"
) -> DataFrame:
    """Create a DataFrame from rows using a source table's schema."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table_name]))


def make_published_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame in the published table's format from raw trip rows."""
    return to_published(make_raw_df(spark, rows))


def write_file(path: Path, rows: list[dict], table_name: str) -> None:
    """Write rows to a single Parquet file using a source table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to a data directory; omitted tables are written empty."""
    for name in SCHEMAS:
        write_file(data_dir / f"{name}.parquet", tables.get(name, []), name)
    return str(data_dir)


def get_file_mtimes(root) -> dict[str, int]:
    """Map every file under root, including hidden files, to its modification time."""
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


def corrupt_data_files(directory: Path) -> None:
    """Zero out Parquet files so reads fail, keeping size and mtime so listings are unchanged."""
    files = list(directory.rglob("*.parquet"))
    assert files
    for file in files:
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def list_leftover_paths(root) -> list[str]:
    """List names under root that start with "." or "_", i.e. not partitions or data files."""
    names = (path.name for path in Path(root).rglob("*"))
    return [name for name in names if name.startswith((".", "_"))]

"""Reference SQL defining the expected results of the built-in queries.

The statements live in each package's ``sql`` directory, target DuckDB and favour clarity over
speed. Tests compare the Spark jobs against them; those prefixed with ``exact_`` compute the exact
values that the sketches estimate. In addition to the source tables, they can use these shared CTEs:

``typed_trips``, ``typed_feed``, ``typed_changes``
    All rows, with cast ids, the ``raw_`` id strings, a UTC ``start_time`` and the partition keys.
``loaded_trips``, ``loaded_prior``, ``loaded_wide``
    The rows and columns that a load writes; ``loaded_wide`` is ``trips`` with 64-bit ids.
``rides``
    Loaded trips lasting 1 to 1,440 minutes, with their ``end_time``.
``station_distances``
    Distance in ``metres`` from ``station_id`` to ``neighbour_id``, for every pair of distinct
    stations with valid coordinates.
"""

from importlib import resources

from spokelake.schema import PUBLISHED_SCHEMA, TEXT_ID_COLUMNS

_ID_NUMBER = r"""
    CASE WHEN regexp_full_match(
        {name}, '[\x00-\x20\x7F]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)[\x00-\x20\x7F]*'
    ) THEN try_cast(
        regexp_extract({name}, '-') || '0' || regexp_extract(split_part({name}, '.', 1), '[0-9]+')
        AS {id_type}
    )::BIGINT END AS {name}"""

_TYPED_TABLE = """
    SELECT *, start_time::DATE AS partition_date, hour(start_time)::INTEGER AS partition_hour
    FROM (
        SELECT * REPLACE (make_timestamp(epoch_us(start_time)) AS start_time, {numbers}), {texts}
        FROM {table}
    )"""

_STATION_DISTANCES = """
    WITH located AS (
        SELECT station_id, radians(latitude) AS north, radians(longitude) AS east FROM stations
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    )
    SELECT a.station_id, b.station_id AS neighbour_id, 2 * 6371000 * asin(sqrt(least(1,
        sin((b.north - a.north) / 2) ^ 2
        + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ^ 2
    ))) AS metres
    FROM located AS a JOIN located AS b ON a.station_id <> b.station_id"""


def _build_typed_sql(table: str, id_type: str = "INTEGER") -> str:
    cast_ids = ", ".join(
        _ID_NUMBER.format(name=name, id_type=id_type) for name in TEXT_ID_COLUMNS
    )
    raw_ids = ", ".join(f"{name} AS raw_{name}" for name in TEXT_ID_COLUMNS)
    return _TYPED_TABLE.format(table=table, numbers=cast_ids, texts=raw_ids)


def _build_loaded_sql(table: str, id_type: str = "INTEGER") -> str:
    columns = ", ".join(PUBLISHED_SCHEMA.names)
    return f"SELECT {columns} FROM ({_build_typed_sql(table, id_type)}) WHERE start_time IS NOT NULL"


_SHARED_CTES = {
    "typed_trips": _build_typed_sql("trips"),
    "typed_feed": _build_typed_sql("trip_feed"),
    "typed_changes": _build_typed_sql("trip_changes"),
    "loaded_trips": _build_loaded_sql("trips"),
    "loaded_prior": _build_loaded_sql("trips_prior"),
    "loaded_wide": _build_loaded_sql("trips", "BIGINT"),
    "rides": (
        "SELECT *, start_time + to_minutes(duration_minutes) AS end_time"
        f" FROM ({_build_loaded_sql('trips')}) WHERE duration_minutes BETWEEN 1 AND 1440"
    ),
    "station_distances": _STATION_DISTANCES,
}


def with_shared_ctes(statement: str) -> str:
    """Make a statement self-contained by prepending the shared CTEs it references."""
    ctes = [
        f"{name} AS ({sql})" for name, sql in _SHARED_CTES.items() if name in statement
    ]
    return (
        f"WITH {', '.join(ctes)} SELECT * FROM (\n{statement}\n)" if ctes else statement
    )


def get_query_sql(package: str, name: str) -> str:
    """Return the self-contained SQL for query ``name`` in a package such as ``reports``."""
    sql_file = resources.files(f"spokelake.{package}") / "sql" / f"{name}.sql"
    return with_shared_ctes(sql_file.read_text(encoding="utf-8"))

"""Helpers for building small test inputs and comparing results."""

import csv
import datetime
import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardlight.schema import TABLE_TYPES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# All patient data in the tests is synthetic. This record is valid and falls in the Low risk tier.
DEFAULT_STAY = {
    "facility_id": 1,
    "received_at": datetime.datetime(2024, 3, 6, 7),
    "patient_id": "P0000000001",
    "age": 50,
    "department": "Cardiology",
    "admit_date": datetime.date(2024, 3, 1),
    "discharge_date": datetime.date(2024, 3, 5),
    "length_of_stay": 4,
    "discharge_disposition": "Home",
    "insurance_type": "Private",
    "prev_admissions_12m": 0,
    "num_medications": 3,
    "total_bill_usd": 9000.0,
    "readmission_30d": 0,
}
HIGH_RISK = {
    "age": 80,
    "department": "Oncology",
    "prev_admissions_12m": 4,
    "num_medications": 15,
    "length_of_stay": 20,
}


def make_stays(*overrides: Mapping) -> list[dict]:
    """Build one record per mapping of overrides to `DEFAULT_STAY`, with record IDs starting at 1."""
    return [
        {"record_id": record_id, **DEFAULT_STAY, **override}
        for record_id, override in enumerate(overrides, 1)
    ]


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLE_TYPES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], table_name: str = "discharges"
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def append_to_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append the given rows to each named table in `data_dir` as a new Parquet file."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(table_name, rows),
            table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def read_csv_folder(csv_dir: Path) -> list[dict[str, str]]:
    """Read the rows of all CSV files in a directory, in filename order, without Spark."""
    rows = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file, strict=True)
    return rows


def run_duckdb_query(sql: str, data_dir: str | Path) -> duckdb.DuckDBPyRelation:
    """Run a SQL query in DuckDB against the tables in `data_dir`."""
    connection = duckdb.connect()
    for table_name in TABLE_TYPES:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection.sql(sql)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    expected = run_duckdb_query(sql, data_dir)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order. Floats use a tolerance because summation order affects rounding."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert _values_match(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted

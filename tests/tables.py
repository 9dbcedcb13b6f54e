"""Helpers for building small test tables from tuples. Dates, timestamps and decimals may be given as strings."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)

from daybook.sources.schemas import SOURCE_SCHEMAS

Rows = Iterable[Sequence[object]]


def jan(day: int) -> date:
    return date(2018, 1, day)


def cast_rows(schema: StructType, rows: Rows) -> list[tuple]:
    return [
        tuple(
            _cast_value(value, field.dataType)
            for value, field in zip(row, schema, strict=True)
        )
        for row in rows
    ]


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    records = [
        dict(zip(schema.names, row, strict=True)) for row in cast_rows(schema, rows)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_sources(data_dir: Path, sources: Mapping[str, Rows]) -> str:
    """Write every source table to ``data_dir`` as Parquet. Tables missing from ``sources`` are written empty."""
    for name, schema in SOURCE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, sources.get(name, []))
    return str(data_dir)


def _cast_value(value: object, data_type: DataType) -> object:
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(value)
    if isinstance(value, str) and isinstance(data_type, DateType):
        return date.fromisoformat(value)
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    return value

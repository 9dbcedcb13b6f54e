"""Small synthetic test corpora, with text generated from random syllables."""

from collections.abc import Hashable, Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.operators.skew import BROADCAST_ROWS_SETTING
from daybook.specs import load_spec_sql

DOCUMENT_SCHEMA = "doc_id long, text string"
NO_BROADCAST_CONF = {
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names that the operators use internally, plus two that need escaping in SQL.
INTERNAL_COLUMN_NAMES = "row key count copies serial digest salt size group node part ticket rank a.b `c".split()

_SYLLABLES = "ka lo mi nu pe ra si to vu we zo ba dé fü".split()


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls, blank and very long texts, duplicate rows and duplicate IDs. IDs start at 9000."""
    rng = Random(0)
    duplicate_text = random_text(rng, 70)
    null_id_text = random_text(rng, 60)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "One"),
        (9004, "ÉTÉ\u00a0İ 𝒳 \0 Two"),
        (9005, random_text(rng, 400_000)),
        *[(9006, duplicate_text)] * 3,
        (9006, random_text(rng, 30)),
        *[(None, null_id_text)] * 2,
        (None, duplicate_text),
        (None, None),
    ]


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_extra_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column for each of ``INTERNAL_COLUMN_NAMES`` and ``extra_names``, with its own name as the value."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)),
    )


def collect_records(df: DataFrame) -> list[dict]:
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    return df.toArrow().to_pylist()


def preserves_extra_columns(records: list[dict]) -> bool:
    return bool(records) and all(
        record[name] == name for record in records for name in INTERNAL_COLUMN_NAMES
    )


def run_spec_sql(spec_name: str, **tables: DataFrame) -> list[tuple]:
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection.execute(load_spec_sql(spec_name)).fetchall()


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        smaller, larger = sorted((components[left], components[right]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)

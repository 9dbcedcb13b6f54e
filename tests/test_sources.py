from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from daybook import read_source
from daybook.plans.landing import LineIngestor, land_postings
from daybook.scratch import ScratchSpace, get_scratch_root
from daybook.sources.day_table import DayPartitionedTable
from daybook.sources.files import read_lines
from daybook.sources.schemas import (
    DAY,
    LONG,
    POSTING_BODY,
    POSTING_LINES,
    RATES,
    SchemaError,
    conform_to_schema,
    build_schema,
)
from tests.results import assert_rows, collect_rows
from tests.tables import jan, table, cast_rows, write_parquet

SAMPLE_SCHEMA = build_schema(on_date=DAY, key=LONG, value=LONG)
SAMPLE_ROWS = [
    (jan(1), 1, 10),
    (jan(1), 2, 20),
    (jan(2), 1, 30),
    (date(18, 1, 1), 1, 40),
    (None, 1, 50),
]


@pytest.fixture
def notes(spark, tmp_path):
    sample_table = DayPartitionedTable(
        spark, str(tmp_path / "notes"), SAMPLE_SCHEMA
    ).create()
    sample_table.append(table(spark, SAMPLE_SCHEMA, SAMPLE_ROWS))
    return sample_table


def test_columns_are_matched_by_name_and_cast(spark):
    raw_df = spark.sql(
        "SELECT 'x' extra, '2018-01-02' Data_Actual_Date, NULL data_actual_end_date, 1.5 reduced_course, 7 currency_rk"
    )
    assert (
        conform_to_schema(raw_df, RATES).schema.simpleString() == RATES.simpleString()
    )
    assert collect_rows(conform_to_schema(raw_df, RATES)) == cast_rows(
        RATES, [(7, "1.5", jan(2), None)]
    )


def test_missing_column_raises_schema_error(spark, tmp_path):
    write_parquet(tmp_path / "postings.parquet", POSTING_BODY, [])
    with pytest.raises(SchemaError, match="loaded_at"):
        read_source(spark, str(tmp_path), "postings")


def test_read_scans_only_requested_partitions(notes):
    day_df = notes.create().read([jan(1), jan(9)])
    assert_rows(day_df, SAMPLE_ROWS[:2])
    assert {Path(file).parent.name for file in day_df.inputFiles()} == {
        "on_date=2018-01-01"
    }


def test_replace_clears_target_partitions_without_new_rows(spark, notes):
    notes.replace(
        table(spark, SAMPLE_SCHEMA, [(jan(1), 3, 0), (None, 3, 0)]),
        [jan(1), jan(2), jan(3), None],
    )
    assert_rows(notes.read(), [(jan(1), 3, 0), (None, 3, 0), SAMPLE_ROWS[3]])
    notes.replace(table(spark, SAMPLE_SCHEMA, []), [None, date(18, 1, 1)])
    assert notes.days() == {jan(1)}


def test_failed_replace_leaves_table_unchanged(notes):
    failing_df = notes.read().withColumn(
        "value", F.when(F.col("key") == 2, F.raise_error("poison")).otherwise(0)
    )
    with pytest.raises(SparkRuntimeException, match="poison"):
        notes.replace(failing_df, notes.days())
    assert_rows(notes.read(), SAMPLE_ROWS)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_upsert_ignores_session_partition_overwrite_mode(spark, configure, notes, mode):
    configure({"spark.sql.sources.partitionOverwriteMode": mode})
    changes_df = table(spark, SAMPLE_SCHEMA, [(jan(1), 1, 11), (jan(2), 1, None)])
    notes.upsert(
        changes_df.dropna(), changes_df.select("on_date", "key"), [jan(1), jan(2)]
    )
    assert_rows(notes.read(), [(jan(1), 1, 11), SAMPLE_ROWS[1], *SAMPLE_ROWS[3:]])


def test_land_postings_is_idempotent(spark, broken_bank, tmp_path):
    postings = read_source(spark, broken_bank, "postings")
    for _ in range(2):
        land_postings(postings, str(tmp_path / "postings.parquet"))
    assert_rows(read_source(spark, str(tmp_path), "postings"), postings)


def test_reingesting_file_adds_only_new_lines(spark, tmp_path):
    # Synthetic lines; the last two are intentionally malformed.
    raw_lines = [
        "oper_date;a;b;c;d",
        "08.02.2018;1;2;3,5;",
        "08.02.2018;1;2;3,5;",
        "2018-02-30;1;2;3;4",
        "1;2",
    ]
    lines = [
        ("a.csv", line_no, text) for line_no, text in enumerate(raw_lines, start=1)
    ]
    for batch in (lines[:4], lines, lines):
        LineIngestor(spark, str(tmp_path)).take_in(table(spark, POSTING_LINES, batch))
    ingestor = LineIngestor(spark, str(tmp_path))
    (posting,) = cast_rows(POSTING_BODY, [("2018-02-08", 1, 2, "3.5", None)])
    assert_rows(
        ingestor.postings.read(), [("a.csv", 2, *posting), ("a.csv", 3, *posting)]
    )
    assert_rows(
        ingestor.malformed(), [(*lines[3], "bad_date"), (*lines[4], "field_count")]
    )


def test_line_numbers_are_continuous_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    files = {
        "long.csv": [f"line {i}\r" if i % 7 else "" for i in range(200)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_rows(read_lines(spark, str(tmp_path)), expected)


def test_scratch_space_removes_only_its_own_directory(spark):
    def write_scratch_file(scratch):
        return Path(urlparse(scratch.table(spark.range(3)).inputFiles()[0]).path)

    with ScratchSpace(spark) as outer:
        outer_file = write_scratch_file(outer)
        with ScratchSpace(spark) as inner:
            inner_file = write_scratch_file(inner)
        assert outer_file.exists() and not inner_file.exists()
        assert outer_file.is_relative_to(urlparse(get_scratch_root(spark)).path)


def test_only_temporary_scratch_root_is_removed_at_exit(monkeypatch, tmp_path):
    exit_handlers = []
    monkeypatch.setattr(
        "daybook.scratch.atexit", SimpleNamespace(register=exit_handlers.append)
    )
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda path: None,
    )
    configured_root, temp_root = (
        Path(get_scratch_root(SimpleNamespace(conf=conf, sparkContext=context)))
        for conf in ({"spark.checkpoint.dir": str(tmp_path)}, {})
    )
    assert temp_root.is_dir()
    (cleanup,) = exit_handlers
    cleanup()
    assert configured_root.is_dir() and not temp_root.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_scratch_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_cluster_session({}))

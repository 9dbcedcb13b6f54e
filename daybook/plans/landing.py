"""Ingest postings into daily partitions, either from a table or from raw text lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.functions.fields import (
    classify_non_data_line,
    parse_account,
    parse_amount,
    parse_date,
    split_fields,
)
from daybook.functions.money import total
from daybook.operators.legs import side_totals, explode_sided_legs
from daybook.operators.skew import skew_join
from daybook.scratch import ScratchSpace
from daybook.sources.day_table import Day, DayPartitionedTable, collect_distinct_days
from daybook.sources.folders import ensure_dir, write_table
from daybook.sources.publication import WriteTransaction
from daybook.sources.receipts import ContentDigest, ReceiptStore, LoadRejectedError
from daybook.sources.schemas import (
    DAY,
    LONG,
    POSTING_BODY,
    POSTINGS,
    TEXT,
    conform_to_schema,
    build_schema,
)

LINE_KEY = ["file_name", "line_no"]
TYPED_LINES_SCHEMA = StructType(
    [*build_schema(file_name=TEXT, line_no=LONG), *POSTING_BODY]
)
MALFORMED_LINES_SCHEMA = build_schema(
    file_name=TEXT, line_no=LONG, line_text=TEXT, reason=TEXT
)
_FILE_DAYS_SCHEMA = build_schema(file_name=TEXT, oper_date=DAY)

OK = "ok"
IGNORED_STATUSES = ("blank", "header")

# Maps each field, in input order, to its parser and the status assigned when parsing fails.
_FIELD_PARSERS = {
    "oper_date": (parse_date, "bad_date"),
    "credit_account_rk": (parse_account, "bad_account"),
    "debet_account_rk": (parse_account, "bad_account"),
    "credit_amount": (parse_amount, "bad_amount"),
    "debet_amount": (parse_amount, "bad_amount"),
}


def open_landing_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Open or create the landing table, which stores postings by business day and ``batch_id``."""
    return DayPartitionedTable(
        spark, path, StructType([*POSTINGS, *build_schema(batch_id=TEXT)]), "oper_date"
    ).create()


def land_postings(
    postings: DataFrame,
    path: str,
    batch_name: str | None = None,
    *,
    replace: bool = False,
) -> DayPartitionedTable:
    """Write a batch of postings partitioned by business day, so that a daily load reads only its own partition.

    Earlier batches for the same day are kept unless ``replace`` is set. Landing the same batch again is a no-op, and
    reusing ``batch_name`` for different postings raises ``LoadRejectedError``. An unnamed batch is identified by its
    checksum. Postings with a null date are stored in a separate partition.
    """
    table = open_landing_table(postings.sparkSession, path)
    postings = conform_to_schema(postings, POSTINGS)
    receipts, (checksum, days) = ReceiptStore(
        table.spark, f"{path}/_receipts"
    ), ContentDigest.of(postings)
    batch_id = batch_name or f"content-{checksum}"
    with WriteTransaction(table.spark, path) as txn:
        if not receipts.has(batch_id, {"postings": checksum}):
            if replace:
                txn.replace(
                    table, postings.withColumn("batch_id", F.lit(batch_id)), days
                )
            else:
                txn.additions_to(table).put_batch(postings, batch_id)
            receipts.add(txn, batch_id, {"postings": checksum}, days)
    return table


def compute_landing_totals(postings: DataFrame) -> DataFrame:
    """Compute control totals per business day in a single scan."""
    account_totals = (
        explode_sided_legs(postings, "oper_date", "loaded_at")
        .groupBy("oper_date", "account_rk")
        .agg(
            *side_totals(), F.count("*").alias("legs"), F.max("loaded_at").alias("last")
        )
    )
    return account_totals.groupBy("oper_date").agg(
        F.expr("sum(legs) div 2").alias("posting_count"),
        total("credit_amount").alias("credit_total"),
        total("debet_amount").alias("debet_total"),
        F.count("account_rk").alias("posted_accounts"),
        F.max("last").alias("last_loaded_at"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and, if the status is 'ok', five typed fields.

    Malformed input never raises; the status reports the first error found. An empty field is a valid null.
    """
    split_df = lines.withColumn("fields", split_fields(F.col("line_text"))).withColumns(
        {
            f"{name}_text": F.trim(F.get("fields", index))
            for index, name in enumerate(_FIELD_PARSERS)
        }
    )
    typed_df = split_df.withColumns(
        {
            name: parse(F.col(f"{name}_text"))
            for name, (parse, _) in _FIELD_PARSERS.items()
        }
    )

    status = classify_non_data_line(F.col("line_text")).when(
        F.size("fields") != len(_FIELD_PARSERS), "field_count"
    )
    for name, (_, error_status) in _FIELD_PARSERS.items():
        status = status.when(
            (F.col(f"{name}_text") != "") & F.col(name).isNull(), error_status
        )
    value_cols = [
        F.when(F.col("status") == OK, F.col(name)).alias(name)
        for name in _FIELD_PARSERS
    ]
    return typed_df.withColumn("status", status.otherwise(OK)).select(
        *LINE_KEY, "line_text", "status", *value_cols
    )


class LineIngestor:
    """Ingest text lines into three tables under one root: parsed postings, malformed lines and a file-to-day index."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.postings = DayPartitionedTable(
            spark, f"{root}/postings", TYPED_LINES_SCHEMA, "oper_date", LINE_KEY
        ).create()
        self._malformed_path = f"{root}/malformed_lines"
        self._files_path = f"{root}/file_days"
        for path in (self._malformed_path, self._files_path):
            ensure_dir(spark, path)

    def malformed(self) -> DataFrame:
        """Return the quarantined lines with their file name, line number, text and reason."""
        return self.spark.read.schema(MALFORMED_LINES_SCHEMA).parquet(
            self._malformed_path
        )

    def take_in(self, lines: DataFrame) -> None:
        """Ingest lines idempotently: stored lines are skipped, so a redelivered file adds no rows.

        Raises ``LoadRejectedError`` and writes nothing if a stored line now parses to different content.
        """
        with WriteTransaction(self.spark, self.root) as txn:
            self.stage(lines, txn)

    def stage(self, lines: DataFrame, txn: WriteTransaction) -> set[Day]:
        """Stage the writes of ``take_in`` in an existing transaction and return the days of the new postings."""
        with ScratchSpace(self.spark) as scratch:
            parsed_df = scratch.table(parse_lines(lines))
            joined_df = parsed_df.join(
                self._stored_lines(parsed_df.select("file_name").distinct()),
                LINE_KEY,
                "left",
            )
            if (
                conflict := joined_df.where(
                    F.col("stored") != _parsed_line_struct()
                ).first()
            ) is not None:
                raise LoadRejectedError(
                    f"line {conflict.line_no} of {conflict.file_name} was taken in with other content"
                )

            new_df = joined_df.where(
                F.col("stored").isNull() & ~F.col("status").isin(*IGNORED_STATUSES)
            )
            valid_df = new_df.where(F.col("status") == OK)
            malformed_df = new_df.where(F.col("status") != OK)
            txn.additions_to(self.postings).append(valid_df)
            quarantine_df = conform_to_schema(
                malformed_df.withColumnRenamed("status", "reason"),
                MALFORMED_LINES_SCHEMA,
            )
            quarantine_df.write.parquet(txn.additions(self._malformed_path))
            file_days = write_table(
                conform_to_schema(new_df, _FILE_DAYS_SCHEMA).distinct(),
                txn.additions(self._files_path),
            )
            return collect_distinct_days(file_days, "oper_date")

    def receipt(self, lines: DataFrame) -> DataFrame:
        """Return the ingestion status of every stored line, plus the blank and header lines in ``lines``."""
        skipped_df = lines.select(
            *LINE_KEY, classify_non_data_line(F.col("line_text")).alias("status")
        ).dropna(subset=["status"])
        malformed_df = self.malformed().select(
            *LINE_KEY, F.col("reason").alias("status")
        )
        stored_df = self.postings.read().withColumn("status", F.lit(OK))
        return skipped_df.unionByName(malformed_df).unionByName(
            stored_df, allowMissingColumns=True
        )

    def _stored_lines(self, files: DataFrame) -> DataFrame:
        """Return the parsed content already stored for ``files``, reading only the partitions they were written to."""
        file_days = self.spark.read.schema(_FILE_DAYS_SCHEMA).parquet(self._files_path)
        days = collect_distinct_days(
            skew_join(file_days, files, ["file_name"], how="left_semi"), "oper_date"
        )
        stored_df = self.postings.read(days).withColumn("status", F.lit(OK))
        if None in days:
            malformed_df = self.malformed().withColumnRenamed("reason", "status")
            stored_df = stored_df.unionByName(malformed_df, allowMissingColumns=True)
        return skew_join(stored_df, files, ["file_name"], how="left_semi").select(
            *LINE_KEY, _parsed_line_struct().alias("stored")
        )


def _parsed_line_struct() -> Column:
    return F.struct("status", *POSTING_BODY.names)

"""Helpers for keying documents and joining operator results back to the full rows.

Operators work on narrow tables. Because ``doc_id`` may be null or duplicated, these tables identify a
document by a composite ``key`` of its id and a hash of its text. The caller's columns are packed into
a single struct so that their names cannot collide with intermediate columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.sieve import sparse_lookup
from daybook.operators.skew import repeat_rows
from daybook.scratch import checkpointed

KEY_TYPE = "struct<unnumbered: boolean, doc_id: bigint, text_hash: bigint>"

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = "4m"


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    By default a batch of text can reach 64 MB, with two copies held off-heap by the JVM and a third by Python.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key(also: Sequence[Column | str] = ()) -> Column:
    """Build a row's key from its id, its text and the columns in ``also``. Keys sort by id, nulls last."""
    return (
        F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(text_or_empty(), *also))
        .cast(KEY_TYPE)
        .alias("key")
    )


def row_struct() -> Column:
    """Pack all columns into a struct named ``row``."""
    return F.struct("*").alias("row")


def unpack_row_struct(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and append ``results``, which replace any columns of the same name."""
    passthrough_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    # In a single projection, a result expression could resolve to a passthrough column with a name it references.
    with_results = df.select(
        "row", *(value.alias(name) for name, value in results.items())
    )
    return with_results.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *results
    )


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by content hash. Only about twice that many are shuffled."""
    hashed = df.withColumn("_ticket", F.xxhash64(*df.columns))
    candidates = hashed.where(
        F.pmod("_ticket", F.lit(max(df.count(), 1))) < 2 * max_rows
    )
    return candidates.distinct().orderBy("_ticket").limit(max_rows).drop("_ticket")


def filter_documents_by_key(
    documents: DataFrame,
    input_keys: DataFrame,
    output_keys: DataFrame,
    also: Sequence[str] = (),
) -> DataFrame:
    """Drop or replicate ``documents`` so each ``key`` in ``input_keys`` occurs as often as in ``output_keys``.

    All other rows pass through unchanged. ``input_keys`` must contain each of its keys as often as ``documents``
    does. Rows are dropped and replicated in the scan task. Only rows with duplicate keys are shuffled, after a
    map-side aggregation that deterministically picks one row per key.
    """
    indicators = input_keys.selectExpr("key", "1 AS rows", "0 AS times").union(
        output_keys.selectExpr("key", "0", "1")
    )
    counts = indicators.groupBy("key").agg(
        F.sum("rows").alias("rows"), F.sum("times").alias("times")
    )
    changed_counts = checkpointed(counts.where("times != rows"))
    with_counts = sparse_lookup(
        documents.select(document_key(also), row_struct()), changed_counts, "key"
    )

    needs_dedup = F.expr("(rows > 1 AND times > 0) IS TRUE")
    copies = F.explode(
        F.array_repeat(F.lit(0), F.coalesce("times", F.lit(1)).cast("int"))
    )
    result = with_counts.where(~needs_dedup).select("row", copies).select("row")
    if not changed_counts.where(needs_dedup).isEmpty():
        canonical_row = F.min_by("row", F.to_json(F.col("row").dropFields("text")))
        deduplicated = (
            with_counts.where(needs_dedup)
            .groupBy("key", "times")
            .agg(canonical_row.alias("row"))
        )
        result = result.union(
            repeat_rows(deduplicated, F.col("times"), spread_by=["key"]).select("row")
        )
    return result.select("row.*")

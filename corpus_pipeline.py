"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the directory of the corpus tables.
All but the last return rows of ``documents`` with every column unchanged, regardless of column names.
Text is never truncated, null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from daybook.llm import queries
from daybook.llm.exact_dedup import drop_exact_duplicates
from daybook.llm.mixing import MixtureConfig, mix_sources
from daybook.llm.packing import build_packing_plan
from daybook.llm.simhash import drop_near_duplicates
from daybook.scratch import new_scratch_path
from daybook.sources.folders import write_table

# Sample each document at most once so that mixing does not reintroduce duplicates.
# The budget is a lower bound: without it, one tiny source could shrink the whole mixture to a few times its own size.
MIXTURE = MixtureConfig(budget=0.8, max_epochs=1.0, fill=True)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``labels``. Null-id and duplicate rows are scored by their text."""
    classifier = queries.fit_quality_classifier(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return classifier.accepted(docs, queries.QUALITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, then the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id (nulls last) in each SimHash cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the larger sources only as much as the weights require. Null is treated as a separate source.

    Sources of equal size get equal weights. Sampling is hash-based, and duplicate rows are sampled independently.
    """
    return mix_sources(docs, MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicate and null-id rows, into sequences. Return one row per chunk.

    A hash breaks ties between chunks of equal length, so the plan does not depend on input row order.
    """
    return build_packing_plan(
        docs, queries.get_tokenizer_path(), queries.SEQUENCE_TOKENS
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared scratch directory for the next."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs

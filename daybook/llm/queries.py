"""Predefined corpus queries. Each runs an operator with its production settings on a full table in ``data_dir``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.embedding_dedup import group_similar_embeddings
from daybook.llm.exact_dedup import find_exact_duplicates
from daybook.llm.html_extraction import extract_main_text
from daybook.llm.lexical_search import LexicalIndex
from daybook.llm.line_dedup import remove_repeated_lines
from daybook.llm.mixing import MixtureConfig, sample_with_temperature
from daybook.llm.packing import build_packing_plan
from daybook.llm.personal_data import find_personal_data, fit_personal_data
from daybook.llm.personal_patterns import PII_KINDS
from daybook.llm.quality import QualityClassifier
from daybook.llm.rows import text_or_empty
from daybook.llm.sharding import assign_shards
from daybook.llm.simhash import simhash_groups
from daybook.llm.token_alignment import TokenizerPair, align_tokens
from daybook.llm.url_filter import apply_url_rules

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
COSINE_THRESHOLD = 0.95
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SHARDS, RECORD_HEADER_BYTES = 24, 8
ALIGNED_TOKENIZER_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
MATCHES_PER_ITEM = 50

# Crawl policy rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set excluded from training. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> QualityClassifier:
    """Train a classifier on ``labels.quality``, excluding the holdout set."""
    return QualityClassifier.fit(
        documents, labels.where(~held_out()).selectExpr("doc_id", "quality AS label")
    )


def get_tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the production tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def get_alignment_tokenizers(directory: str | None = None) -> TokenizerPair:
    """Return the pair of tokenizers to align from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ["TOKENIZER_DIR"]
    return TokenizerPair(
        *(os.path.join(directory, name) for name in ALIGNED_TOKENIZER_FILES)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that appear in an earlier document, and report their positions."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the crawl policy allows each page, and which rule matched."""
    rules = spark.range(0, 1, 1, 1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)))
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules.toDF("verdict", "host", "path")).drop("url")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), COSINE_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit_quality_classifier(
        documents, read_table(spark, data_dir, "labels")
    ).score(documents)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "indexed", "key"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's tokens in the packed training sequences."""
    return build_packing_plan(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(), SEQUENCE_TOKENS
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mixture the size of the corpus, upweighting small sources."""
    return sample_with_temperature(
        read_table(spark, data_dir, "documents"), MixtureConfig()
    ).drop("key")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of near-equal byte size, shuffled by text hash so identical texts stay together."""
    text = text_or_empty()
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = assign_shards(
        records, F.col("text_hash"), F.col("size"), SHARDS, tie=F.col("doc_id")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers, and report how common its alignments are in the corpus."""
    aligned = align_tokens(
        read_table(spark, data_dir, "documents"), get_alignment_tokenizers()
    )
    return aligned.withColumn(
        "groups_sha256", F.expr("if(n_groups = 0, '', sha2(groups, 256))")
    ).drop("groups")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document. The counts and digest cover only pattern-matched spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pattern_spans = F.filter("spans", lambda span: ~span.learnt)
    return find_personal_data(documents, fit_personal_data(documents)).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-matching documents for each benchmark item, as candidates for contamination checks."""
    index = LexicalIndex.build(read_table(spark, data_dir, "documents"))
    return index.search(read_table(spark, data_dir, "benchmark"), MATCHES_PER_ITEM)

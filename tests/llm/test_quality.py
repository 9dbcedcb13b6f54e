import math
import re
import zlib
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.llm.attention import AttentionModel
from daybook.llm.passages import NUM_FEATURES, encode_passages
from daybook.llm.quality import QualityClassifier
from daybook.llm.queries import fit_quality_classifier, quality_scores, read_table
from tests.llm.corpus import (
    make_df,
    preserves_extra_columns,
    make_edge_case_documents,
    random_text,
    collect_records,
    with_extra_columns,
)
from tests.results import collect_rows

LABEL_SCHEMA = "doc_id long, label int"
# Synthetic spam text, exactly one passage long.
JUNK_TEXT = " ".join(["BUY!!! $$$"] * 32)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def reference_word_hash(word):
    """Return the sum of the SplitMix64 hashes of each (position, byte) pair."""
    total = 0
    for position, byte in enumerate(word):
        mixed = position * 256 + byte + 0x9E3779B97F4A7C15
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            mixed = (mixed ^ mixed >> shift) * factor % 2**64
        total += mixed
    return total


def reference_passage_features(words, line_breaks):
    punctuation = b".,;:'\"()-"
    byte_classes = (
        b"[a-z]",
        b"[A-Z]",
        b"[0-9]",
        b"[%s]" % punctuation,
        b"[^a-zA-Z0-9\x80-\xff%s]" % punctuation,
        b"[\x80-\xff]",
    )
    class_counts = [
        [len(re.findall(pattern, word)) for pattern in byte_classes] for word in words
    ]
    categories = {
        16: [
            4 * bool(counts[0]) + 8 * bool(counts[1]) + min(counts[3] + counts[4], 3)
            for counts in class_counts
        ],
        8: [
            sum(len(word) >= edge for edge in (2, 3, 5, 7, 10, 14, 20))
            for word in words
        ],
        64: [reference_word_hash(word) % 64 for word in words],
    }
    bigrams = list(pairwise(words))
    feature_counts = [
        values.count(category)
        for size, values in categories.items()
        for category in range(size)
    ]
    feature_counts += [
        len(words) - len(set(words)),
        max(Counter(words).values(), default=1) - 1,
    ]
    feature_counts += [
        len(bigrams) - len(set(bigrams)),
        sum(left == right for left, right in bigrams),
        line_breaks,
    ]
    byte_ratios = [
        sum(counts[i] for counts in class_counts) / max(sum(map(len, words)), 1)
        for i in range(len(byte_classes))
    ]
    ratios = [
        *byte_ratios,
        *(count / max(len(words), 1) for count in feature_counts),
        1,
    ]
    return [ratio * len(words) / (len(words) + 8) for ratio in ratios]


def reference_score(layers, text, passage_words):
    """Score a document without vectorization, looping over each passage and neuron."""

    def apply_layer(name, inputs, activation):
        return [
            activation(sum(x * w for x, w in zip([*inputs, 1], weights, strict=True)))
            for weights in layers[name].T
        ]

    def sigmoid(value):
        return 1 / (1 + math.exp(-value))

    tokens = re.findall(rb"(\s*)(\S+)", (text or "").encode().strip())
    num_passages, encodings, weights = (
        max(1, math.ceil(len(tokens) / passage_words)),
        [],
        [],
    )
    for index in range(num_passages):
        passage = tokens[
            index
            * len(tokens)
            // num_passages : (index + 1)
            * len(tokens)
            // num_passages
        ]
        features = reference_passage_features(
            [word for _, word in passage],
            sum(b"\n" in whitespace for whitespace, _ in passage),
        )
        encodings.append(apply_layer("encoder", features, math.tanh))
        gated = np.multiply(
            apply_layer("content", encodings[-1], math.tanh),
            apply_layer("gate", encodings[-1], sigmoid),
        )
        weights += apply_layer("attention", gated, math.exp)
    return apply_layer(
        "output", np.average(encodings, axis=0, weights=weights), sigmoid
    )[0]


@pytest.fixture
def samples(monkeypatch):
    """Stub out training and record the bags and labels passed to each fit."""
    calls = []
    monkeypatch.setattr(
        AttentionModel,
        "trained",
        lambda model, bags, labels, *_: calls.append((bags, labels)) or model,
    )
    return calls


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = AttentionModel.untrained(5)
    model.layers["output"] += rng.normal(size=model.layers["output"].shape)
    features = rng.normal(size=(9, 5))
    bounds = np.array([0, 1, 5, 9])
    labels = np.array([1.0, 0.0, 0.5])

    def loss(name, delta):
        scores, _ = AttentionModel(
            {**model.layers, name: model.layers[name] + delta}
        ).predict(features, bounds)
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in model.gradients(features, bounds, labels).items():
        step = rng.normal(size=gradient.shape) * 1e-6
        assert loss(name, step) - loss(name, -step) == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        )


def test_passage_encoding_is_independent_of_batching():
    texts = ["", "one", "one\none two", " ", random_text(Random(1), 129), JUNK_TEXT]
    batch_features, bounds = encode_passages(pa.array(texts), 64)
    assert (
        np.diff(bounds).tolist() == [1, 1, 1, 1, 3, 1]
        and batch_features.shape[1] == NUM_FEATURES
    )
    assert np.array_equal(
        batch_features,
        np.vstack([encode_passages(pa.array([text]), 64)[0] for text in texts]),
    )


def test_scores_match_reference_implementation(spark):
    rng, np_rng = Random(3), np.random.default_rng(3)
    shapes = {
        name: weights.shape
        for name, weights in AttentionModel.untrained(NUM_FEATURES).layers.items()
    }
    layers = {name: np_rng.normal(0, 0.4, shape) for name, shape in shapes.items()}
    fragments = [
        "ka",
        "ka",
        "Lo,",
        "MI!!!",
        "dé",
        "(42)",
        "x" * 25,
        "$",
        "\n",
        "\r\n\n",
        "\t",
    ]
    texts = [
        None,
        "",
        "\n",
        JUNK_TEXT,
        *(" ".join(rng.choices(fragments, k=size)) for size in range(1, 90, 7)),
    ]
    result = QualityClassifier(AttentionModel(layers), 16).score(
        make_df(spark, enumerate(texts))
    )
    expected = {
        doc_id: reference_score(layers, text, 16) for doc_id, text in enumerate(texts)
    }
    assert dict(collect_rows(result.select("doc_id", "score"))) == pytest.approx(
        expected, rel=1e-5
    )


def test_attention_locates_junk_passage_from_document_labels_and_edge_cases_are_scored(
    spark,
):
    rng = Random(2)

    def make_document(doc_id):
        passages = [random_text(rng, 64) for _ in range(12)]
        if doc_id % 2:
            passages[doc_id % 12] = JUNK_TEXT
        return doc_id, " ".join(passages)

    documents = make_df(
        spark, [*map(make_document, range(160)), *make_edge_case_documents()]
    )
    classifier = QualityClassifier.fit(
        documents, make_df(spark, [(i, 1 - i % 2) for i in range(120)], LABEL_SCHEMA)
    )
    scored = collect_records(classifier.score(with_extra_columns(documents, "score")))

    for row in scored:
        assert 0 <= row["score"] <= 1 and sum(row["attention"]) == pytest.approx(
            1, abs=1e-3
        )
        assert len(row["attention"]) == max(
            1, -(-len((row["text"] or "").encode().split()) // 64)
        )
        if row["doc_id"] in range(120, 160):
            assert (row["score"] < 0.3) == bool(row["doc_id"] % 2)
            assert (
                row["doc_id"] % 2 == 0
                or np.argmax(row["attention"]) == row["doc_id"] % 12
            )
    assert len(scored) == 160 + len(
        make_edge_case_documents()
    ) and preserves_extra_columns(scored)
    assert (
        len(
            {
                round(row["score"], 9)
                for row in scored
                if row["doc_id"] in (9000, 9001, 9002)
            }
        )
        == 1
    )


def test_held_out_documents_are_classified_accurately(spark, medium_bank):
    labels = dict(
        collect_rows(
            read_table(spark, medium_bank, "labels").select("doc_id", "quality")
        )
    )
    scores = collect_rows(quality_scores(spark, medium_bank))
    assert len(scores) == read_table(spark, medium_bank, "documents").count()
    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= 0.3)
        for doc_id, held_out, score, predicted in scores
    )
    for label in (0, 1):
        correct = [
            predicted == label
            for doc_id, held_out, _, predicted in scores
            if held_out and labels.get(doc_id) == label
        ]
        assert np.mean(correct) > 0.95


def test_held_out_labels_are_excluded_from_training(spark, samples):
    documents = make_df(spark, [(i, "text") for i in range(100)])
    fit_quality_classifier(
        documents,
        make_df(
            spark,
            [(i, int(is_held_out(i))) for i in range(100)],
            "doc_id long, quality int",
        ),
    )
    ((_, labels),) = samples
    assert labels.tolist() == [0.0] * sum(not is_held_out(i) for i in range(100))


def test_training_sample_respects_size_limits_and_ignores_invalid_labels(
    spark, samples
):
    documents = spark.range(50).select(
        F.col("id").alias("doc_id"), F.lit("word " * 640).alias("text")
    )
    labels = make_df(
        spark,
        [
            *((i, 1) for i in range(500)),
            *((i, 0) for i in range(50)),
            (1, 7),
            (None, 0),
        ],
        LABEL_SCHEMA,
    )
    QualityClassifier.fit(documents.union(documents), labels, max_documents=20)
    QualityClassifier.fit(documents, labels, max_passages=55)
    assert [(len(bags), set(labels)) for bags, labels in samples] == [
        (20, {0.5}),
        (6, {0.5}),
    ]


def test_score_defaults_to_half_without_labels_and_empty_input_returns_no_rows(spark):
    classifier = QualityClassifier.fit(
        make_df(spark, []), make_df(spark, [(1, None)], LABEL_SCHEMA)
    )
    assert collect_rows(
        classifier.score(make_df(spark, [(1, None)])).select("score")
    ) == [(0.5,)]
    assert classifier.score(make_df(spark, [])).isEmpty()

"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import re
from dataclasses import replace
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries
from daybook.llm.lstm_crf import LstmCrf, viterbi_decode
from daybook.llm.personal_data import (
    find_personal_data,
    fit_personal_data,
    mask_personal_data,
)
from daybook.llm.personal_patterns import PII_KINDS, find_pattern_spans
from daybook.llm.span_tagger import SpanTagger
from tests.llm.corpus import (
    make_df,
    preserves_extra_columns,
    make_edge_case_documents,
    random_text,
    collect_records,
    with_extra_columns,
)
from tests.results import assert_rows, get_physical_plan, collect_rows

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@..  -+()_aé٣\n01",
    "b.c",
    "1.2",
    "255.",
    "256.",
    "0000",
    "+49 ",
    "12345",
    "4111 1111 1111 1111",
]
UNUSUAL_PII_EXAMPLES = [
    ("email", "kalo.mira [at] example [dot] org"),
    ("email", "dézo@füba.test"),
    ("ip", "2001:db8:85a3::8a2e:370"),
    ("card", "4111 1111 1111 1112"),
    ("phone", "(415) 555-0132"),
]


def reference_matches(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        if kind == "card":
            luhn_digits = "".join(
                str(digit * (1 + position % 2))
                for position, digit in enumerate(reversed(digits))
            )
            return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def path_score(scores, transitions, path):
    return scores[range(len(path)), path].sum() + sum(
        transitions[tag_pair] for tag_pair in pairwise(path)
    )


@pytest.fixture(scope="module")
def tagger(spark, medium_bank):
    return fit_personal_data(queries.read_table(spark, medium_bank, "documents"))


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert sorted(find_pattern_spans(text)) == sorted(reference_matches(text))


def test_long_runs_are_matched_in_linear_time():
    assert (
        find_pattern_spans("a" * 10**6 + " " + "@" * 10**5 + "1" * 10**6 + ".1") == []
    )
    assert find_pattern_spans("0" * 10**5 + ".0.0.255") == [("ip", 0, 10**5 + 8)]


def test_gradients_match_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(1)
    layers = {
        name: rng.normal(0, 0.5, weights.shape)
        for name, weights in LstmCrf.untrained(5, 3, 2).layers.items()
    }
    symbols = rng.integers(5, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))

    def loss(name, delta):
        model = LstmCrf({**layers, name: layers[name] + delta})
        total = 0
        windows = zip(model.scores(symbols).transpose(2, 0, 1), tags.T, strict=True)
        for (scores, path), transitions in product(
            windows, (model.layers["transitions"], np.zeros((3, 3)))
        ):
            all_path_scores = [
                path_score(scores, transitions, candidate)
                for candidate in product(range(3), repeat=4)
            ]
            total += np.logaddexp.reduce(all_path_scores) - path_score(
                scores, transitions, path
            )
        return total / tags.size

    for name, gradient in LstmCrf(layers).gradients(symbols, tags).items():
        step = rng.normal(size=gradient.shape) * 1e-6
        assert loss(name, step) - loss(name, -step) == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        )


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 6), st.floats(0, 4))
def test_pruned_viterbi_decoding_matches_brute_force(seed, length, outside_tag_bias):
    rng = np.random.default_rng(seed)
    scores = rng.normal([outside_tag_bias, 0, 0], 2, (length + 2, 3))
    transitions = rng.normal(0, 1, (3, 3))
    best_path = max(
        product(range(3), repeat=length),
        key=lambda path: path_score(scores, transitions, (0, *path, 0)),
    )
    assert tuple(viterbi_decode(scores[1:-1].T, transitions)) == best_path


def test_detects_unusual_pii_across_window_boundaries_without_false_positives(tagger):
    filler = "the quick brown fox jumps over the lazy dog and " * 8
    for kind, value in UNUSUAL_PII_EXAMPLES:
        starts = range(tagger.stride - len(value), tagger.stride + 1)
        spans = tagger.spans([f"{filler[-start:]}{value} {filler}" for start in starts])
        assert spans == [[(kind, start, start + len(value))] for start in starts]
        assert replace(tagger, stride=5).spans([value]) == [[(kind, 0, len(value))]]
    non_pii_texts = [
        "On 2021-03-04 at 10:30 we paid $1,250.00 for v2.3.1.",
        "See example.com/a or @kalo",
        "Привет 漢字",
        "",
    ]
    assert tagger.spans(non_pii_texts) == [[]] * len(non_pii_texts)


def test_unseen_corpus_keeps_pattern_matches_detects_mistyped_cards_and_has_few_false_positives(
    spark, large_bank, tagger, monkeypatch
):
    monkeypatch.setattr(queries, "fit_personal_data", lambda documents: tagger)
    result = queries.personal_data_spans(spark, large_bank)
    texts = dict(
        collect_rows(
            queries.read_table(spark, large_bank, "documents").select("doc_id", "text")
        )
    )
    card_detected, clean_unflagged = [], []
    for doc_id, *counts, digest, spans in collect_rows(result):
        pattern_spans = [
            "{}:{}:{}".format(*span) for span in reference_matches(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in pattern_spans) for kind in PII_KINDS
        ]
        assert digest == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in pattern_spans
        ] == pattern_spans
        card_detected += [
            "card:{}:{}".format(*card.span()) in spans
            for card in re.finditer(r"\b\d{16}\b", texts[doc_id])
        ]
        if not re.search(r"@|\+1|\b\d{16}\b|\d\.\d+\.\d", texts[doc_id]):
            clean_unflagged.append(not spans)
    assert np.mean(card_detected) > 0.95 and np.mean(clean_unflagged) > 0.995
    assert get_physical_plan(result).count(
        "read("
    ) == 1 and "Exchange" not in get_physical_plan(result)


def test_scans_edge_case_rows_in_full_and_preserves_extra_columns(spark, tagger):
    long_text = random_text(Random(1), 100_000)
    documents = [
        *make_edge_case_documents(),
        (1, f"{long_text} 𝒳 10.0.0.1"),
        *[(None, "to zoé.ka@mi.test")] * 2,
    ]
    records = collect_records(
        find_personal_data(
            with_extra_columns(make_df(spark, documents), "spans", "result"), tagger
        )
    )
    assert len(records) == len(documents) and preserves_extra_columns(records)
    email_spans = [(None, "email", 3, 6, True), (None, "email", 6, 17, False)]
    spans = [
        (row["doc_id"], *span.values()) for row in records for span in row["spans"]
    ]
    assert_rows(
        spans,
        [
            (1, "ip", len(long_text) + 3, len(long_text) + 11, False),
            *email_spans,
            *email_spans,
        ],
    )


def test_masking_emits_one_placeholder_per_merged_span(spark, tagger):
    documents = make_df(
        spark,
        [
            (1, "ask ka@10.0.0.1 or call (415) 555-0132 now"),
            (2, None),
            (3, "ka@lo.test"),
        ],
    )
    expected = [(1, "ask [EMAIL] or call [PHONE] now"), (2, ""), (3, "[EMAIL]")]
    assert_rows(mask_personal_data(documents, tagger), expected)


def test_tagger_learns_custom_kind_from_bounded_sample_and_ignores_invalid_labels(
    spark, monkeypatch
):
    rng = Random(2)
    sample_sizes = []
    original_trained = LstmCrf.trained
    monkeypatch.setattr(
        LstmCrf,
        "trained",
        lambda *args: sample_sizes.append(args[1].shape[1]) or original_trained(*args),
    )

    def make_example():
        prefix, badge = (
            random_text(rng, rng.randint(1, 30)) + " ",
            f"#{rng.randrange(10**6)}",
        )
        return f"{prefix}{badge} {random_text(rng, 30)}", [
            ("badge", len(prefix), len(prefix) + len(badge))
        ]

    invalid_examples = [
        (None, None),
        (
            "ka",
            [
                None,
                ("other", 0, 2),
                ("badge", None, 1),
                ("badge", 5, 9),
                ("badge", 2, 1),
            ],
        ),
    ]
    examples = make_df(
        spark,
        [*(make_example() for _ in range(400)), *invalid_examples],
        EXAMPLE_SCHEMA,
    )
    tagger = SpanTagger.fit(examples, ["badge"], max_windows=300, steps=120)
    texts, spans = zip(*(make_example() for _ in range(50)), strict=True)
    assert tagger.spans(texts) == list(spans) and sample_sizes == [300]


def test_empty_input_yields_no_op_tagger_and_no_rows(spark):
    untrained_tagger = fit_personal_data(make_df(spark, []))
    assert untrained_tagger.spans(["(415) 555-0132"]) == [[]]
    assert find_personal_data(make_df(spark, []), untrained_tagger).isEmpty()

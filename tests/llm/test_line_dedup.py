import re
from random import Random
from unicodedata import normalize

import pytest
from pyspark.sql import functions as F

from daybook.llm.line_dedup import remove_repeated_lines
from daybook.llm.queries import deduplicated_lines, read_table
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    make_df,
    preserves_extra_columns,
    make_edge_case_documents,
    random_text,
    collect_records,
    with_extra_columns,
)
from tests.results import assert_rows, collect_rows

_random = Random(1)
LINE = random_text(_random, 20)
PASSAGE = random_text(_random, 120)
SHORT_LINE = random_text(_random, 19)
FIFTY_WORD_TEXTS = [random_text(_random, 50) for _ in range(30)]
DOCUMENTS = [
    (1, f"{random_text(_random, 5)}\n{LINE}\n{SHORT_LINE}"),
    (2, f"𝒳 é\n  {LINE.upper().replace(' ', chr(9))}\r\n\nend"),
    (3, f"{random_text(_random, 40)} {PASSAGE} {random_text(_random, 40)}"),
    (
        4,
        f"{random_text(_random, 33)} {PASSAGE.replace(' ', chr(10), 70)} {random_text(_random, 21)}",
    ),
    (5, f"{SHORT_LINE}\n{random_text(_random, 90)}"),
    (6, "again " * 500),
    (
        7,
        "  ".join(
            [
                "opening",
                *PASSAGE.upper().split()[:60],
                "inserted",
                *PASSAGE.split()[60:],
                "closing",
            ]
        ),
    ),
    *(
        (100 + i, f"{random_text(_random, i)} {text} {random_text(_random, 9)}")
        for i, text in enumerate(FIFTY_WORD_TEXTS)
    ),
    *(
        (200 + i, f"{random_text(_random, 7)} {text} {random_text(_random, i)}")
        for i, text in enumerate(FIFTY_WORD_TEXTS)
    ),
    *make_edge_case_documents(),
]


@pytest.fixture(scope="module")
def results(spark):
    documents_df = with_extra_columns(
        make_df(spark, DOCUMENTS).withColumn("original", F.col("text")), "Removed_Chars"
    )
    return collect_records(remove_repeated_lines(documents_df))


def of(results, doc_id):
    return [row for row in results if row["doc_id"] == doc_id]


def test_line_dedup_ignores_case_and_whitespace_and_reports_code_point_offsets(results):
    (row,) = of(results, 2)
    assert row["text"] == "𝒳 é\n  end"
    assert row["removed_spans"] == [{"start": 6, "end": 6 + len(LINE) + 3}]


def test_removes_short_duplicate_line(results):
    (row,) = of(results, 5)
    assert row["removed_spans"] == [{"start": 0, "end": len(SHORT_LINE) + 1}]


def test_removing_short_line_preserves_adjacent_lines(spark):
    first_doc = (1, "ka lo\nmi\nnu pe")
    later_doc = (2, "ra lo\nMI\nnu si\nmi")
    result_df = remove_repeated_lines(make_df(spark, [first_doc, later_doc])).select(
        "doc_id", "text"
    )
    assert_rows(result_df, [first_doc, (2, "ra lo\nnu si\n")])


def test_removes_entire_passage_when_its_short_lines_occur_earlier(spark):
    words = PASSAGE.split()
    lines = [" ".join(words[start : start + 2]) for start in range(1, 119, 2)]
    passage = "\n".join([words[0], *lines, words[-1]])
    documents = [
        (1, "\n".join(reversed(lines))),
        (2, f"one {PASSAGE} two"),
        (3, f"three {passage} four"),
    ]
    result_df = remove_repeated_lines(make_df(spark, documents)).select(
        "doc_id", "text"
    )
    assert_rows(result_df, [*documents[:2], (3, "three four")])


def test_mid_line_removal_does_not_merge_paragraphs(spark):
    templates = [
        "Own words {}\n\nNext heading",
        "Ours {} \r\n  indented",
        "Top\n {}\n\nBottom",
        "Last {}",
    ]
    documents = enumerate(
        [PASSAGE, *(template.format(PASSAGE) for template in templates)]
    )
    expected = [
        PASSAGE,
        "Own words \n\nNext heading",
        "Ours \r\n  indented",
        "Top\n Bottom",
        "Last ",
    ]
    assert_rows(
        remove_repeated_lines(make_df(spark, documents)).select("doc_id", "text"),
        enumerate(expected),
    )


def test_first_occurrences_and_edge_case_texts_are_unchanged(results):
    for doc_id in (1, 3, *range(100, 130), *range(9000, 9007)):
        assert of(results, doc_id)
        assert all(
            row["text"] == row["original"] and row["removed_spans"] == []
            for row in of(results, doc_id)
        )


def test_removes_entire_embedded_passage_regardless_of_line_breaks(results):
    (row,) = of(results, 4)
    (span,) = row["removed_spans"]
    removed_text = " ".join(row["original"][span["start"] : span["end"]].split())
    assert removed_text == PASSAGE


def test_removes_every_fifty_word_duplicate_in_full(results):
    for i, passage in enumerate(FIFTY_WORD_TEXTS):
        (row,) = of(results, 200 + i)
        assert [
            row["original"][span["start"] : span["end"]].strip()
            for span in row["removed_spans"]
        ] == [passage]


def test_near_duplicate_retains_only_its_edits(results):
    assert of(results, 7)[0]["text"].split() == ["opening", "inserted", "closing"]


def test_removes_repeats_within_a_document(results):
    assert 0 < len(of(results, 6)[0]["text"].split()) <= 50


def test_preserves_duplicate_rows_and_ranks_null_id_last(results):
    assert len(results) == len(DOCUMENTS)
    duplicate_text = next(text for doc_id, text in DOCUMENTS if doc_id == 9006)
    assert [
        row["text"] for row in of(results, None) if row["original"] == duplicate_text
    ] == [""]


def test_applying_removed_spans_to_original_reproduces_output(results):
    for row in results:
        text = row["original"]
        for span in reversed(row["removed_spans"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert text == row["text"] and row["removed_chars"] == len(
            row["original"] or ""
        ) - len(text or "")


def test_preserves_extra_columns(results):
    assert preserves_extra_columns(results)


def test_line_only_dedup_matches_sequential_reference_in_rank_order(spark):
    rng = Random(2)
    lines = [random_text(rng, 4) for _ in range(40)]
    documents = [
        (i, "\n".join(["hot line", *rng.choices(lines, k=3), ""])) for i in range(300)
    ]
    seen, expected = set(), {}
    for doc_id, text in reversed(documents):
        expected[doc_id] = "".join(
            line
            for line in text.splitlines(True)
            if not (line in seen or seen.add(line))
        )
    result_df = remove_repeated_lines(
        make_df(spark, documents), 1, None, rank=-F.col("doc_id")
    )
    assert dict(collect_rows(result_df.select("doc_id", "text"))) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_one_document_keeps_hot_line_regardless_of_partition_and_batch_boundaries(
    spark, configure, partitions
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    winners = [(0, 1)] * 5
    losers = [(0, 9), (None, 1), (0, None), *((doc_id, 2) for doc_id in range(1, 30))]
    documents_df = make_df(
        spark,
        [(*row, "hot line") for row in winners + losers],
        "doc_id long, rank long, text string",
    )
    result_df = remove_repeated_lines(
        documents_df.repartition(partitions), 1, None, rank=F.col("rank")
    )
    expected = [
        *((*row, "hot line") for row in winners),
        *((*row, "") for row in losers),
    ]
    assert_rows(result_df.select("doc_id", "rank", "text"), expected)


def find_duplicate_line_spans(texts):
    """Map each document to the ranges of lines that duplicate an earlier line, excluding surrounding whitespace."""
    seen = set()
    duplicate_spans = {doc_id: [] for doc_id in texts}
    for doc_id, text in sorted(texts.items()):
        for line in re.finditer(r"\S(.*\S)?", text, re.ASCII):
            words = tuple(
                normalize("NFKC", word).casefold()
                for word in re.findall(r"\S+", line[0], re.ASCII)
            )
            if words in seen:
                duplicate_spans[doc_id].append(range(*line.span()))
            seen.add(words)
    return duplicate_spans


def test_removes_all_duplicate_lines_from_corpus(spark, medium_bank):
    duplicate_spans = find_duplicate_line_spans(
        dict(
            collect_rows(
                read_table(spark, medium_bank, "documents").select("doc_id", "text")
            )
        )
    )
    removed_spans = dict(
        collect_rows(
            deduplicated_lines(spark, medium_bank).select("doc_id", "removed_spans")
        )
    )
    is_retained = [
        not any(
            span["start"] <= line.start and line.stop <= span["end"]
            for span in removed_spans[doc_id]
        )
        for doc_id, lines in duplicate_spans.items()
        for line in lines
    ]
    assert len(is_retained) > 100 and sum(is_retained) == 0


def test_corpus_dedup_removes_only_duplicates_and_detects_all_long_duplicates(
    spark, small_bank
):
    texts = dict(
        collect_rows(
            read_table(spark, small_bank, "documents").select("doc_id", "text")
        )
    )
    seen = {20: {}, 50: {}}
    num_full_passages = 0
    duplicate_spans = find_duplicate_line_spans(texts)
    for doc_id, spans in sorted(
        collect_rows(
            deduplicated_lines(spark, small_bank).select("doc_id", "removed_spans")
        )
    ):
        matches = list(re.finditer(r"\S+", texts[doc_id], re.ASCII))
        words = [match[0].casefold() for match in matches]
        removed_mask = [
            any(span["start"] <= match.start() < span["end"] for span in spans)
            for match in matches
        ]
        duplicate_indices = {
            i
            for i, match in enumerate(matches)
            if any(match.start() in line for line in duplicate_spans[doc_id])
        }
        for width, first_seen in seen.items():
            for start in range(len(words) - width + 1):
                if (window := tuple(words[start : start + width])) in first_seen:
                    duplicate_indices.update(range(start, start + width))
                    assert width == 20 or any(removed_mask[start : start + width])
                    # If no part of the passage predates its first full occurrence, all of it must be removed.
                    first_doc_id, first_start = first_seen[window]
                    if width == 50 and all(
                        seen[20][window[i : i + 20]] == (first_doc_id, first_start + i)
                        for i in range(31)
                    ):
                        num_full_passages += 1
                        assert all(removed_mask[start : start + width])
                first_seen.setdefault(window, (doc_id, start))
        assert {
            i for i, is_removed in enumerate(removed_mask) if is_removed
        } <= duplicate_indices
    assert num_full_passages > 1000


def test_removes_entire_hot_passage_with_broadcast_disabled(spark, configure):
    configure(NO_BROADCAST_CONF)
    documents_df = make_df(
        spark, [(i, f"before{i} {PASSAGE} after{i}") for i in range(200)]
    ).repartition(5)
    expected = [
        (0, f"before0 {PASSAGE} after0"),
        *((i, f"before{i} after{i}") for i in range(1, 200)),
    ]
    assert_rows(remove_repeated_lines(documents_df).select("doc_id", "text"), expected)


def test_removes_passage_once_when_both_documents_have_duplicate_rows(spark):
    first_doc = (1, f"one {PASSAGE} two")
    later_doc = (2, f"three {PASSAGE} four")
    result_df = remove_repeated_lines(
        make_df(spark, [first_doc, later_doc] * 2)
    ).select("doc_id", "text")
    assert_rows(result_df, [first_doc, (2, "three four")] * 2)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_is_unchanged(spark, rows):
    assert sorted(collect_rows(remove_repeated_lines(make_df(spark, rows)))) == [
        (*row, [], 0) for row in rows
    ]

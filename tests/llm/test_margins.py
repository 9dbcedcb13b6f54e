from hypothesis import given
from hypothesis import strategies as st

from daybook.llm.margins import MarginReader, merge_spans

WORD_LISTS = st.lists(st.sampled_from(["a", "b", "é", "𝒳y"]), max_size=8)
SEPARATORS = st.sampled_from([" ", "\t", "\r\n  "])


@given(WORD_LISTS, SEPARATORS, st.integers(0, 10))
def test_span_extends_over_shared_words_up_to_limit(shared_words, separator, max_words):
    def join_words(words, sep):
        return "".join(word + sep for word in words)

    def build_text_with_span(unique_word, sep):
        prefix = join_words([unique_word, *shared_words], sep)
        suffix = join_words([*shared_words, unique_word], sep)
        return f"{prefix}unit{sep}{suffix}", len(prefix), len(f"{prefix}unit{sep}")

    original, original_start, original_end = build_text_with_span("theirs", " ")
    duplicate, start, end = build_text_with_span("ours", separator)
    original_reader = MarginReader(original.upper().encode())
    duplicate_reader = MarginReader(duplicate.encode())
    start = duplicate_reader.widened(
        start, True, original_reader.margin(original_start, True, max_words)
    )
    end = duplicate_reader.widened(
        end, False, original_reader.margin(original_end, False, max_words)
    )
    assert duplicate[start:end] == join_words(
        [
            *shared_words[max(len(shared_words) - max_words, 0) :],
            "unit",
            *shared_words[:max_words],
        ],
        separator,
    )


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 6))))
def test_removing_merged_spans_leaves_only_uncovered_characters(start_length_pairs):
    text = "abcdéfghijklm𝒳opqrstuvwxyz"
    spans = [(start, start + length) for start, length in start_length_pairs]
    uncovered = "".join(
        char
        for i, char in enumerate(text)
        if not any(start <= i < end for start, end in spans)
    )
    assert MarginReader(text.encode()).without(merge_spans(spans)).decode() == uncovered


def test_preserves_invalid_utf8_bytes():
    # The invalid byte is synthetic test data.
    assert MarginReader(b"a\xff cut b").without([(3, 7)]) == b"a\xff b"

"""All pages, comments and notices in these tests are synthetic."""

import re
from html import unescape
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.article_bounds import CoveredPage
from daybook.llm.html_blocks import FURNITURE, PLAIN, Block, parse_blocks
from daybook.llm.html_extraction import extract_main_text
from daybook.llm.queries import main_texts, read_table
from daybook.llm.suffix_array import TokenStream, build_suffix_array
from tests.llm.corpus import NO_BROADCAST_CONF, make_df, random_text, with_extra_columns
from tests.results import assert_rows, get_physical_plan, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_marked_article(html):
    blocks = re.split(
        "</?p>|</?h1>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    )
    texts = (" ".join(unescape(re.sub("<br?>", "", block)).split()) for block in blocks)
    return "\n\n".join(filter(None, texts))


def extract_texts_by_url(spark, pages, **kwargs):
    pages_df = make_df(spark, [(0, url, html) for url, html in pages], PAGE_SCHEMA)
    return set(
        collect_rows(extract_main_text(pages_df, **kwargs).select("url", "text"))
    )


@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 70))
def test_suffix_array_sorts_and_ranks_suffixes_up_to_depth(symbols, depth):
    suffixes, ranks = build_suffix_array(np.array(symbols, np.int64), depth)
    assert suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start : start + depth]
    )
    prefixes = [tuple(symbols[start : start + depth]) for start in suffixes]
    assert (
        len(set(prefixes))
        == len(set(ranks))
        == len(set(zip(prefixes, ranks, strict=True)))
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("ab", min_size=1, max_size=9), max_size=3), max_size=5),
    st.integers(1, 6),
)
def test_suffix_array_covers_exactly_the_runs_shared_by_distinct_pages(pages, length):
    tokens = ["".join(f"<{block}" for block in page) for page in pages]

    def is_repeated(page, start):
        return 0 <= start <= len(page) - length and any(
            page[start:][:length] in other for other in set(tokens) - {page}
        )

    stream = TokenStream(
        [[Block(" ".join(block), "p", 0, PLAIN) for block in page] for page in pages],
        length,
        7,
    )
    starts, is_shared = stream.distinct_runs(
        np.array(list(map(tokens.index, tokens)), np.int64)
    )
    expected = [
        any(is_repeated(page, pos - offset) for offset in range(length))
        for page in tokens
        for pos in range(len(page))
    ]
    assert stream.covered_by(stream.digests[starts[is_shared]]).tolist() == expected


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a &amp;\n\t b&nbsp;&#233;&lt;p&gt;<P>in<b>li</b>ne<br>next",
            ["a & b é<p>", "inline next"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->1 < 2',
            ["1 < 2"],
        ),
        (
            '<p title="a>b">text</p></div><p hidden>no<p style="display: none">no<p>yes<script>open',
            ["text", "yes"],
        ),
        (
            "<header>site</header><nav>menu</nav><p>text<aside>side</aside><form>form</form><footer>foot",
            ["text"],
        ),
        (
            "<p>outside<article><header><h1>Head</h1></header><p>Body<footer>tags</footer></article>",
            ["Head", "Body"],
        ),
        (
            "<article><p>Body</p><div id='userComments'><article>Nice!</article></div></article>",
            ["Body"],
        ),
        (
            "<div class='has-sidebar'><p>Bo<span class='ad'>Buy</span>dy</div><div class='side ad-slot'>Buy",
            ["Body"],
        ),
        (
            "<form><h1>Head</h1><p>Body</p><div class='sidebar'>side</div></form>",
            ["Head", "Body"],
        ),
        ("<ul><li class='promo'>Buy<li>one<li><a href='/'>Home</a></ul>", ["one"]),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>&#" + "9" * 5000 + ";",
            ["a", "b", "c", "\ufffd"],
        ),
        (
            "<article><p>Up to <span class='share-price'>42 dollars</span> now.",
            ["Up to 42 dollars now."],
        ),
        (
            "<article><h2 id='related-work'>Others</h2><section id='social-policy'>Aid</section>",
            ["Others", "Aid"],
        ),
        (
            "<article class='social'><section id='cookies'>Bake</section><ul class='share-buttons'><li>Post",
            ["Bake"],
        ),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"]),
    ],
    ids=range(14),
)
def test_parses_html_into_blocks(html, texts):
    assert [
        block.text for block in parse_blocks(html) if block.kind != FURNITURE
    ] == texts


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "<!--",
                "p",
                "li",
                "td",
                "<a href=",
                '"',
                " ",
                "&#",
                "script",
                "x",
            ]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_whitespace_normalized_blocks(parts):
    assert all(
        block.text and block.text == " ".join(block.text.split())
        for block in parse_blocks("".join(parts))
    )


@pytest.mark.parametrize(
    "part_pages", [400, 3], ids=["whole hosts", "hosts in many parts"]
)
def test_removes_repeated_boilerplate_without_semantic_markup(
    spark, configure, part_pages
):
    configure(NO_BROADCAST_CONF)
    rng = Random(1)
    header, footer, promo, quote, unique_text = (random_text(rng, 12) for _ in range(5))
    # The first ten ads appear twice and the rest appear once.
    ads = [random_text(rng, 10) for _ in range(20)]
    articles = [[random_text(rng, 30) for _ in range(3)] for _ in range(30)]
    articles[1][1] = articles[2][1] = quote
    articles[4], articles[6] = articles[3], [
        *articles[5][:2],
        articles[5][2] + " edited",
    ]

    def render_page(i, paragraphs):
        first, second, third = paragraphs
        body = f"<p>{first}<div>{promo}</div><p>{second}<p>{third}"
        return f"<div>{header}</div><div>{ads[i % 20]}</div><div>{body}</div><div>{footer} own{i}</div>"

    pages = [
        (f"http://one.test/{i}", render_page(i, paragraphs))
        for i, paragraphs in enumerate(articles)
    ]
    pages += [
        *pages[15:20] * 9,
        ("http://two.test/", f"<div>{header}</div><div>{unique_text}</div>"),
    ]
    expected = {
        (f"http://one.test/{i}", "\n\n".join([*paragraphs, f"own{i}"]))
        for i, paragraphs in enumerate(articles)
    }
    expected.add(("http://two.test/", f"{header}\n\n{unique_text}"))
    assert extract_texts_by_url(spark, pages, part_pages=part_pages) == expected


@pytest.mark.parametrize(
    "part_pages", [400, 1], ids=["whole hosts", "hosts in many parts"]
)
def test_removes_repeated_teaser_tagged_as_article(spark, part_pages):
    rng = Random(6)
    teaser = f"<article><p>{random_text(rng, 40)}</article>"
    cases = []
    for tag in ("article", "div"):
        for i in range(6):
            headline = random_text(rng, 5)
            body = random_text(rng, 40)
            html = f"<{tag}><h1>{headline}</h1><p>{body}</{tag}>{teaser}"
            cases.append((f"http://{tag}.test/{i}", html, f"{headline}\n\n{body}"))
    assert extract_texts_by_url(
        spark, [case[:2] for case in cases], part_pages=part_pages
    ) == {case[::2] for case in cases}


def test_preserves_shared_text_inside_articles(spark):
    rng = Random(4)
    menu, phrase, *shared = (
        random_text(rng, num_words) for num_words in (12, 11, 40, 40, 40)
    )
    articles = {
        "phrase": [
            [f"{random_text(rng, 27)} {phrase} {random_text(rng, 27)}"]
            for _ in range(6)
        ],
        "paragraphs": [
            [*shared[:i], random_text(rng, 40), *shared[i:]] for i in (0, 1, 2, 3, 3, 3)
        ],
    }
    cases = [
        (
            f"http://{name}.{tag}.test/{i}",
            f"<div>{menu}</div><{tag}><p>{'<p>'.join(texts)}</{tag}>",
            "\n\n".join(texts),
        )
        for name, host_articles in articles.items()
        for tag in ("article", "div")
        for i, texts in enumerate(host_articles)
    ]
    assert extract_texts_by_url(spark, [case[:2] for case in cases]) == {
        case[::2] for case in cases
    }


def test_page_without_containers_drops_only_leading_and_trailing_repeats(spark):
    rng = Random(5)
    header, quote, footer = (random_text(rng, 12) for _ in range(3))
    articles = [[random_text(rng, 20), quote, random_text(rng, 20)] for _ in range(3)]
    cases = [
        *(
            ("plain", f"<body><p>{header}<p>{'<p>'.join(texts)}<p>{footer}", texts)
            for texts in articles
        ),
        *(
            (
                "listed",
                f"<li>{header}</li><p>{'<p>'.join(texts[:2])}<address>{footer}",
                texts[:2],
            )
            for texts in articles
        ),
    ]
    actual = extract_texts_by_url(
        spark, [(f"http://{host}.test/", html) for host, html, _ in cases]
    )
    assert actual == {
        (f"http://{host}.test/", "\n\n".join(texts)) for host, _, texts in cases
    }


def test_main_container_breaks_unique_word_ties_by_length_then_position():
    def extract_paragraphs(*texts):
        blocks = [
            Block(text, "div", position, PLAIN) for position, text in enumerate(texts)
        ]
        covered = [
            np.array([word.islower() for word in text.split()]) for text in texts
        ]
        return CoveredPage(blocks, covered).main_text((), ()).text.split("\n\n")

    assert extract_paragraphs("a b C", "d e f G") == ["C", "d e f G"]
    assert extract_paragraphs("a b C", "d e F") == ["a b C", "F"]


def test_preserves_articles_on_host_of_near_duplicates(spark):
    rng = Random(2)
    paragraphs = [random_text(rng, 40) for _ in range(4)]
    texts = {i: "\n\n".join([*paragraphs, f"edition {i}"]) for i in range(20)}
    tags = {i: "article" if i % 2 else "div" for i in texts}
    pages = [
        (
            i,
            f"http://{tags[i]}.test/",
            f"<{tags[i]}><p>" + texts[i].replace("\n\n", "<p>"),
        )
        for i in texts
    ]
    assert (
        dict(
            collect_rows(
                extract_main_text(make_df(spark, pages, PAGE_SCHEMA)).select(
                    "page_id", "text"
                )
            )
        )
        == texts
    )


def test_returns_text_for_every_edge_case_row(spark):
    long_text = random_text(Random(3), 400_000)
    cases = [
        (1, "http://empty.test/", None, ""),
        (2, "http://empty.test/", "", ""),
        (3, None, "<nav>only a menu</nav>", ""),
        (4, "no address", "plain 𝒳", "plain 𝒳"),
        (5, "http://a.test/", f"<article><p>{long_text}", long_text),
        *[(6, "http://b.test/", "<p>" + "same " * 20, " ".join(["same"] * 20))] * 7,
        (None, None, "<p>\0", "\0"),
    ]
    result_df = extract_main_text(
        with_extra_columns(
            make_df(spark, [case[:3] for case in cases], PAGE_SCHEMA), "text", "host"
        )
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_rows(result_df.select("page_id", "url", "text", "n_chars"), expected)


def test_extracts_corpus_articles_with_single_file_scan(spark, medium_bank):
    result_df = main_texts(spark, medium_bank)
    rows = result_df.collect()
    pages = collect_rows(read_table(spark, medium_bank, "pages"))
    assert {row.page_id: row.text for row in rows} == {
        page_id: extract_marked_article(html) for page_id, _, html in pages
    }
    assert sum(row.repeated_words for row in rows) > 0
    assert get_physical_plan(result_df).count("FileScan") == 1


def test_extracts_corpus_articles_without_semantic_markup(spark, large_bank):
    def strip_semantic_markup(html):
        return re.sub(
            r' class="\w*"|</?a\b[^>]*>',
            "",
            re.sub("(</?)(article|nav|footer)>", r"\1div>", html),
        )

    source_pages = collect_rows(read_table(spark, large_bank, "pages"))
    articles = {
        f"{url}#{page_id}": extract_marked_article(html)
        for page_id, url, html in source_pages
    }
    pages = [
        (f"{url}#{page_id}", strip_semantic_markup(html))
        for page_id, url, html in source_pages
    ]
    actual = extract_texts_by_url(spark, pages)
    assert all(articles[url] in text for url, text in actual)
    assert len(actual & articles.items()) > 0.98 * len(pages)
    # run_tokens exceeds the length of every page, so the suffix array finds no repeats.
    assert (
        not extract_texts_by_url(spark, pages[:300], run_tokens=10**6)
        & articles.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).isEmpty()

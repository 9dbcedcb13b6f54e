import re
from fnmatch import fnmatchcase
from random import Random

import pytest

from daybook.llm.queries import read_table, url_verdicts
from daybook.llm.url_filter import apply_url_rules, build_rule_index
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    make_df,
    preserves_extra_columns,
    collect_records,
    run_spec_sql,
    with_extra_columns,
)
from tests.results import assert_rows, get_physical_plan, collect_rows

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"

# Synthetic URLs mapped to their expected (host, path, rule, verdict) under the production rules.
EXPECTED_BY_URL = {
    "https://WWW.Example.ORG/es/a?x#y": (
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
    "http://a.com/de": ("a.com", "/de", None, "allow"),
    "http://a.net/b.com/de/": ("a.net", "/b.com/de/", None, "allow"),
    "x?to=://É.com/fr/://b": ("É.com", "/fr/://b", "com/fr/", "allow"),
    "http://a.com/de/"
    + "x/" * 100_000: ("a.com", "/de/" + "x/" * 100_000, "com/de/", "block"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_edge_case_and_duplicate_urls_get_expected_verdicts(spark, tmp_path):
    pages = [*enumerate(EXPECTED_BY_URL), *[(None, "http://example.org/en/17")] * 2]
    with_extra_columns(make_df(spark, pages, PAGES), "verdict").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_rows(
        url_verdicts(spark, str(tmp_path)),
        [(page_id, *EXPECTED_BY_URL[url]) for page_id, url in pages],
    )


def test_corpus_matches_spec_sql_without_python_udfs(spark, medium_bank):
    result = url_verdicts(spark, medium_bank)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result)
    )
    assert_rows(
        result,
        run_spec_sql("url_verdicts", pages=read_table(spark, medium_bank, "pages")),
    )


def test_index_finds_all_wildcard_rule_matches_without_broadcast(spark, configure):
    configure(NO_BROADCAST_CONF)
    rng = Random(1)

    def join_random_segments(separator, *extra_segments):
        return separator.join(
            rng.choices(
                ["a", "ab", "b+", "é", "c-d", *extra_segments], k=rng.randint(1, 3)
            )
        )

    urls = [
        (join_random_segments("."), "/" + join_random_segments("/")) for _ in range(400)
    ]
    rules = [
        (
            rng.choice(["allow", "block"]),
            join_random_segments(".", "a*"),
            "/" + join_random_segments("/", "*b"),
        )
        for _ in range(300)
    ]
    rules += [("block", None, "/é"), ("allow", "ab", None), ("block", "ab", "")]

    def reference_verdict(host, path):
        suffixes = [host.split(".", i)[-1] for i in range(3)]
        matching_rules = [
            (len(rule := (rule_host or "*") + (rule_path or "")), verdict, rule)
            for verdict, rule_host, rule_path in rules
            if any(fnmatchcase(suffix, rule_host or "*") for suffix in suffixes)
            and fnmatchcase(path, f"{rule_path or ''}*")
        ]
        return max(matching_rules, default=(0, "block", None))[1:]

    pages = make_df(
        spark,
        [(i, f"http://{host}{path}") for i, (host, path) in enumerate(urls)],
        PAGES,
    )
    actual = collect_records(
        apply_url_rules(
            with_extra_columns(pages, "HOST", "token"),
            make_df(spark, rules, RULES),
            "block",
        )
    )
    assert preserves_extra_columns(actual)
    assert_rows(
        [(row["page_id"], row["verdict"], row["rule"]) for row in actual],
        [(i, *reference_verdict(*url)) for i, url in enumerate(urls)],
    )


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    rules = make_df(
        spark,
        [
            ("block", "shop.com", "/cart/x"),
            ("block", "*ads.com", ""),
            ("block", "*", "/x"),
        ],
        RULES,
    )
    url_tokens = make_df(
        spark,
        [(token,) for token in [""] * 4 + ["com"] * 3 + ["shop"] * 2 + ["cart"]],
        "token string",
    )
    index = dict(
        collect_rows(build_rule_index(rules, url_tokens).select("rule", "token"))
    )
    assert index == {"shop.com/cart/x": "cart", "*ads.com": "com", "*/x": ""}


def test_empty_pages_return_no_rows_and_empty_rules_return_default_verdict(spark):
    assert apply_url_rules(
        make_df(spark, [], PAGES), make_df(spark, [("block", "a", "/")], RULES)
    ).isEmpty()
    result = apply_url_rules(
        make_df(spark, [(1, "x://a/b")], PAGES), make_df(spark, [], RULES)
    )
    assert_rows(result, [(1, "x://a/b", "a", "/b", None, "allow")])


def test_invalid_verdict_raises(spark):
    with pytest.raises(Exception, match="neither allow nor block"):
        apply_url_rules(
            make_df(spark, [(1, "x://a/b")], PAGES),
            make_df(spark, [(None, "a", "/")], RULES),
        )

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import run_corpus_sql, write_corpus
from tests.support import assert_df_equal, collect_sorted_tuples
from waybill.crosscheck import load_reference_sql
from waybill.llm import queries
from waybill.llm.url_filter import (
    ALLOW,
    BLOCK,
    build_trie,
    apply_url_rules,
    find_longest_matching_rule,
)
from waybill.sources.folders import literal_rows

HOSTS = st.text("ab.", max_size=5)
PATHS = st.text("ab/", max_size=5)

# Synthetic edge-case URLs.
URLS = [
    None,
    "",
    "example.net/en/",
    "http://",
    "http://net",
    "http://net/",
    "http://anet/",
    "http://example.net:80/",
]
URLS += [
    "HTTP://A.EXAMPLE.NET/en/x",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://myexample.net/en/",
]
URLS += [
    "http://É.org/fr/#x",
    "a://example.com?/de/",
    "x?to=http://example.com/de/1?b://c",
    "http://a\n.net/\n",
]
URLS += ["http://" + "a." * 50_000 + "example.com/de/" + "b/" * 50_000]


def make_rules_df(spark, *rows):
    records = [dict(zip(("host", "path", "verdict"), row)) for row in rows]
    return literal_rows(spark, records, "host string, path string, verdict string")


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.tuples(HOSTS, PATHS, st.sampled_from([ALLOW, BLOCK])), max_size=30),
    HOSTS,
    PATHS,
)
def test_trie_lookup_matches_brute_force(rules, host, path):
    matching_rules = [
        (
            len(domain + path_prefix),
            len(domain),
            verdict == BLOCK,
            (domain + path_prefix, verdict),
        )
        for domain, path_prefix, verdict in rules
        if (not domain or host == domain or host.endswith(f".{domain}"))
        and path.startswith(path_prefix)
    ]
    assert find_longest_matching_rule(build_trie(rules), host, path) == (
        max(matching_rules)[-1] if matching_rules else None
    )


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_url_verdicts_match_reference_sql(spark, medium_folder, tmp_path, tables):
    rows = (
        [{"page_id": page_id, "url": url} for page_id, url in enumerate(URLS)]
        if tables == "odd"
        else []
    )
    folder = medium_folder if tables == "sample" else write_corpus(tmp_path, pages=rows)
    assert_df_equal(
        queries.url_verdicts(spark, folder),
        run_corpus_sql(load_reference_sql("url_verdicts"), folder),
    )


def test_handles_tied_rules_duplicate_rows_and_column_name_conflicts(spark):
    pages_df = literal_rows(
        spark,
        [{"url": url} for url in ("x://a.org/b", "x://a.org/b", "x://c.com")],
        "url string",
    )
    pages_df = pages_df.withColumns(
        {name: F.lit("mine") for name in ("host", "verdict", "_rule")}
    )
    result_df = apply_url_rules(
        pages_df,
        make_rules_df(
            spark, ("ORG", None, BLOCK), ("org", "", ALLOW), (None, "/", ALLOW)
        ),
        BLOCK,
    )
    assert collect_sorted_tuples(result_df, "host", "rule", "verdict", "_rule") == [
        *[("a.org", "org", BLOCK, "mine")] * 2,
        ("c.com", None, BLOCK, "mine"),
    ]


def test_rejects_invalid_or_oversized_rules(spark):
    pages_df = literal_rows(spark, [], "url string")
    with pytest.raises(ValueError, match="not None"):
        apply_url_rules(pages_df, make_rules_df(spark, ("org", "/", None)))
    with pytest.raises(ValueError, match="max_rule_bytes"):
        apply_url_rules(
            pages_df, make_rules_df(spark, ("org", "/", ALLOW)), max_rule_bytes=10
        )

"""Extract the main text of web pages by inferring each host's template.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). Tokens with the same occurrence
count on every page of a host form an equivalence class, and the frequent classes that are ordered and nested make up
the template. Everything between template tokens is content, and the slot with the most prose is the article.

Each token's occurrence vector is reduced to a hash that can be aggregated in any order, so a host's pages never need
to be collected in one partition, no matter how many there are.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.columns import sanitize_utf8, unique_column_name, with_python_columns
from waybill.llm.html_slots import EquivalenceClass, Page, resolve_nested_classes
from waybill.llm.html_tokens import tokenize
from waybill.llm.url_filter import extract_url_host
from waybill.operators.joins import join_lookup
from waybill.session import materialize

_TOKEN_COUNTS_SCHEMA = "tokens array<struct<role: bigint, is_text: boolean, times: int, first: int, prose: int>>"
_TEMPLATE_CACHE_SIZE = 256


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.05
) -> DataFrame:
    """Return each ``host`` with its ``template``: equivalence classes as JSON, by descending frequency and size.

    A class must appear on at least ``min_pages`` pages and at least ``min_share`` of the host's pages, which bounds
    a template at ``1 / min_share`` times the host's mean page size. Text-only classes are excluded, since they are
    passages shared between articles rather than part of the template.
    """
    html = sanitize_utf8("html")
    keyed_df = pages.select(
        extract_url_host(sanitize_utf8("url")).alias("host"),
        F.xxhash64(html).alias("page"),
        "html",
    )
    entry_hash = F.xxhash64("page", "times")
    vector_hash = F.struct(
        F.bit_xor(entry_hash).alias("xor"),
        F.sum(F.shiftright(entry_hash, 40)).alias("sum"),
    )
    token_stats_df = materialize(
        with_python_columns(
            keyed_df, [html], _TOKEN_COUNTS_SCHEMA, lambda: _count_tokens
        )
        .select("host", "page", F.inline("tokens"))
        .groupBy("host", "role", "is_text")
        .agg(
            F.count("*").alias("pages"),
            vector_hash.alias("vector"),
            F.sum("first").alias("order"),
            F.round(F.sum("prose") / F.sum("times")).alias("prose"),
        )
        .filter((F.col("pages") >= min_pages) & (F.col("host") != ""))
    )
    page_counts_df = materialize(
        token_stats_df.groupBy("host").agg(F.max("pages").alias("all_pages"))
    )
    members = F.sort_array(F.collect_list(F.struct("order", "role", "prose")))
    ranked_classes = F.sort_array(
        F.collect_list(F.struct("pages", F.size("members"), "members")), asc=False
    )
    return (
        join_lookup(token_stats_df, page_counts_df, ["host"], "inner")
        .filter(F.col("pages") >= F.col("all_pages") * min_share)
        .groupBy("host", "pages", "vector")
        .agg(members.alias("members"), F.every("is_text").alias("only_texts"))
        .filter(~F.col("only_texts"))
        .withColumn(
            "members", F.transform("members", lambda member: member.dropFields("order"))
        )
        .groupBy("host")
        .agg(F.to_json(ranked_classes["members"]).alias("template"))
    )


def extract_main_text(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.05
) -> DataFrame:
    """Add ``text``, the article in ``html`` with the template of the ``url`` host and other boilerplate removed.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    a newline; a ``<br>`` ends a block. If a page has no host, or its host has too few pages for ``infer_templates``,
    extraction uses only the page's own markup. Null or empty HTML gives an empty text, and long pages are parsed in
    full. Duplicate rows get the same text. Ties between slots go to the first. Empty input gives an empty result.
    """
    host_col = unique_column_name(pages, "host")
    template_col = unique_column_name(pages, "template")
    templates_df = materialize(
        infer_templates(pages, min_pages, min_share).toDF(host_col, template_col)
    )
    joined_df = join_lookup(
        pages.withColumn(host_col, extract_url_host(sanitize_utf8("url"))),
        templates_df,
        [host_col],
    )
    inputs = [sanitize_utf8("html"), F.col(template_col)]
    return with_python_columns(joined_df, inputs, "text string", _make_extract_fn).drop(
        host_col, template_col
    )


def _count_tokens(pages: list[str]) -> Iterable[tuple]:
    for html in pages:
        page, prose_by_role = Page(tokenize(html)), Counter()
        for slot in page.slots:
            prose_by_role[slot.role] += page.prose(slot)
        role_counts = Counter(token.role for token in page.tokens)
        first_tokens = {token.role: token for token in reversed(page.tokens)}
        yield (
            [
                (
                    role,
                    not token.tag,
                    role_counts[role],
                    token.place,
                    prose_by_role.get(role, 0),
                )
                for role, token in first_tokens.items()
            ],
        )


def _make_extract_fn() -> Callable[[list[str], list[str | None]], Iterable[tuple[str]]]:
    @lru_cache(_TEMPLATE_CACHE_SIZE)
    def parse_template(template: str | None) -> list[EquivalenceClass]:
        return [
            [(member["role"], member["prose"]) for member in members]
            for members in json.loads(template or "[]")
        ]

    def extract_batch(
        pages: list[str], templates: list[str | None]
    ) -> Iterable[tuple[str]]:
        for html, template in zip(pages, templates):
            tokens = tokenize(html)
            yield (
                "\n".join(
                    Page(tokens).article(
                        resolve_nested_classes(tokens, parse_template(template))
                    )
                ),
            )

    return extract_batch

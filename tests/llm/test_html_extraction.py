"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import prose, read_table_rows
from tests.support import collect_sorted_tuples
from waybill.llm import queries
from waybill.llm.html_extraction import infer_templates, extract_main_text
from waybill.llm.html_slots import Page, resolve_nested_classes
from waybill.llm.html_tokens import tokenize
from waybill.sources.folders import literal_rows

NOTICE = prose("notice", 150)

# Each layout has placeholders for the title, the body paragraphs, and boilerplate that varies between pages.
LAYOUTS = {
    "semantic": "<header><h1>The Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1></header>"
    "{body}<aside>{teaser}</aside><div class='ad-slot'>{advert}</div><form>Your mail: <input></form></article>"
    "<section id=comments>{comments}</section></main><footer>{teaser}</footer>",
    "named": "<div class='page has-sidebar'><div id=topMenu>{links}</div><div class=cookieNotice>{notice}</div>"
    "<h1>{title}</h1><div class=text>{body}</div><div class=sidebar><p>{teaser}</div>"
    "<div class=comment-list>{comments}</div></div>",
    "nameless": "<div class=a>{links}</div><div class=b><p>{notice}</p></div><div class=c><h1>{title}</h1>{body}"
    "<div class=d>Tell your friends about this story.</div></div>"
    "<div class=e>{advert}</div><div class=f>{comments}</div>",
    "unheaded": "<div class=a>{advert}</div><div class=b><p>{notice}</p></div><div class=c><h2>{title}</h2>{body}</div>"
    "<div class=f><h3>Readers say</h3>{comments}</div>",
    "mixed": "<div class=w><h1>The Site</h1>{links}<div class=c><h2>{title}</h2>{body}<div class=e>{advert}</div>"
    "<div class=f>{comments}</div></div></div>",
    "split": "<div class=a>{links}</div><div class=c><div class=t><h2>{title}</h2></div><div class=x>{body}</div></div>"
    "<div class=s><h2>More</h2><p>{teaser}</p></div>",
    "table": "<form><table><tr><td class=l>{links}<td class=m><h1>{title}</h1>{body}<td class=r>{advert}"
    "<tr><td class=z>{notice}</table></form>",
    "bare": "<div>{links}</div><div><h2>{title}</h2>{body}</div><div>{comments}</div><div><p>{advert}</p></div>",
    "boxed": "<h1>{title}</h1><div class=t>{boxes}</div><div class=s><p>{teaser}</p></div>",
    "tagged": "<article class='post comments-open'><h1>{title}</h1>{body}{links}</article><div>{comments}</div>",
    "cells": "<table><tr><td>{links}</td><td><h1>{title}</h1>{body}</td><td>{advert}</td></tr></table>",
}


def make_page(layout: str, page_no: int) -> dict:
    seed = f"{layout} {page_no}"
    blocks = [
        prose(f"{seed} title", 5),
        *(prose(f"{seed} {n}", 40) for n in range(1 + page_no % 4)),
    ]
    comment_template = "<div class=k><b>{}</b><p>{}</p></div>"
    markup = LAYOUTS[layout].format(
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        boxes="".join(f"<div class=box><p>{block}</p></div>" for block in blocks[1:]),
        links="<ul>"
        + "".join(
            f"<li><a href='/{n}'>{prose(f'{seed} link {n}', 2)}</a>" for n in range(5)
        )
        + "</ul>",
        comments="".join(
            comment_template.format(n, prose(f"{seed} comment {n}", 50))
            for n in range(page_no % 3)
        ),
        teaser=prose(f"{seed} teaser", 30),
        advert=prose(f"{seed} advert", 15),
        notice=NOTICE,
    )
    return {
        "url": f"https://{layout}.example.com/{page_no}",
        "html": markup,
        "expected": "\n".join(blocks),
    }


def make_pages_df(spark, rows):
    return literal_rows(spark, rows, "url string, html string, expected string")


def extract_without_template(markup: str) -> list[str]:
    return Page(tokenize(markup)).article({})


def assert_extracted(pages_df) -> None:
    mismatches = {
        row.url: (row.text, row.expected)
        for row in extract_main_text(pages_df).collect()
        if row.text != row.expected
    }
    assert not mismatches, (
        sorted(mismatches, key=str),
        next(iter(mismatches.values())),
    )


def test_extracts_exact_article_text_for_every_layout(spark, no_broadcasts):
    assert_extracted(
        make_pages_df(
            spark,
            [make_page(layout, page_no) for layout in LAYOUTS for page_no in range(12)],
        )
    )


@pytest.mark.parametrize("layout", ["semantic", "named", "cells"])
def test_extracts_single_page_using_markup_heuristics(layout):
    page = make_page(layout, 2)
    assert "\n".join(extract_without_template(page["html"])) == page["expected"]


def test_tokens_with_equal_occurrence_vectors_form_an_equivalence_class(spark):
    rows = [
        {
            "url": "x://host",
            "html": f"<h1>{n}</h1><h2>Reviews</h2>"
            + "<dl><dt>Name</dt><dd></dd></dl>" * n,
        }
        for n in range(6)
    ]
    names_by_role = {
        token.role: token.tag or token.text for token in tokenize(rows[-1]["html"])
    }
    classes = json.loads(infer_templates(make_pages_df(spark, rows)).first().template)
    assert [
        [names_by_role[member["role"]] for member in members] for members in classes
    ] == [
        ["body", "h1", "h2", "Reviews"],
        ["dl", "dt", "Name", "dd"],
    ]


@pytest.mark.parametrize(
    ("order", "valid"),
    [("axyxyb", "abxy"), ("axby", "ab"), ("ayxb", "ab"), ("baxy", "xy")],
)
def test_only_ordered_and_nested_classes_are_valid(order, valid):
    tokens = tokenize("<br>".join(order))
    roles_by_text = {token.text: token.role for token in tokens}
    template = resolve_nested_classes(
        tokens,
        [[(roles_by_text[text], 0) for text in members] for members in ("ab", "xy")],
    )
    assert set(template) == {roles_by_text[text] for text in valid}


def test_shared_paragraphs_and_duplicate_articles_are_not_treated_as_boilerplate(spark):
    def make_article_page(host: str, *blocks: str) -> dict:
        markup = f"<nav>Menu</nav><article><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}</article>"
        return {"url": f"x://{host}/", "html": markup, "expected": "\n".join(blocks)}

    quoting_pages = [
        make_article_page("quoting", prose(n, 4), prose(-n), *[NOTICE] * (n > 2))
        for n in range(1, 12)
    ]
    assert_extracted(
        make_pages_df(
            spark,
            [*quoting_pages, *[make_article_page("copying", "Title", NOTICE)] * 6],
        )
    )


def test_duplicates_of_the_only_blockquote_article_are_not_treated_as_boilerplate(
    spark,
):
    def make_article_page(page_no: int) -> dict:
        blocks = (
            [prose(page_no, 4), prose(-page_no)] if page_no > 5 else ["Copied", NOTICE]
        )
        tag = "p" if page_no > 5 else "blockquote"
        markup = f"<div class=a><h1>{blocks[0]}</h1><{tag}>{blocks[1]}</div><div class=b>{prose(page_no, 9)}</div>"
        return {"url": "x://host", "html": markup, "expected": "\n".join(blocks)}

    assert_extracted(make_pages_df(spark, list(map(make_article_page, range(12)))))


def test_handles_html_entities_whitespace_and_malformed_markup():
    markup = (
        "<title>Tab</title><script>if (a<b) s = '</p>'</script><!-- <p>old --><ARTICLE data-x='a>b'>"
        "<p>Fish &amp;\n  chips&#33; 1 < 2 &lt;b&gt; <b>bo<i>ld</b><p>See <a href=x>this</a> one<br>Next&#"
        + "9" * 5000
        + ";</div></span><p hidden>Unseen</p><ul><li>One<li>Two</ul><object><p>Cut <a href='"
    )
    assert extract_without_template(markup) == [
        "Fish & chips! 1 < 2 <b> bold",
        "See this one",
        "Next\ufffd",
        "One",
        "Two",
        "Cut",
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< </ > p div h1 article header td li script a href = ' \" & <!-- --> x".split()
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_without_template("".join(fragments))
    )


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    blocks = [prose(n, 10) for n in range(5000)]
    rows = [
        {"expected": ""},
        {"url": "x://a", "html": "", "expected": ""},
        {"html": "Plain", "expected": "Plain"},
    ]
    rows += [
        {
            "url": "x://a",
            "html": "<div>" * 5000 + "<p>" + "<p>".join(blocks),
            "expected": "\n".join(blocks),
        }
    ] * 2
    pages_df = make_pages_df(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("text", "host", "_host", "_template")}
    )
    assert_extracted(pages_df)
    assert (
        collect_sorted_tuples(extract_main_text(pages_df), "host", "_host", "_template")
        == [("mine",) * 3] * 5
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_report_matches_article_element_text(spark, medium_folder):
    expected = []
    for row in read_table_rows(medium_folder, "pages"):
        article_html = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", article_html)
                ),
            )
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted_tuples(queries.page_texts(spark, medium_folder)) == sorted(
        expected
    )

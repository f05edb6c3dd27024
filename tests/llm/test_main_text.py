"""Tests for text block parsing and decision tree article extraction on unseen layouts.

All pages in this module are synthetic.
"""

from __future__ import annotations

import html
import re

import pytest

from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import LONG_TEXT, collect_by_id, random_text
from tickloom.llm.labelled_pages import labelled_pages
from tickloom.llm.main_text import extract_main_text, train_block_tree
from tickloom.llm.page_blocks import text_blocks
from tickloom.llm.queries import read_table
from tickloom.sources.schemas import create_small_dataframe

PAGE_SCHEMA = {
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "text": "int",
    "blocks": "int",
}
MENU = "".join(f"<li><a href='/{n}'>{random_text(n, 1)}</a>" for n in range(6))
BOILERPLATE = random_text(9, 40)
LAYOUTS = {
    "semantic": f"""<html><head><title>T</title></head><body class="has-sidebar">
        <div role="dialog"><p>{BOILERPLATE}</p><button>OK</button></div>
        <header><a href="/">Site</a><p>All the news</p></header><nav><ul>{MENU}</ul></nav>
        <main><article>{{}}<div class="social-share"><a>Post</a> <a>Mail</a></div></article>
        <section class="comments"><h3>3 comments</h3><div><p>{BOILERPLATE} {BOILERPLATE}</p></div>
        <form><p>Leave a reply</p><textarea>Text</textarea></form></section></main>
        <aside><h4>About</h4><p>{BOILERPLATE}</p></aside><footer><p>{BOILERPLATE}</p></footer>""",
    "named": f"""<div id="topNav"><ul>{MENU}</ul></div><div class="layout sidebar-right">
        <div class="story-body">{{}}</div><div id="sidebar"><p>{BOILERPLATE[:60]}</p></div></div>
        <div class="adBox">{BOILERPLATE[:50]}</div><div id="pageFooter">Imprint of the site</div>""",
    "inside a form": f"""<form id="all"><div><ul>{MENU}</ul></div><div class="content">{{}}</div>
        <div class="foot">Imprint of the site</div></form>""",
    "unnamed": f"""<div class="a1"><ul>{MENU}</ul></div><div class="a2">We use biscuits here.</div>
        <div class="a3"><div class="a4">{{}}</div><div class="a5"><h4>More</h4><ul>{MENU}</ul></div>
        <div class="a6"><div><b>ann</b><p>{BOILERPLATE}</p></div><div><b>bo</b><p>Agreed.</p></div></div>
        </div><div class="a7">2026 The site. <a>Terms</a></div>""",
    "grid": f"""<div class="row"><div class="col"><ul>{MENU}</ul></div></div><div class="row">
        <div class="col">{{}}</div><div class="col"><ul>{MENU}</ul><p>{BOILERPLATE[:90]}</p></div>
        </div>""",
    "flat": f"""<body><b>Go to</b><ul>{MENU}</ul>{{}}<h5>See also</h5><ul>{MENU}</ul>
        <small>Last changed on Monday</small></body>""",
}
FRAGMENTED_LAYOUTS = {
    "headline apart": f"""<ul>{MENU}</ul><div class="b1"><h1>{{}}</h1><p>{{}}</p></div>
        <div class="b2"><div class="b3"><p>{{}}<p>{{}}<p>{{}}</div><div class="b4">{BOILERPLATE}</div>
        </div>""",
    "around adverts": f"""<ul>{MENU}</ul><div class="chunk"><h1>{{}}</h1><p>{{}}<p>{{}}</div>
        <div class="c1">{BOILERPLATE}</div><div class="chunk"><p>{{}}</div><div class="c1">{BOILERPLATE}</div>
        <div class="chunk"><p>{{}}</div><div class="c2">Imprint of the site</div>""",
}
ARTICLES = [[5, 40], [7, 80, 1, 25, 3, 120], [3, 10, 12, 9, 2]]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(labelled_pages(spark))


def pages(spark, rows):
    return create_small_dataframe(
        spark, PAGE_SCHEMA, [(*row, 0, 0) for row in rows]
    ).coalesce(2)


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("<p>a &amp;\n\t b&#33;&nbsp;&lt;p&gt;</p>", ["a & b! <p>"]),
        (
            "<p>un<b>bro</b>ken<br>line<p>next<hr>last",
            ["unbroken line", "next", "last"],
        ),
        ("a<script>var t='</p>';</script><style>p{}</style><!-- <p>x -->b", ["ab"]),
        ("<div hidden><p>x</p></div><p style='display: none'>y</p>z", ["z"]),
        ("<p hidden>x<p>y", ["y"]),
        ("</div></p><div>one<div>two</div>three", ["one", "two", "three"]),
        ("1 < 2 <![odd]> <a href='x>y'>link", ["1 < 2 link"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
        ("<div><span>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(9),
)
def test_text_blocks_returns_visible_text(markup, expected):
    assert [block.text for block in text_blocks(markup)] == expected


def test_text_blocks_computes_word_count_and_link_density():
    blocks = text_blocks("<p>ab <a>cd ef</a> gh<li><a>all<li class=ad>none<li>plain")
    assert [(b.words, b.link_density, b.in_furniture) for b in blocks] == [
        (4, 0.5, False),
        (1, 1.0, False),
        (1, 0.0, True),
        (1, 0.0, False),
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layout(spark, tree, layout):
    rows, expected = [], {}
    for page_id, lengths in enumerate(ARTICLES):
        title, *paragraphs = (random_text(length, length) for length in lengths)
        article = f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)
        rows.append((page_id, None, LAYOUTS[layout].format(article)))
        expected[page_id] = "\n\n".join([title, *paragraphs])
    assert (
        collect_by_id(extract_main_text(pages(spark, rows), tree), "text") == expected
    )


@pytest.mark.parametrize("layout", FRAGMENTED_LAYOUTS)
def test_merges_article_split_across_containers(spark, tree, layout):
    blocks = [random_text(length, length) for length in (6, 18, 140, 60, 35)]
    result = extract_main_text(
        pages(spark, [(1, None, FRAGMENTED_LAYOUTS[layout].format(*blocks))]), tree
    )
    assert collect_by_id(result, "text") == {1: "\n\n".join(blocks)}


def test_keeps_paragraph_with_links_and_drops_link_list(spark, tree):
    title = random_text(1, 6)
    opening = random_text(2, 50)
    link_text = random_text(3, 7)
    article = f"<h1>{title}</h1><p>{opening}</p><p>As told in <a>{link_text}</a></p><p>{opening}</p>"
    article += f"<ul>{MENU}</ul>"
    rows = [
        (n, None, layout.format(article)) for n, layout in enumerate(LAYOUTS.values())
    ]
    extracted = collect_by_id(extract_main_text(pages(spark, rows), tree), "text")
    assert set(extracted.values()) == {
        "\n\n".join([title, opening, f"As told in {link_text}", opening])
    }


def test_keeps_final_paragraph_regardless_of_preceding_block(spark, tree):
    last_paragraph = random_text(0, 40)
    rows = [
        (n, None, f"<ul>{MENU}</ul><div><p>{random_text(n, n)}<p>{last_paragraph}")
        for n in range(1, 100)
    ]
    extracted = collect_by_id(extract_main_text(pages(spark, rows), tree), "text")
    assert all(text.endswith(last_paragraph) for text in extracted.values())


def test_training_is_independent_of_partitioning(spark, tree):
    assert train_block_tree(labelled_pages(spark).repartition(3)) == tree


def test_extracts_articles_from_realistic_pages_without_shuffle(spark, tree, data_dir):
    def expected_article_text(markup: str) -> str:
        parts = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages_df = read_table(spark, data_dir, "pages")
    result = extract_main_text(pages_df, tree)
    assert collect_by_id(result, "text") == {
        n: expected_article_text(page)
        for n, page in collect_by_id(pages_df, "html").items()
    }
    assert "Exchange" not in get_physical_plan(result)


def test_training_fits_labels_and_rejects_empty_input(spark):
    markup = f"<p>{random_text(1, 30)}</p><p><a>two links</a></p>"
    labelled_df = spark.createDataFrame(
        [(markup, "two links")] * 9, "html string, main_text string"
    )
    result = extract_main_text(
        pages(spark, [(1, "u", markup)]), train_block_tree(labelled_df)
    )
    assert collect_rows(result) == [(1, "u", "two links", 9)]
    with pytest.raises(ValueError, match="both main text and boilerplate"):
        train_block_tree(labelled_df.limit(0))


def test_returns_one_row_per_edge_case_page(spark, tree):
    emoji_text = "\N{GRINNING FACE} " + random_text(1, 20)
    rows = [(1, "a", None), (None, None, ""), (2, "b", "<div> </div>")]
    rows += [(3, "c", f"<article>{emoji_text}")] * 2 + [(3, "d", f"<p>{LONG_TEXT}")]
    expected = [
        (1, "a", "", 0),
        (None, None, "", 0),
        (2, "b", "", 0),
        (3, "d", LONG_TEXT, len(LONG_TEXT)),
    ]
    expected += [(3, "c", emoji_text, len(emoji_text))] * 2
    assert_same_rows(extract_main_text(pages(spark, rows), tree), expected)
    assert extract_main_text(pages(spark, []), tree).isEmpty()

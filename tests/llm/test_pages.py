"""Test article extraction on synthetic HTML pages with various layouts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewright.llm.pages import (
    extract_article,
    extract_main_text,
    gaussian_smooth,
    upper_cluster_mask,
)
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, values

FIRST_PARAGRAPH = (
    "The river rose through the night, and by morning the lower town stood in water. "
    * 3
    + "Nobody was hurt."
)
SECOND_PARAGRAPH = (
    "Engineers expect the level to fall by the weekend, if no more rain comes. " * 3
    + "Roads stay shut."
)
NON_ARTICLE_TEXT = "I lived there for years and have never seen anything like it, not even in the great storm."
BODY_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><h2>What next</h2><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE_TEXT = "\n".join(
    ["Flood", FIRST_PARAGRAPH, "Yes.", "What next", SECOND_PARAGRAPH, "End."]
)
LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}</a></li>' for number in range(6)
    )
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<head><title>Flood</title><style>p {{}}</style></head><header><h1>The Daily</h1></header>
        <nav>{LINKS_HTML}</nav><main><article>{BODY_HTML}<footer>Filed under weather</footer>
        <section><article><p>{NON_ARTICLE_TEXT}</p></article></section></article><aside><p>{NON_ARTICLE_TEXT}</p></aside></main>
        <form><label>Name</label><textarea>Write here</textarea></form><footer><p>{NON_ARTICLE_TEXT}</p></footer>""",
    "named divisions": f"""<body class="comments-open"><div id="site-header">The Daily</div>
        <div class="cookieNotice"><p>{NON_ARTICLE_TEXT}</p></div><div class="wrap has-sidebar"><div class="post">{BODY_HTML}</div>
        <div class="sidebar"><p>{NON_ARTICLE_TEXT}</p></div></div><div id="comments">{f"<p>{NON_ARTICLE_TEXT}</p>" * 30}</div>""",
    "meaningless names": f"""<div class="x1">{LINKS_HTML}</div><div class="x2">We use biscuits.</div>
        <div class="x3">{BODY_HTML}</div>
        <div class="x4">{f'<div><span><a href="/u">reader</a></span><i></i><div>{NON_ARTICLE_TEXT}</div></div>' * 3}</div>
        <div class="x5">{LINKS_HTML}All rights reserved.</div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{BODY_HTML}<td><b>Offers</b><br>Cheap boats<tr><td>All rights reserved.</table>",
    "no container": f"""<body><div>{LINKS_HTML}</div>{BODY_HTML}<div><a href=/>Home</a> | <a href=/a>About</a></div>
        <div>Imprint</div>""",
    "headline apart": f"""<div>{LINKS_HTML}</div><div><h1>Flood</h1><div>{BODY_HTML.partition('</h1>')[2]}</div></div>
        <div>Imprint</div>""",
    "sections": f"<div>{LINKS_HTML}</div><div><section>{BODY_HTML.replace('<h2>', '</section><section><h2>')}</section></div>",
    "interrupted": "<article>"
    + BODY_HTML.replace(
        "<h2>",
        f'<div class=ad-slot>{NON_ARTICLE_TEXT}</div><script>"</p>"</script><!--x-->{LINKS_HTML}<p hidden>x<h2>',
    ),
    "wrapped in a form": f'<form><div class="sidebar-layout"><nav>{LINKS_HTML}</nav><main>{BODY_HTML}</main></div></form>',
    "misleading names": f"""<div class=content-sidebar-wrap><div>{BODY_HTML.replace("<h2>", "<h2 id=related-news>")}</div>
        <div class=sidebar>{NON_ARTICLE_TEXT}</div></div>""",
    "comments in the same box": f"""<div class=k><div class=t>Open late today.</div>{BODY_HTML}
        <div class=c><h3>2 replies</h3>{f'<div class=d><b>reader</b><p>{NON_ARTICLE_TEXT}</p></div>' * 2}</div></div>""",
    "a division per paragraph": "<div><div class=n>We use biscuits.</div>"
    + BODY_HTML.replace("<p>", "<div class=p>").replace("</p>", "</div>")
    + f"<div class=f>{NON_ARTICLE_TEXT}</div></div>",
    "teasers as articles": f"""<div class=story>{BODY_HTML}</div>
        <div><article><h3><a href=/n>Next</a></h3><p>Read on.</article></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article(layout):
    assert extract_article(LAYOUTS[layout]) == ARTICLE_TEXT


LABELLED_PARAGRAPHS = {name: f"{name}: {FIRST_PARAGRAPH}" for name in "ABCD"}
SPLIT_LAYOUTS = {
    "unclassed": "<div><p>{A}<p>{B}</div><div class=ad>x</div><div><p>{C}<p>{D}</div>",
    "differently classed": "<div class=intro><p>{A}<p>{B}</div><div class=ad>x</div><div class=body><p>{C}<p>{D}</div>",
    "three parts": "<div class=a><p>{A}</div><div class=b><p>{B}<p>{C}</div><div class=c><p>{D}</div>",
    "wrapped": "<div><div><p>{A}<p>{B}</div><aside>x</aside></div><div><div><p>{C}<p>{D}</div><aside>x</aside></div>",
    "nested": "<div><p>{A}<p>{B}<div class=more><p>{C}<p>{D}</div></div>",
    "line breaks": "<div>{A}<br>{B}</div><div class=ad>x</div><div>{C}<br>{D}</div>",
    "divisions": "<div><div>{A}</div><div>{B}</div></div><div><div>{C}</div><div>{D}</div></div>",
    "bare lead": "<div class=lead>{A}</div><div><p>{B}<p>{C}<p>{D}</div>",
    "bare ending": "<div><p>{A}<p>{B}<p>{C}</div><div>{D}</div>",
    "opened by a link": "<div><p>{A}<p>{B}<p>{C}</div><div><a href=/p>Photo</a><p>{D}</div>",
    "one after an advert": "<div><p>{A}<p>{B}<p>{C}</div><div class=ad>x</div><div><p>{D}</div>",
    "loose ending": "<div><p>{A}<p>{B}</div><p>{C}<p>{D}",
}


@pytest.mark.parametrize("split", SPLIT_LAYOUTS)
def test_keeps_all_sections_of_split_article(split):
    article = "<h1>Flood</h1>" + SPLIT_LAYOUTS[split].format(**LABELLED_PARAGRAPHS)
    expected = "\n".join(["Flood", *LABELLED_PARAGRAPHS.values()])
    assert extract_article(f"<body>{article}</body>") == expected
    replies = (
        f"<div class=d><b>reader</b><p>{NON_ARTICLE_TEXT}<p>{NON_ARTICLE_TEXT}</div>"
        * 2
    )
    header = f"<div>{LINKS_HTML}</div><div><p>We use biscuits.</div>"
    footer = f"<div>{replies}</div><div>Imprint</div>"
    assert extract_article(f"<body>{header}{article}{footer}</body>") == expected


def test_keeps_introduction_with_byline():
    page = (
        "<h1>Flood</h1><div class=intro>By staff<p>{A}</div><div class=body>"
        + "<p>{B}" * 5
    )
    assert extract_article(page.format(**LABELLED_PARAGRAPHS)).split("\n") == [
        "Flood",
        "By staff",
        LABELLED_PARAGRAPHS["A"],
        *[LABELLED_PARAGRAPHS["B"]] * 5,
    ]


def test_keeps_headings_and_short_paragraphs_in_later_section():
    page = f"<div>{BODY_HTML}</div><div>{LINKS_HTML}</div><h2>Later</h2><div><h3>Monday</h3><p>{SECOND_PARAGRAPH}<p>{FIRST_PARAGRAPH}<p>No.</div>"
    assert extract_article(page) == "\n".join(
        [ARTICLE_TEXT, "Later", "Monday", SECOND_PARAGRAPH, FIRST_PARAGRAPH, "No."]
    )


def test_decodes_entities_and_normalizes_whitespace_per_block():
    page = """<article><p> A&amp;B&nbsp;&#x1F642;\n<b>bo</b>ld &lt;p&gt; <a href=/>a link</a><br>next<p><i>open
        <li>one<li>two</i> more</ul><blockquote>said</blockquote>rest"""
    assert (
        extract_article(page)
        == "A&B 🙂 bold <p> a link\nnext\nopen\none\ntwo more\nsaid\nrest"
    )


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.array([0, 0, 0, 1.0, 0, 0, 0]), 1)[2:5] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert upper_cluster_mask(np.array([1, 9, 2, 0, 7.0])).tolist() == [
        False,
        True,
        False,
        False,
        True,
    ]
    assert (
        upper_cluster_mask(np.array([3.0, 3.0])).all()
        and upper_cluster_mask(np.array([3.0])).all()
    )


TAGS = [
    "p",
    "a",
    "div",
    "article",
    "main",
    "h1",
    "head",
    "html",
    "body",
    "li",
    "td",
    "tr",
    "svg",
    "nav",
    "br",
    "b",
]
HTML_FUZZ_FRAGMENTS = [
    *map("<{}>".format, TAGS),
    *map("</{}>".format, TAGS),
    "text ",
    "<![x",
    "&#",
    "<",
    "<!--",
]


@given(st.lists(st.sampled_from(HTML_FUZZ_FRAGMENTS)))
@settings(deadline=None, database=None, max_examples=500)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_pages():
    pages = {
        None: "",
        "": "",
        f"<nav>{LINKS_HTML}</nav><footer>{NON_ARTICLE_TEXT}</footer>": "",
        "just text": "just text",
        "<div>" * 20_000 + "deep": "deep",
        "<article>" + "<p><b>again" * 20_000: "\n".join(["again"] * 20_000),
    }
    df = with_conflicting_columns(make_df("html string", *zip([*pages, *pages])))
    assert values(df.select(extract_main_text("html"))) == [*pages.values()] * 2
    assert df.limit(0).select(extract_main_text("html")).isEmpty()

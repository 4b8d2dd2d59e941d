"""Main texts of small pages that show one difficulty each. All pages are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from seasoncast.llm.main_text import extract_main_text, main_text, smooth, threshold

LONG = "The harbour was quiet that morning, and only two of the boats had left before the fog came in from the sea."
OTHER = "Nobody on the pier expected to see the ferry, which had been out of service since the storm of the week before."
MENU = '<nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul></nav>'

PAGES = {
    "marked article": (f"<body>{MENU}<div class='ad'>{LONG}</div><article><h1>Fog</h1><p>{LONG}</p><p>Short.</p><p>{OTHER}</p></article><footer>{OTHER}</footer></body>",
                       ["Fog", LONG, "Short.", OTHER]),
    "plain containers": (f"<div class='top'><a href='/'>Home</a> <a href='/x'>Sports</a></div><div id='text'><h1>Fog</h1><div><p>{LONG}</p><p>So it was.</p><p>{OTHER}</p></div></div>"
                         f"<div class='sidebar'><p>{LONG}</p></div><div class='comments'><p>{OTHER}</p></div>", ["Fog", LONG, "So it was.", OTHER]),
    "unclosed elements": (f"<html><body>{MENU}<article><p><b>{LONG}<br><p>{OTHER}", [LONG, OTHER]),
    "unclosed menu": (f"<body><nav><a href='/'>Home</a><article><p>{LONG}</p></article></body>", [LONG]),
    "wrapper named after its sidebar": (f"<div class='page has-sidebar'><article><p>{LONG}</p></article><aside>{OTHER}</aside></div>", [LONG]),
    "page inside a form": (f"<form id='all'><input name='x'><main><p>{LONG}</p><form><button>Send</button> Your name</form><p>{OTHER}</p></main></form>", [LONG, OTHER]),
    "comments as articles": (f"<article><p>{LONG}</p></article><section id='comments'><article><p>{OTHER}</p></article><article>{LONG}{OTHER[:40]}</article></section>", None),
    "scripts, styles and markup": ("<article><script>if (a < b) { '</p>' }</script><style>p { margin: 0 }</style><p>One<!-- not this --> two</p><noscript>Turn it on</noscript></article>", ["One two"]),
    "character references": ("<article><p>Fish &amp; chips &#8364;5 &eacute;&nbsp;&lt;b&gt;</p></article>", ["Fish & chips €5 é <b>"]),
    "white space and inline elements": ("<article><p>\n  One\t<i>t</i>wo <a href='/x'>three</a>\r\n</p><ul><li>four<li>five</ul></article>", ["One two three", "four", "five"]),
    "advert within": (f"<article><p>{LONG}</p><p class='advert'>Buy now<p>{OTHER}</p></article>", [LONG, OTHER]),
    "only boilerplate": (f"{MENU}<footer>All rights reserved</footer>", []),
    "no markup": ("Just a line", ["Just a line"]),
    "white space only": (" \n ", []),
    "broken": (f"<article><p>{LONG}</p></div></section></p><p>{OTHER}</p><p <", [LONG, OTHER]),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    html, blocks = PAGES[name]
    found = main_text(html)
    if blocks is None:
        assert found == LONG
    else:
        assert found == "\n\n".join(blocks)


def test_smoothing_and_threshold():
    assert np.allclose(smooth(np.full(20, 3.0)), 3)
    bump = smooth(np.eye(1, 21, 10)[0])
    assert bump.argmax() == 10 and np.allclose(bump, bump[::-1])
    assert 2 < threshold(np.array([1, 9, 2, 8, 1.5, 9])) < 8


def test_table_of_pages(spark):
    rows = [(1, "u", PAGES["marked article"][0], "x"), (1, "u", PAGES["marked article"][0], "y"), (2, None, None, "z"), (None, "v", "", None),
            (3, "w", "<article>" + "<p>word</p>" * 200_000 + "</article>", None), (4, "w", "<div>" * 20_000 + LONG + "</p></div>" * 20_000, None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert found.columns == ["page_id", "url", "text"]
    got = sorted((tuple(r) for r in found.collect()), key=repr)
    article = "\n\n".join(PAGES["marked article"][1])
    assert got == sorted([(1, "u", article), (1, "u", article), (2, None, ""), (None, "v", ""), (3, "w", "\n\n".join(["word"] * 200_000)), (4, "w", LONG)], key=repr)
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0

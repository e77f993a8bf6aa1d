"""Main text of made-up pages, and the minimum cut against enumeration."""

from __future__ import annotations

import itertools
import random

from incident_analytics.llm import main_text


def test_cut_is_minimal():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randrange(1, 9)
        costs = [rng.randrange(-6, 7) / 2 for _ in range(n)]
        edges = [{j: rng.randrange(1, 5) / 2 for j in range(i) if rng.random() < 0.5} for i in range(n)]

        def total(kept):
            cut = sum(abs(c) for i, c in enumerate(costs) if (i in kept) != (c > 0))
            return cut + sum(w for i, near in enumerate(edges) for j, w in near.items() if (i in kept) != (j in kept))

        best = min(total(set(k)) for r in range(n + 1) for k in itertools.combinations(range(n), r))
        assert abs(total(main_text.minimum_cut(costs, edges)) - best) < 1e-9


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies, and say so at length here.</div>
<!-- <p>hidden</p> --><article><h1>Fish &amp; chips</h1><p><b>First   para<br>of&#x20;two
lines <a href="x">link</a>.<br><p>x</p><ul><li>one<li>two</ul><div class="ad">Buy now!</div><p>Last.</p></article>
<section id="comments"><p>A reader says that this is a rather long comment on the whole thing.</p></section>
<aside>More</aside><form><label>Mail</label></form><footer>&copy; someone</footer></body></html>"""


def test_pages(spark):
    long = "<p>" + "word " * 200_000
    rows = [(1, "u", PAGE, 1), (2, None, None, 1), (3, "u", "", 1), (4, "u", "plain text that is long enough to be " * 4, 1), (5, "u", long, 1)]
    rows += [(6, "u", "<div><a href=x>a link</a> <a>b link</a></div>", 1), (None, "u", "<article>a < b", 1), rows[0]]
    got = main_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: r.text for r in got}
    assert texts[1] == "Fish & chips\nFirst para of two lines link.\nx\none\ntwo\nLast."
    assert texts[2] == texts[3] == texts[6] == ""
    assert texts[4].startswith("plain text") and len(texts[5]) == 999_999
    assert texts[None] == "a < b"
    assert main_text.extracted(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_names_of_wrappers_do_not_empty_a_page():
    text = "What the page is about, told in a sentence or two. " * 3
    for wrapper in ('class="page with-sidebar"', 'id="site" class="has-nav"', 'id="header"', 'class="widget"'):
        page = f'<div {wrapper}><div class="site-footer">Imprint</div><article><p>{text}</p><div class="ad">Buy!</div></article></div>'
        assert main_text.main_text(page) == text.strip()
    assert main_text.main_text(f'<div class="page with-sidebar"><p>{text}</p></div>') == text.strip()


def test_self_closed_icons_hide_nothing():
    text = "What the page is about, told in a sentence or two."
    for icon in ('<svg class="icon"/>', "<svg/>", "<svg hidden/>", '<svg width=3 class="icon" />'):
        page = f"{icon}<article><p>{text}</p></article><svg class=a/b/><text>drawn</text></svg>"
        assert main_text.main_text(page) == text


SENTENCES = "What the page is about, told in a sentence or two. " * 3


def test_layouts_without_an_article_element_keep_short_blocks():
    body = f"<div><p>{SENTENCES}</p><p>{SENTENCES}</p></div>"
    menu = '<ul class="menu"><li><a href="/">Home</a></li><li>Help</li></ul>'
    foot = '<div class="site-footer"><p>Some imprint that goes on for a while.</p></div>'
    text = SENTENCES.strip()
    for page, wanted in [
        (f'{menu}<div class="title"><h1>Fish and chips</h1></div>{body}{foot}', ["Fish and chips", text, text]),
        (f"{menu}{body}<div><p>It ends here.</p></div>{foot}", [text, text, "It ends here."]),
        (f'{menu}<div id="content"><h2>Fish</h2><p>Fried.</p><p>With chips.</p></div>{foot}', ["Fish", "Fried.", "With chips."]),
        (f'<form id="page">{menu}<h1>Fish</h1>{body}{foot}</form>', ["Fish", text, text]),
        (f'<div class="layout-sidebar">{menu}<h1>Fish</h1>{body}{foot}</div>', ["Fish", text, text]),
    ]:
        assert main_text.main_text(page).split("\n") == wanted


def test_boilerplate_inside_an_article_goes():
    for names in (
        'class="comment-thread"', 'class="newsletter-cta"', 'class="ad-slot"', 'id="user-comments"', 'class="adSlot"', "id=comments",
        'role="complementary"',
    ):
        for inner in ("Short.", SENTENCES * 5, f"<article><p>{SENTENCES}</p></article>"):
            page = f"<article><header><h1>Fish</h1></header><p>{SENTENCES}</p><div {names}><p>{inner}</p><p>{inner}</p></div><p>End</p></article>"
            assert main_text.main_text(page).split("\n") == ["Fish", SENTENCES.strip(), "End"]


def test_text_beside_the_article_goes_but_for_its_title():
    page = f"<body><h1>Fish</h1><div>{SENTENCES}</div><article><p>{SENTENCES * 3}</p></article><section><p>More to read.</p></section>"
    assert main_text.main_text(page).split("\n") == ["Fish", (SENTENCES * 3).strip()]

"""Main text of pages that the test makes up, and the cut against all labellings."""

import itertools
import random

import pytest

from txwarehouse.llm.main_text import extract_main_text, main_text, minimum_cut

PROSE = "This is a sentence of the article that is long enough to be read, and it ends with a full stop."
PAGES = {
    f"<html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>"
    f"<!-- ad --><div class=ad>Buy now.</div><article><h1>A &amp; B</h1><p><b>{PROSE}<br><p>Yes.</p><p>a\n  b&nbsp;c</p></article>"
    "<footer>&copy; site</footer>": f"A & B {PROSE} Yes. a b c",
    f"<body class='has-sidebar'><header>Site</header><div id=content><p>{PROSE}</p><p>Short.</p><form>Mail <input><button>Go</button></form>"
    f"<p>{PROSE}</p></div><div class='cookie-notice'><p>{PROSE}</p></div><section id=comments><p>{PROSE}</p></section>": f"{PROSE} Short. {PROSE}",
    f"<div><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a></div><p>{PROSE}</p><p>{PROSE}</p><p>So be it.</p><p>{PROSE}</p>": f"{PROSE} {PROSE} So be it. {PROSE}",
    f"<article>{PROSE}<aside>Related: that</aside><table><tr><td>x1<td>y1</table><p>cut off &am": f"{PROSE} x1 y1 cut off &am",
    f"<div class='content has-sidebar'><article><p>{PROSE}</p></article><div class=sidebar><p>{PROSE}</p></div></div>": PROSE,
    f"<article class='post category-legal'><p>{PROSE}</p></article>": PROSE,
    f"<div class=has-banner><main id=search-share><p>{PROSE}</p></main></div><aside><article><p>{PROSE}</p></article></aside>": PROSE,
    f"<article><p>{PROSE}</p><div class=comments><article><p>{PROSE}</p></article></div></article>": PROSE,
    f"<main><article><p>{PROSE}</p></article><section class=comments><article><p>{PROSE}</p></article></section></main>": PROSE,
    f"<main><article><p>{PROSE}</p></article><article class='comment byuser'><p>{PROSE}</p></article></main>": PROSE,
    f"<div class='content has-comments'><article><p>{PROSE}</p></article></div>": PROSE,
    f"<article><h2 class='share-price'>Prices</h2><p class=notice-period>{PROSE}</p><p class=ad>{PROSE}</p></article>": f"Prices {PROSE}",
    f"<article><p>{PROSE} <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math></p></article>": f"{PROSE} x=1",
    "": "", None: "", "<p> </p><script>x": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_pages(html):
    assert main_text(html) == PAGES[html]


def test_minimum_cut_has_the_lowest_cost():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randint(1, 8)
        evidence = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 1.5)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.4]

        def cost(kept):
            alone = sum(max(0, e) if not k else max(0, -e) for e, k in zip(evidence, kept))
            return alone + sum(w for a, b, w in edges if kept[a] != kept[b])

        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(minimum_cut(evidence, edges)) == pytest.approx(best)


def test_a_very_long_page():
    page = "<article>" + f"<p>{PROSE}</p>" * 5000 + "</article><nav>" + "<li><a>x</a></li>" * 5000
    assert main_text(page) == " ".join([PROSE] * 5000)


def test_table(spark):
    rows = [(i, "u", html, "mine") for i, html in enumerate(PAGES)] + [(None, None, "<p>x", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r for r in extract_main_text(df).collect()}
    assert [got[i]["text"] for i in range(len(PAGES))] == list(PAGES.values())
    assert all(r["n_chars"] == len(r["text"]) for r in got.values()) and None in got
    assert extract_main_text(df.limit(0)).collect() == []

"""Main texts of small pages of different make."""

import pytest

from tablescope.llm.main_text import extracted, main_text

# All pages here are made up for the test.
PAGES = {
    "marked article": (
        """<html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">No</a>
        </ul></nav><div class="ad">No, no, no.</div><article><header><h1>Head</h1></header><p><b>One &amp; two.<br><p>Three
        <i>four</i>.</p><form><p>No</p></form><section id="comments"><p>No, no, no, no, no.</p></section></article>
        <article class="comment"><p>No.</p></article><footer>&copy; No</footer></body></html>""",
        "Head\nOne & two.\nThree four."),
    "unmarked article": (
        """<body class="has-sidebar"><div id="menu-top"><a href="a">No</a></div><div><a href="b">No</a> <a href="c">No no</a></div>
        <div><h1>Head</h1><p>A paragraph, with commas, of some length.</p><p>Short.</p></div><p>Beside it.</p><div>No</div>""",
        "Head\nA paragraph, with commas, of some length.\nShort.\nBeside it."),
    "text right in a box": ("<div>Some words,<br/>more words</div><div><a href='x'>No</a></div>", "Some words, more words"),
    "cut within a tag": ("<main><p>Kept <b", "Kept"),
    "signs that open no tag": ("<p>a < b &lt; 3 &bogus; &#65;", "a < b < 3 &bogus; A"),
    "no article": ("<footer>No</footer><nav>No</nav>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, want = PAGES[name]
    assert main_text(html) == want


def test_long_and_deep_pages_are_read_whole():
    long = "<article>" + "".join(f"<p>Line {i}</p>" for i in range(30_000))
    assert main_text(long) == "\n".join(f"Line {i}" for i in range(30_000))
    assert main_text("<div>" * 50_000 + "deep" + "</div>" * 50_000) == "deep"


def test_every_row_gives_one(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x", "old"), (1, "u", "<p>x", "old"), (None, None, None, None)],
                                  "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extracted(pages).collect()), key=str)
    assert got == [(1, "u", "x"), (1, "u", "x"), (None, None, "")]
    assert extracted(pages.limit(0)).count() == 0

import pytest

from cinerank.llm.main_text import extracted_pages, main_text

# All pages are made up for these tests.
STORY = "<p>The harbour was built in three stages, each paid for by the ships that used the one before.</p><p>Short end.</p>"
LINES = "The harbour was built in three stages, each paid for by the ships that used the one before.\nShort end."
MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>Contact us</a></li></ul>"


@pytest.mark.parametrize(
    "html",
    [
        f"<body><nav>{MENU}</nav><article>{STORY}</article><footer>All rights reserved, 2024.</footer></body>",
        f"<body>{MENU}<div class='content'>{STORY}</div><div id=sidebar><p>Read what other people like to read these days, too.</p></div></body>",
        f"<body><form action=/ method=post><main>{STORY}</main><input name=q></form></body>",
        f"<div class='cookie-notice'>We use cookies to keep this page running for all of its many readers.</div><article>{STORY}"
        "<section id='comments'><article><p>I walked there last summer with my brother and it was a very fine long day.</p></article></section></article>",
        f"<article><div class=adBox>Buy now</div>{STORY}<aside>About us</aside><script>if (a < b) write('<p>no</p>')</script></article>",
        f"<body class='has-sidebar'><header><h1>The Daily</h1></header><div>{STORY}</div><div>Imprint</div>",
        f"<style>p {{ margin: 0 }}</style>{STORY}",
    ],
)
def test_only_the_article_is_kept(html):
    assert main_text(html) == LINES


def test_blocks_spaces_and_references():
    html = "<article><header><h1>A &amp; B</h1></header><p>one\n  <b>t</b>wo<br>three&nbsp;four<p>five<ul><li>six<li>seven</ul>eight</article>"
    assert main_text(html) == "A & B\none two three four\nfive\nsix\nseven\neight"


def test_sections_beside_the_core_belong_to_the_article():
    part = "<p>" + "A sentence of the usual length stands here. " * 4 + "</p>"
    text = main_text(f"<body><div><h2>One</h2><section>{part * 3}</section><h2>Two</h2><section>{part * 2}</section></div><div>{MENU}</div></body>")
    assert len(text.split("\n")) == 7 and "Home" not in text


@pytest.mark.parametrize("html", [None, "", "   ", "<nav><a href=/>Home</a></nav>", "<!-- open", "</p></div>", "<script>"])
def test_pages_without_an_article_are_empty(html):
    assert main_text(html) == ""


def test_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + "text" + "</div>" * 20_000) == "text"
    assert len(main_text("<p>" + "word " * 400_000 + "</p>")) == 5 * 400_000 - 1


def test_every_row_gives_a_row(spark):
    rows = [(1, "u", f"<article>{STORY}</article>", "x"), (1, "u", f"<article>{STORY}</article>", "x"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(map(tuple, extracted_pages(pages).collect()), key=str)
    assert found == [(1, "u", LINES, len(LINES))] * 2 + [(None, None, "", 0)]
    assert extracted_pages(pages.limit(0)).count() == 0

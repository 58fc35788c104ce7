"""Main text extraction on made-up pages, and on the test pages against their article element."""

import html
import re

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tripstar.llm import queries
from tripstar.llm.html_text import extracted_text, main_text, text_blocks, train_tree

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>"</p>"</script></head><body>
<header><a href="/">Site name</a></header><nav><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for you and for us.</div>
<article><header><h1>A &amp; B</h1></header><p>First&nbsp;paragraph with <b>bo</b>ld\n text<br>and a <a href=3>link</a>.
<p>To.</p><!-- <p>not shown</p> --><form><label>Mail</label><input name=m><button>Send this form now</button></form>
<blockquote>Quoted &lt;p&gt; words &#233;.</blockquote><div class="share">Share this</div></article>
<aside class="sidebar">Ten other things that you should read as soon as you can.</aside>
<section id="comments"><p>This made-up comment is quite long and has no links at all, like prose.</p></section>
<footer>&copy; site</footer></body></html>"""


@pytest.fixture(scope="module")
def tree(spark):
    return train_tree(spark)


def test_made_up_page(tree):
    assert main_text(PAGE, tree) == "A & B First paragraph with bold text and a link. To. Quoted <p> words é."


def test_page_without_article_element(tree):
    prose = "A long paragraph that tells a story, with many words and not a single link in all of it. " * 2
    page = f"<div><a href=1>Home</a></div><div><a href=2>About us</a></div><div>{prose}</div><div>{prose}</div><div>{prose}</div><div><a href=4>Imprint</a></div>"
    assert main_text(page, tree) == " ".join([prose.strip()] * 3)


def test_paragraphs_with_inline_links_stay(tree):
    prose = "A paragraph of a story that names <a href=5>another page</a> or two, as most articles on the web do."
    page = f"<div><a href=1>Home</a></div><div><a href=2>About us</a></div><p>{prose}<p>{prose}<p>{prose}</p><div><a href=3>More from this site</a></div><div><a href=4>Imprint</a></div>"
    assert main_text(page, tree) == " ".join([re.sub("<[^>]*>", "", prose)] * 3)


PROSE = "A long paragraph that tells a story, with many words and not a single link in all of it. " * 3
MENU = "<div><a href=1>Home</a></div><div><a href=2>About us</a></div>"
ORDINARY = f"{MENU}<h1>How the story of this long day began</h1><p>{PROSE}</p><p>{PROSE}</p><p>{PROSE}</p><div class=footer>All rights reserved by the site</div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<body><form id=form1 action=/>{ORDINARY}</form></body>",
        f"<body class='has-sidebar single-post'>{ORDINARY}</body>",
        f"<body><div class='page sidebar-left'>{ORDINARY}</div></body>",
        f"<body><div id=main-menu><a href=3>News</a> <a href=4>Sport</a></div>{ORDINARY}</body>",
        f"<body><nav class=main-nav><a href=3>News</a></nav><form>{ORDINARY}</form><div class=site-footer>Imprint and terms</div></body>",
        f"<body>{ORDINARY}<div class=comments-area>{'<p>This made-up comment is quite long and has no links, like prose.</p>' * 40}</div></body>",
    ],
)
def test_wrappers_and_menus_do_not_hide_the_article(tree, page):
    found = main_text(page, tree)
    assert found.count(PROSE.strip()) == 3 and not re.search("Home|News|rights|Imprint|comment", found)


BLOG = f"""<body class="single"><div id=page class=site><header class=site-header><a href=/>My notes</a></header>
<nav><ul><li><a href=1>Home</a><li><a href=2>About</a></ul></nav>
<div class=entry-content-wrap><header class="entry-header"><h1 class=entry-title>Council votes for bridge</h1></header>
<p>{PROSE}</p><h2>What comes next</h2><p>{PROSE}</p>
<ol class=commentlist><li><p>This made-up comment has no links and reads like prose, as most comments do.</p><li><p>Another made-up comment that agrees with it at length, without any link.</p></ol></div>
<footer class=site-footer>Proudly made by hand</footer></div></body>"""
NEWS = f"""<body><nav><a href=1>World</a> <a href=2>Sport</a></nav><article><h1>Council votes for bridge</h1><p>{PROSE}</p><p>{PROSE}</p></article>
<aside><a href=3>Most read</a></aside></body>"""
ENCYCLOPEDIA = f"""<body><div id=mw-navigation class=navigation><a href=1>Main page</a></div><main id=content><h1>Bridge</h1><p>{PROSE}</p>
<div id=toc class=toc><h2>Contents</h2><ul><li><a href=#a>History</a><li><a href=#b>Kinds of bridges</a></ul></div>
<h2>History</h2><p>{PROSE}</p><h2>Kinds</h2><p>{PROSE}</p></main><footer><a href=4>Imprint</a></footer></body>"""


@pytest.mark.parametrize(
    "page, parts",
    [
        (BLOG, ["Council votes for bridge", PROSE, "What comes next", PROSE]),
        (BLOG.replace("header class=\"entry-header\"", "div class=article-header").replace("</h1></header>", "</h1></div>"), ["Council votes for bridge", PROSE, "What comes next", PROSE]),
        (NEWS, ["Council votes for bridge", PROSE, PROSE]),
        (ENCYCLOPEDIA, ["Bridge", PROSE, "History", PROSE, "Kinds", PROSE]),
    ],
)
def test_titles_stay_and_comments_go(tree, page, parts):
    assert main_text(page, tree) == " ".join(p.strip() for p in parts)


def test_article_outside_the_only_main_element(tree):
    page = f"{MENU}<article><a href=5>Also new today</a></article><div>{PROSE}</div><div>{PROSE}</div><div>{PROSE}</div><footer>All rights reserved</footer>"
    assert main_text(page, tree) == " ".join([PROSE.strip()] * 3)


def test_formulas_and_drawings_stay_in_the_text(tree):
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>\\frac</annotation></semantics></math>"
    drawing = "<svg><title>not shown</title><path d=''/><text>Fig</text><text>one</text></svg> <object data=x>table two</object>"
    page = f"<article><p>The energy {formula} of the body, see {drawing}.</p><p>Next paragraph.</p></article>"
    assert main_text(page, tree) == "The energy E = 1 2 of the body, see Fig one table two. Next paragraph."


@pytest.mark.parametrize("tag", ["math", "svg", "object", "template", "title", "video", "select"])
def test_unclosed_element_does_not_end_the_page(tag):
    blocks = text_blocks(f"<article><p>First <{tag}></p><p>Second part.</p></article><footer>Third</footer>")
    assert [b[0] for b in blocks][-2:] == ["Second part.", "Third"]


def test_odd_pages(spark, tree):
    pages = [None, "", "<p>", "<!-- open", "<script>x", "a < b", "<p class='a>b'>c</p>", "<article>" + "<p>word &amp; word" * 50000]
    found = spark.createDataFrame([(p, 1) for p in pages], "html string, text int").coalesce(1).select(extracted_text(F.col("html"), tree)).collect()
    assert [x[0] for x in found[:5]] == [""] * 5 and len(found[7][0]) == 50000 * 12 - 1
    assert [b[0] for b in text_blocks("a < b")] == ["a < b"] and [b[0] for b in text_blocks(pages[6])] == ["c"]


def test_every_test_page_gives_its_article(spark):
    pages = {x.page_id: x.html for x in spark.read.parquet(data_dir("sf0.01") + "/pages.parquet").collect()}
    for x in queries.page_texts(spark, data_dir("sf0.01")).collect():
        article = re.search("<article>(.*)</article>", pages[x.page_id], re.S)[1]
        article = re.sub("</?b>", "", article)
        assert x.text == " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split()) and x.n_chars == len(x.text)

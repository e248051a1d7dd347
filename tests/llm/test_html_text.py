"""Main text of pages made up here."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaywise.llm.html_text import main_text, with_main_text

LONG = "The crane lifts one more container from the ship and sets it down on the quay. " * 3
PAGE = f"""<!DOCTYPE html><html><head><title>Cranes</title><style>p{{margin:0}}</style><script>var t="</p><p>no";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><div class="ad big">Buy cranes now. {LONG}</div>
<div id="cookie-notice">We use cookies.</div><article><header><h1>Cranes &amp; ships</h1></header><p><b>{LONG}<br>&copy; next&nbsp; line<p>Short.</p>
<aside>Aside {LONG}</aside><form><p>Your mail</p><input name="m"></form><p>Last  one.</p><section class="comments"><p>First! {LONG}</p></section></article>
<div class="sidebar"><p>Also read</p></div><footer>&copy; us</footer></body></html>"""


def test_article_without_the_rest():
    long = " ".join(LONG.split())
    assert main_text(PAGE) == f"Cranes & ships\n\n{long} © next line\n\nShort.\n\nLast one."


def test_regions_are_told_by_their_text_where_tags_say_nothing():
    links = "".join(f"<a href='/{k}'>word{k}</a> " for k in range(30))
    page = f"<body><div>{links}</div><div>{links}</div><div><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></div><div>{links}</div></body>"
    assert main_text(page) == "\n\n".join([LONG.strip(), "Yes.", LONG.strip()])


def test_names_that_only_contain_a_word_for_other_text():
    page = f"""<article><div class="article-header"><h1>Cranes</h1></div><p>{LONG}</p><h2 id="side-effects">Side effects</h2>
<h2 id="related">Related</h2><section id="related-work"><p>Older cranes.</p></section><div class="related">Also read</div></article>"""
    assert main_text(page) == "\n\n".join(["Cranes", LONG.strip(), "Side effects", "Related", "Older cranes."])


def test_a_new_block_ends_a_notice_with_an_unclosed_tag():
    page = f"<article><p class='notice'><b>Note<p>{LONG}</p><ul><li class='ad'><i>Buy<li>One<li><p>Two</ul><table><tr><td class='ad'><b>Buy<td>Three</table></article>"
    assert main_text(page) == "\n\n".join([LONG.strip(), "One", "Two", "Three"])


def test_short_blocks_between_long_ones_stay():
    menu = "<div>Menu <a href='/a'>Cranes and ships</a> <a href='/b'>Quays</a></div>"
    cells = "".join(f"<tr><td>{k}</td><td>{k} t</td></tr>" for k in range(10))
    page = f"<body>{menu}<div><p>{LONG}</p></div><div><p>Yes.</p></div>{menu}<div><p>{LONG}</p></div><table>{cells}</table><section>{LONG}</section></body>"
    values = [v for k in range(10) for v in (f"{k}", f"{k} t")]
    assert main_text(page) == "\n\n".join([LONG.strip(), "Yes.", LONG.strip(), *values, LONG.strip()])


def test_comments_adverts_and_stories_around_an_article():
    article = f"<article class='post social has-comments'><h1>Cranes</h1><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></article>"
    others = [
        f"<article class='comment'><p>First! {LONG}</p></article>",
        f"<div class='user-comments'><p>{LONG}</p></div>",
        f"<div class='google-ad'><p>{LONG}</p></div>",
        f"<div><h3>Another story</h3><p>{LONG}</p></div>",
    ]
    for other in others:
        assert main_text(f"<body>{article}{other}</body>") == "\n\n".join(["Cranes", LONG.strip(), "Yes.", LONG.strip()])


def test_text_density_tells_a_menu_in_an_article_from_linked_words():
    menu = "".join(f"<li><a href='/{k}'>Quay {k}</a></li>" for k in range(12))
    page = f"<article><p>{LONG}</p><p><a href='/s'>Source</a></p><p><a href='/t'>Table</a></p><p>{LONG}</p><p>The end.</p><p>Thanks.</p><p>See you.</p><ul>{menu}</ul></article>"
    assert main_text(page) == "\n\n".join([LONG.strip(), "Source", "Table", LONG.strip(), "The end.", "Thanks.", "See you."])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=5), st.sampled_from(["<p>", "</p>", "<div class='ad'>", "</div>", "<![", "<!--", "-->", "<!", "</", "&#x110000;", "&amp", "<li>", "<script>", "<br/>", "<a"]))).map("".join))
def test_any_markup_gives_a_text(html):
    assert isinstance(main_text(html), str)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "plain words"), (3, "plain words"), (None, PAGE), (4, f"<p>{'word ' * 200_000}</p>"), (5, "<nav>menu</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit(0))
    found = with_main_text(pages).collect()
    assert sorted((r.page_id or 0, len(r.text)) for r in found) == [(0, len(main_text(PAGE))), (1, 0), (2, 0), (3, 11), (3, 11), (4, 999_999), (5, 0)]
    assert with_main_text(pages.limit(0)).count() == 0

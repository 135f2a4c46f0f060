"""Main text of small made-up pages."""

import pytest
from corpus import by_id

from clickpaths.llm.page_text import extract_main_text, main_text

ARTICLE = "<h1>A &amp; B</h1><p>First <b>bold</b>\n  text &lt;here&gt; with words enough to count<br>and more.<p>Second one, unclosed &copy; 2020."
TEXT = "A & B\n\nFirst bold text <here> with words enough to count and more.\n\nSecond one, unclosed © 2020."


def test_article_among_clutter():
    page = f"""<!DOCTYPE html><html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body>
    <header><h2>Site</h2></header><nav><a href="/">Home</a></nav><div class="ad">Buy now, a long advert text that has no links at all.</div>
    <article>{ARTICLE}<form>Sign up</form><!-- <p>x</p> --><div id="comments"><p>I disagree, says a reader at length.</p></div></article>
    <aside>More</aside><footer>End</footer></body></html>"""
    assert main_text(page) == TEXT


def test_article_without_its_own_tag():
    links = "".join(f'<li><a href="/{i}">Link number {i}</a>' for i in range(30))
    page = f"<body><div><ul>{links}</ul></div><div><div>{ARTICLE}<p>{'Long closing text. ' * 20}</div></div><div><a href=x>about us</a></div>"
    assert main_text(page) == f"{TEXT}\n\n{('Long closing text. ' * 20).strip()}"


COMMENTS = ['<div id="comments">{}</div>', '<ol class="comment-list">{}</ol>', '<section class="wide disqus-thread">{}</section>']


@pytest.mark.parametrize("count", [1, 5, 8, 12, 30, 300])
@pytest.mark.parametrize("thread", COMMENTS)
def test_comments_never_replace_the_article(thread, count):
    # Comments made up for the test; together they are much longer than the article.
    comments = thread.format("".join(f'<div class="entry"><b>Reader {i}</b><p>{"I think that this is not quite right. " * 4}</p></div>' for i in range(count)))
    assert main_text(f"<body><article>{ARTICLE}</article>{comments}</body>") == TEXT
    assert main_text(f"<body><article>{ARTICLE}{comments}</article></body>") == TEXT
    assert main_text(f"<body><div><div>{ARTICLE}</div>{comments}</div></body>") == TEXT
    articles = comments.replace('<div class="entry">', "<article>").replace("</p></div>", "</p></article>")
    assert main_text(f"<body><div>{ARTICLE}</div>{articles}</body>") == TEXT


@pytest.mark.parametrize("advert", ['<div class="ad">{}</div>', '<div class="sponsored-post">{}</div>', '<div id="AdSlot">{}</div>'])
def test_long_adverts_beside_one_sentence(advert):
    advert = advert.format("<p>Buy two of these and get another one for free.</p>" * 12)
    assert main_text(f"<body><article><p>One short sentence.</p>{advert}</article></body>") == "One short sentence."
    assert main_text(f"<body><article><p>One short sentence.</p></article>{advert}</body>") == "One short sentence."


def test_the_only_article_stays_whatever_its_wrapper_is_called():
    for name in ("promo", "sidebar-page", "social site"):
        clutter = '<div class="ad"><p>Buy two of these and get another one for free.</p></div>'
        assert main_text(f'<body><div class="{name}"><article>{ARTICLE}</article>{clutter}</div>{clutter}<p>© 2020</p></body>') == TEXT
        assert main_text(f'<body><div class="{name}"><div>{ARTICLE}</div><nav>Home</nav></div></body>') == TEXT


@pytest.mark.parametrize("wrapper", ['<form action="/page.aspx">{}</form>', '<div class="content has-sidebar">{}</div>',
                                     '<div class="content-sidebar-wrap"><main>{}</main></div>'])
def test_article_in_a_wrapper_named_like_clutter(wrapper):
    clutter = '<div class="sidebar"><p>Short words.</p></div>'
    assert main_text(f"<body><nav><a href=/>Home</a></nav>{wrapper.format(ARTICLE + clutter)}</body>") == TEXT


def test_clutter_beside_a_shorter_article():
    advert = f'<div class="ad">{"Buy now. " * 20}</div>'
    comments = f'<div id="comments"><article class="comment">{"I disagree. " * 4}</article></div>'
    assert main_text(f"<body>{advert}<article><p>Only a few words.</p></article>{comments}</body>") == "Only a few words."


@pytest.mark.parametrize("icon", ['<svg class="icon" viewBox="0 0 8 8"/>', "<svg/>", '<svg viewBox="0 0 8 8"><path d="M0 0">',
                                  "<svg><title>Icon</title><text>Icon</text><foreignObject><p>Icon</p></foreignObject></svg>"])
@pytest.mark.parametrize("later", ["", "<svg><path d='M0 0'/></svg>"])
def test_text_after_an_icon(icon, later):
    assert main_text(f"<body>{icon}<article>{icon}{ARTICLE}{later}</article></body>") == TEXT


def test_list_items_and_cells_are_blocks():
    assert main_text("<article><ul><li>one<li>two</ul><table><tr><td>a<td>b</table>tail</article>") == "one\n\ntwo\n\na\n\nb\n\ntail"


def test_odd_pages(spark):
    pages = [None, "", "plain text", "<", "<p", "</p></p>", "<div " * 20_000, "<p title='a>b'>x</p>", '<p title="a>y</p>', "<b>" * 5000 + "deep",
             "<script>never closed", "<a href='" * 20_000, "<!-- open"]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string").selectExpr("*", "'taken' AS text", "'taken' AS doc_id")
    found = by_id(extract_main_text(df))
    texts = [found[i].text for i in range(len(pages))]
    assert texts[:3] == ["", "", "plain text"] and texts[7] == "x" and texts[9] == "deep" and texts[10] == texts[12] == ""
    assert all(found[i].n_chars == len(texts[i]) for i in range(len(pages)))
    assert extract_main_text(df.limit(0)).count() == 0

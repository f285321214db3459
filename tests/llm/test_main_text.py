"""Main text of pages made up for the tests."""

import pytest

from arrcraft.llm.main_text import extract, main_text

SENTENCE = "The ferry left the harbour late, and nobody on the quay seemed to mind. "
STORY = "".join(f"<p>{SENTENCE * n}</p>" for n in (2, 3, 1, 4))
STORY_TEXT = "\n".join((SENTENCE * n).strip() for n in (2, 3, 1, 4))
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Harbour news {i}</a></li>' for i in range(9)) + "</ul>"


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("Plain words", "Plain words"),
    (f"<body><nav>{MENU}</nav><article><h1>Late</h1>{STORY}</article><footer>&copy; Us</footer>", f"Late\n{STORY_TEXT}"),
    # Without an article element, menus are known by their links and stray lines by their distance.
    (f"<div>{MENU}</div><h1>Late</h1>{STORY}<div>{MENU}</div><div>Us, 2020</div>", f"Late\n{STORY_TEXT}"),
    (f'<div class="cookie-notice">{SENTENCE}</div>{STORY}<div id="comments"><p>{SENTENCE * 9}</p></div>', STORY_TEXT),
    (f"<header>{SENTENCE}</header>{STORY}<aside>{SENTENCE}</aside><form>{SENTENCE}<input></form>", STORY_TEXT),
    (f"<article><header><h1>Late</h1></header>{STORY}<p>End.</p><footer>By us</footer></article>", f"Late\n{STORY_TEXT}\nEnd."),
    ("<article><p>a&amp;b &lt;i&gt;&nbsp;c<br>d<p>e <b>f\n\t g</b></article>", "a&b <i> c d\ne f g"),
    ('<script>var t="</p>";</script><style>p{}</style><p title="a > b">One<!-- <p>no</p> --> line', "One line"),
    ("<nav><p>Only a menu</p></nav>", ""),
    ("<p>x < y and <unclosed", "x < y and"),
])
def test_only_the_article_is_kept(html, text):
    assert main_text(html) == text


def test_long_and_broken_pages_take_one_pass():
    many = 200_000
    assert main_text("<p><b>a" * many) == "\n".join("a" * many)
    assert main_text("<div>" * many + "deep" + "</i>" * many) == "deep"
    assert main_text('<a href="' * many) == ""


def test_every_page_keeps_its_row_and_columns(spark):
    pages = spark.createDataFrame(
        [(1, "u", None, "old"), (1, "u", None, "old"), (None, None, "", "old"), (2, "u", "<p>New", "old")],
        "page_id long, url string, html string, text string")
    rows = extract(pages).collect()
    assert sorted((str(r["page_id"]), r["text"]) for r in rows) == [("1", ""), ("1", ""), ("2", "New"), ("None", "")]
    assert extract(pages).columns == pages.columns and extract(pages.limit(0)).isEmpty()

"""Main text of pages whose authors left out optional tags or used telling class names."""

import itertools
import random

import pytest

from somnus.llm.html_text import page_blocks


def text_of(page):
    return " ".join(text for text, _ in page_blocks(page))


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>T</title><p>Main text here</p></html>", "Main text here"),
    ("<html><head><title>T</title><article>Main text here</article></html>", "Main text here"),
    ("<title>T</title><p>Main text", "Main text"),
    ("<head><title>a <b> c</title><meta charset=utf-8>Main <i>text</i>", "Main text"),
    ("<head><noscript><img src=x>pixel</noscript><link rel=x><b>Main</b> text", "Main text"),
    ("<head><title>T</title></head>", ""),
    ("<head>  <script>if (a < b) { '<p>' }</script>\n<br>Main", "Main"),
    ("<p>One<svg><title/><path/></svg> two</p><p>three", "One two three"),
    ("<form id=page><div>Log in</div><article>Main</article></form>", "Main"),
])
def test_optional_tags(page, text):
    assert text_of(page) == text


@pytest.mark.parametrize("element, stays", [
    ('<div class="related-work">x</div>', True), ('<table class="widget"><tr><td>x</table>', True), ('<section id="comment-syntax">x</section>', True),
    ('<h2 class="menu">x</h2>', True), ('<div class="related-links">x</div>', False), ('<div class="post-end ad_box">x</div>', False),
    ('<article class="comment">x</article>', False), ('<ul class="share">x</ul>', False), ("<nav>x</nav>", False), ("<div hidden>x</div>", False),
])
def test_class_names_within_an_article(element, stays):
    assert text_of(f"<article>before {element} after</article>") == ("before x after" if stays else "before after")


def test_pages_built_with_and_without_each_optional_tag():
    """The expected text is known from how each page is put together."""
    rng = random.Random(3)
    for html, head, head_end, body, p_end, article in itertools.product((True, False), repeat=6):
        paragraphs = [" ".join(f"w{rng.randrange(999)}" for _ in range(rng.randint(1, 6))) for _ in range(4)]
        main = "".join(f"<p>{p}" + "</p>\n" * p_end for p in paragraphs)
        page = "".join(["<!DOCTYPE html>", "<html lang=en>" * html, "<head>" * head, "<meta charset=utf-8><title>Not text</title><style>p{}</style>",
                        "</head>" * (head and head_end), "<body class=x>" * body, "<nav><ul><li>Home<li>News</ul></nav>",
                        f"<article>{main}</article>" if article else f"<div>{main}</div>", "<footer>me</footer>", "</body>" * body, "</html>" * html])
        assert text_of(page) == " ".join(paragraphs), page

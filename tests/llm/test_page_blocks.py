"""Blocks of single pages: what markup marks as boilerplate, and what it does not. All pages are made up for the tests."""

import time

import pytest

from feedreel.llm.main_text import MARKED, blocks


def kept(html: str) -> str:
    return " ".join(text for zone, text in blocks(html) if zone != MARKED)


@pytest.mark.parametrize(
    "html, text",
    [
        ('<article><h2 class="section-header">Costs</h2><p class="social">On social life</p></article>', "Costs On social life"),
        ('<article><div class="article-header"><h1>Title</h1></div><p>Text</p></article>', "Title Text"),
        ("<article><p>One <svg/> two</p><p>Three</p></article>", "One two Three"),
        ("<article><p>One <svg><text>icon</text></svg> two</p></article>", "One two"),
        ("<nav>Home<article><p>First</p></article><nav>More</nav><article>Second</article>", "First Second"),
        ("<article>First<aside>Note</article><article>Second</article>", "First Second"),
        ("<article>First<aside>Note<article>Teaser</article></aside> end</article>", "First end"),
        ('<article>Text<ol class="commentlist"><li>Nice<li>Bad</ol></article>', "Text"),
        ('<article><p class="ad">Buy<p>Text<p>More</article>', "Text More"),
        ('<article><ul><li class="promo">Buy<li>Keep</ul>Text</article>', "Keep Text"),
        ('<div class="site-header">Logo</div><article>Text<div class="share">Share</div></article>', "Text"),
        ('<article>Text</article><section class="comments"><article>Reader</article></section>', "Text"),
        ("", ""),
        ("a < b & c", "a < b & c"),
    ],
)
def test_blocks_that_stay(html, text):
    assert kept(html) == text


def test_many_unclosed_elements_are_read_once():
    start = time.monotonic()
    assert kept("<nav>Menu<svg><article>Text</article>" * 20_000).count("Text") == 20_000
    assert time.monotonic() - start < 20

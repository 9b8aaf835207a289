"""Class names and wrappers of ordinary pages don't hide the article; real boilerplate goes."""

from __future__ import annotations

import pytest

from clickcvr.llm import main_text

ARTICLE = ("<h1>A title of the page</h1><p>The first paragraph tells what happened, at some length "
           "and in whole sentences.</p><p>The second one tells why.</p>")
TEXT = ("A title of the page The first paragraph tells what happened, at some length and in whole "
        "sentences. The second one tells why.")
REST = '<div class="{}"><a href="/">Home</a> <a href="/a">About us</a></div>'


@pytest.mark.parametrize("wrapper", [
    '<div class="overflow-hidden">', '<div class="no-sidebar">', '<div class="ad-free">',
    '<div class="layout has-sidebar wide">', '<div aria-hidden="false">', '<div class=hidden-lines>',
    '<form action="/page" method="post">', '<div data-note="not hidden">', '<div class="withSidebar">'])
@pytest.mark.parametrize("inner", ["<div>{}</div>", "<article>{}</article>",
                                   '<article class="overflow-hidden">{}</article>'])
def test_article_is_kept(wrapper, inner):
    tag = wrapper[1:].split()[0]
    page = f"<body>{REST.format('top-menu')}{wrapper}{inner.format(ARTICLE)}</{tag}></body>"
    assert main_text.main_text(page) == TEXT


@pytest.mark.parametrize("extra", [
    "<div hidden>Not to be seen by anyone.</div>", "<div aria-hidden='true'>Not to be seen.</div>",
    '<div style="color:red; display: none">Not to be seen.</div>', '<div class="siteFooter">Legal</div>',
    '<form><label>Your name</label><input name="hidden"></form>', '<div class="main-nav">Home</div>'])
def test_boilerplate_goes(extra):
    assert main_text.main_text(f"<body><article>{ARTICLE}</article>{extra}</body>") == TEXT


def test_ids_and_empty_tables(spark):
    large = 1152921504606846977
    schema = "page_id long, url string, html string, text string"
    rows = [(large, "a", f"<article>{ARTICLE}", None), (None, "b", None, None)] * 2
    got = main_text.extract(spark.createDataFrame(rows, schema).coalesce(1)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(large, "a", TEXT, len(TEXT)), (None, "b", "", 0)] * 2, key=str)
    assert main_text.extract(spark.createDataFrame([], schema)).count() == 0

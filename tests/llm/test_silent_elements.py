"""Elements without text of their own don't take the article with them."""

from __future__ import annotations

import pytest

from clickcvr.llm import main_text

ARTICLE = "<article><p>First line of it.</p><p>Second line.</p></article>"


@pytest.mark.parametrize("before", [
    '<svg class="icon"/>', "<svg><path/><svg/></svg>", "<button>", "<select>", "<object>",
    "<canvas>", "<iframe>", "<button>Go</button>", "<script>'<button>'</script>"])
@pytest.mark.parametrize("after", [
    "", "<svg></svg><button>Go</button><select></select><object></object><canvas></canvas>"])
def test_article_is_read(before, after):
    page = f"<body><div>{before}</div>{ARTICLE}{after}"
    assert main_text.main_text(page) == "First line of it. Second line."


def test_raw_text_runs_to_the_end():
    assert main_text.main_text(ARTICLE + "<script>var a = '<p>no text</p>'") == (
        "First line of it. Second line.")

"""What neighbours do to the label of a block; the pages are made up for the test."""

import pytest

from citylink.llm import html_text

PROSE = "The river rose in the night, and by the morning the mill stood still and the road was gone."


def alone(blocks):
    """Labels that the blocks would get without neighbours."""
    marked = any(b.node.stance > 0 for b in blocks)
    return [html_text.leaning(b, marked) > 0 for b in blocks]


def test_a_linked_paragraph_stays_between_paragraphs_of_text():
    page = f"<div><p>{PROSE * 3}</p><p><a href=x>What the miller said.</a></p><p>{PROSE * 3}</p></div>"
    blocks = html_text.blocks_of(page)
    assert alone(blocks) == [True, False, True] and html_text.label(blocks) == [True] * 3


def test_linked_paragraphs_alone_go():
    assert html_text.main_text("<div>" + "<p><a href=x>One more story</a></p>" * 5 + "</div>") == ""


@pytest.mark.parametrize("name", ["ad", "tags", "newsletter"])
def test_short_text_stays_between_boilerplate(name):
    page = f'<div class="{name}">News</div><p>It rained.</p><div class="{name}">More news</div>'
    assert html_text.main_text(page) == "It rained."


def test_words_with_another_meaning_condemn_no_text():
    page = '<div class="tags">News</div><p>The story begins here and goes on.</p><div class="share-price">Shares rose 3%.</div>'
    assert html_text.main_text(page) == "The story begins here and goes on. Shares rose 3%."

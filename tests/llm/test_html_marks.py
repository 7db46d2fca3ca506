"""Which attributes make an element furniture; all pages are made up for the tests."""

import pytest

from fleetlens.llm.html_text import main_text

FIRST = "The first paragraph of the story is long enough to be read as prose by anyone who reads it."
SECOND = "The second paragraph goes on about the same thing and is about as long as the first one was."
EXTRA = "This text is no part of the story, although it is written in whole sentences of the usual length."


def page(extra, article=True, around=""):
    body = f"<h1>A story</h1><p>{FIRST}</p>{extra}<p>{SECOND}</p>"
    return f"<html><body><div {around}>{'<article>' + body + '</article>' if article else body}</div></body></html>"


@pytest.mark.parametrize("attributes", ['data-title="The hidden truth"', 'title="display: none"', 'data-role="banner"', 'class="hidden-gems"',
                                        "data-x='aria-hidden=true'", 'class="has-sidebar"', 'class="content-sidebar-wrap"', 'alt="class=ads"'])
@pytest.mark.parametrize("article", [True, False])
def test_attributes_that_hide_nothing(attributes, article):
    assert main_text(page("", article, attributes)) == f"A story\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize("attributes", ["hidden", 'HIDDEN=""', 'aria-hidden="true"', "style='color:red; display : none'", 'role="complementary"',
                                        *[f'class="{c}"' for c in ("ad-container", "ad-content", "advert-body", "comment-body", "sidebar-content",
                                                                   "newsletter-text", "post-comments")]])
@pytest.mark.parametrize("article", [True, False])
def test_furniture_between_paragraphs(attributes, article):
    assert main_text(page(f"<div {attributes}><p>{EXTRA}</p></div>", article)) == f"A story\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize("attributes", ['id="search"', 'id="social"', 'class="entry-header"'])
def test_sections_of_an_article_stay(attributes):
    assert main_text(page(f"<section {attributes}><h2>More</h2><p>{EXTRA}</p></section>")) == f"A story\n{FIRST}\nMore\n{EXTRA}\n{SECOND}"

"""Tests for browser-like HTML-to-text rendering. The markup is synthetic, and much of it is deliberately malformed."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeflow.llm.html_text import render

EXPECTED_TEXT_BY_HTML = {
    "<title>T</title><style>p{}</style><script>'</p>'</script>a <b>b</b>c\n d": "a bc d",
    "<h1>A</h1><p>b<p>c<br>d<br><br>e<div>f</div>g": "A\n\nb\n\nc\nd\n\ne\n\nf\ng",
    "<p><b>a<br><p>b</p></b>c": "a\n\nb\n\nc",
    "a</p>b</div>c<h1>d<h2>e</h1>f": "a\n\nbc\n\nd\n\ne\n\nf",
    "<ul><li>a<li>b<br>c<ol start=9><li>d<li>e<li value=3>f</ol><li><p>g</ul>h": (
        "* a\n* b\n  c\n  9. d\n  10. e\n  3. f\n\n* g\n\nh"
    ),
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e</blockquote>": "a\n  b\nc\n\n  d\n  e",
    "<pre>\n a  b\n\n c</pre><span style='white-space: pre'>d  e</span>": " a  b\n\n c\n\nd  e",
    "&lt;&amp;&copy; &#x41;&#0000000066; a&nbsp;b < c": "<&© AB a\xa0b < c",
    "<a title='x > y' href=/a/b>c</a><!-- <p>d --><?e?><!-->f<!-- g": "cf",
    "a<i hidden>b</i><p style='color:red; DISPLAY : none'>c<p>d<template><p>e</template>": "a\n\nd",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>": "b",
    "<b hidden><p>a</b>b</p>": "b",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>": "a\nc",
    "<input type=hidden value=a><input value=b><textarea><c>&amp;</textarea><svg><title/>d</svg>": "b <c>&d",
    "<table><caption>T<tr><th>name<th>n<tr><td>a<td align=right>1<tr><td>bb<td>100</table>x": (
        "T\nname  n\na       1\nbb    100\n\nx"
    ),
    "<table><td colspan=2>wide cell<td>c<tr><td rowspan=2>a<td>b<td>d<tr><td>e<td>f": (
        "wide cell  c\na  b       d\n   e       f"
    ),
    "<table><tr><td>a<br>b<td><table><td>c<td>d</table><td>e<tr hidden><td>f": "a  c  d  e\nb",
    "<table><tfoot><tr><td>z</tr>stray<tbody><tr><td>語<td>x<tr><td>a<td>y</table>": "stray\n語  x\na   y\nz",
}
TAGS = (
    "p div b a ul li table tr td th caption tbody pre h1 span dd option svg br".split()
)


@pytest.mark.parametrize("html", EXPECTED_TEXT_BY_HTML)
def test_layout(html):
    assert render(html) == EXPECTED_TEXT_BY_HTML[html]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [template.format(tag) for tag in TAGS for template in ("<{}>", "</{}>")]
        ),
        max_size=60,
    )
)
def test_tag_soup_renders_every_word_exactly_once(tags):
    html = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(re.findall(r"w\d+", render(html))) == sorted(
        f"w{i}" for i in range(len(tags))
    )


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<ul><li>", "<table><td>"])
def test_deep_nesting_preserves_visible_text_and_omits_hidden_text(opening):
    assert render(f"{opening}w " * 3000).count("w") == 3000
    assert render(f"<section hidden>{f'{opening}w ' * 300}") == ""


def test_unterminated_markup_does_not_take_quadratic_time():
    for html in (
        "<a " * 300_000,
        "<!--" * 300_000,
        "<a b='" * 300_000,
        "<script>" * 100_000,
    ):
        assert render(html) == ""
    assert render("&#" + "9" * 10_000) == "\ufffd"

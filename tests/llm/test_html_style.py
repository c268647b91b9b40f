"""Tests for CSS handling: text is dropped only if definitely hidden, and styles control list and table layout."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from citeflow.llm.html_text import render

BODY = '<div class="a b" id="x">one</div><div class="a">two</div><p>three</p>'


@pytest.mark.parametrize(
    ("sheet", "words"),
    [
        (".a {display: none}", "three"),
        (".a.b, P {DISPLAY: None}", "two"),
        ("p.a, .A {display: none}", "one two three"),
        ("#x {display: block} .a {display: none}", "one three"),
        (".a {display: none} .b {display: block}", "one three"),
        (".a {display: none !important} #x {display: block}", "three"),
        (".a {visibility: hidden} .b {visibility: visible}", "one three"),
        (
            '@import "x.css"; /* p {display: none} */ .b {content: "}"; display: none',
            "two three",
        ),
        ("@media print {.a {display: none}} p {display: none}", "one two"),
        (
            ".a {display: none} @media (min-width: 40em) {.b {display: block}}",
            "one three",
        ),
        (".a {display: none} nav:hover > .b {display: block}", "one three"),
        ("nav .a, p::after, p[lang] {display: none}", "one two three"),
        ("}} {display: none}", "one two three"),
    ],
)
def test_stylesheet_drops_only_definitely_hidden_elements(sheet, words):
    assert render(f"<style>{sheet}</style>{BODY}").split() == words.split()
    assert render(f"{BODY}<style>{sheet}</style>").split() == words.split()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<style>p {display: none}</style><p style="display: block">a<p>b', "a"),
        (
            '<style>p {display: none !important}</style><p style="display: block">a</p>b',
            "b",
        ),
        ('<style media="print">p {display: none}</style><p>a', "a"),
        ("<template><style>p {display: none}</style></template><p>a", "a"),
        (
            "<style>.code {white-space: pre}</style><div class=code>a  b\n c</div>",
            "a  b\n c",
        ),
        ("<style>b {display: block}</style>a<b>b</b>c", "a\nb\nc"),
        ("<ol type=a start=26><li>x<li>y</ol>", "z. x\naa. y"),
        (
            "<ol type=I start=1994><li>x<li type=i value=4>y<li value=0>z</ol>",
            "MCMXCIV. x\niv. y\n0. z",
        ),
        ("<ol reversed><li>x<li hidden>y<li>z</ol>", "2. x\n1. z"),
        ('<ul style="list-style-type: upper-alpha"><li>x<li>y</ul>', "A. x\nB. y"),
        ('<ul style="list-style: none"><li>x<li>y</ul>', "x\ny"),
        ("<style>li {display: inline}</style><ul><li>x <li>y</ul>", "x y"),
        ('<div style="display: flex"><span>a</span><span>b</span></div>', "a b"),
        (
            "<style>.cell {display: table-cell}</style><div class=cell>a</div><div class=cell>b</div>",
            "a b",
        ),
        (
            "<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>",
            "a  b\n   c\n   d",
        ),
        ("<input type=search value=a><input type=password value=b>", "a"),
    ],
)
def test_layout_follows_styles(html, text):
    assert render(html) == text


@given(
    st.lists(
        st.sampled_from(
            [*"{};:,.#*\"'\\([@ ", "/*", "*/", "i", "display:none", "display:block"]
        )
    )
)
def test_malformed_stylesheet_preserves_text_outside_elements(fragments):
    assert render(f"<style>{''.join(fragments)}</style>kept <i>x</i>").startswith(
        "kept"
    )

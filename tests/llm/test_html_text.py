"""Tests for HTML-to-text rendering. All markup, including the malformed cases, is synthetic."""

import re
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_rows_equal,
    read_table_rows,
    with_conflicting_columns,
)
from tuneloom.llm import queries
from tuneloom.llm.html_text import extract_text, render_html
from tuneloom.llm.html_tree import parse_html

LAYOUT_CASES = {
    "<h1>Title</h1><p>a<p>b<div>c</div><div>d</div>": "Title\n\na\n\nb\n\nc\nd",
    " a \n <b>b</b><i>c </i> d<br> e<br><br>f<br>": "a bc d\ne\n\nf",
    "<p>a<br></p><p><br>b</p></p>c</br>d": "a\n\nb\n\nc\nd",
    "&lt;a&gt; &amp;amp; &eacute;&#233;&#xE9;&nbsp;x": "<a> &amp; ééé\xa0x",
    "1 < 2 &bogus;": "1 < 2 &bogus;",
    "<a title='a > b' href=x/>link</a><!-- <p>no --> end<!-- open": "link end",
    "x<pre>\n  a  b\n\n c\n</pre>y": "x\n\n  a  b\n\n c\n\ny",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li></ul>z": (
        "- a\n- b\n  9. c\n     d\n  10. e\n\nz"
    ),
    "<ol reversed><li>a<li value=7>b<li>c</ol>": "3. a\n7. b\n6. c",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>said</blockquote>": "a\n  b\nc\n\n  said",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    "<span style='display:block'>a</span><div style='display: inline'>b</div>c": "a\nbc",
}
HIDDEN_CONTENT_CASES = {
    "<head><title>t</title><style>p{}</style><script>a='</p><p>'</SCRIPT >shown": "shown",
    "<p hidden>a<p>b<span style='color:red; DISPLAY : none !important'>c</span>": "b",
    "<div style='visibility:hidden'>a<b>b</b><i style='visibility:visible'>c</i></div>": "c",
    "<template><p>a</template><noscript>b</noscript><dialog>c</dialog><dialog open>d": "d",
    "<details><summary>a</summary>b</details><details open><summary>c</summary>d": "a\nc\nd",
    "<svg><title/><desc>a</desc><text>b</text></svg><textarea><p>&lt;</textarea>": "b\n<p><",
    "<ul><li hidden>a<li>b</ul><script>never closed": "- b",
}
TABLE_CASES = {
    "<table><caption>c<tr><th>name<th>n<tr><td>a<td>100</table>": "c\nname  n\na     100",
    "<table><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<td>c": "a  wide cell\n   b  c",
    "<table><tr><td>a<br>bb<td>c<tr hidden><td>never<tr><td><td>d": "a   c\nbb\n    d",
    "<table>stray<tr><td>日本<td>a<tr><td>b<td>c</table>": "stray\n\n日本  a\nb     c",
    "<table><td><table><td>a<td>b</table><td>c<tr><td>d<td>e": "a  b  c\nd     e",
    "<table><tr><td>a</td><table>b<td>c": "a\n\nb\n\nc",
    "<td>a</td><td>b</td>": "a b",
}
TAG_TEMPLATES = ["<{}>", "</{}>", "<{}/>"]
TAGS = "a b br button caption dd div h1 li ol p pre select option svg table tbody td tr ul".split()


@pytest.mark.parametrize(
    "markup, text",
    [*LAYOUT_CASES.items(), *HIDDEN_CONTENT_CASES.items(), *TABLE_CASES.items()],
)
def test_renders_expected_text(markup, text):
    assert render_html(markup) == text


def test_parser_infers_omitted_tags():
    def to_dict(node):
        return (
            node
            if isinstance(node, str)
            else {node.tag: list(map(to_dict, node.children))}
        )

    row = {"tr": [{"td": ["b"]}, {"td": ["c"]}]}
    body = [{"p": ["a"]}, {"table": [{"tbody": [row]}]}]
    assert to_dict(parse_html("<p>a<table><td>b<td>c")) == {"body": body}


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(TAG_TEMPLATES), st.sampled_from(TAGS), st.booleans())
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(parts):
    markup = "".join(
        template.format(tag) + f" w{n}w " * has_word
        for n, (template, tag, has_word) in enumerate(parts)
    )
    assert sorted(re.findall(r"w\d+w", render_html(markup))) == sorted(
        re.findall(r"w\d+w", markup)
    )


@pytest.mark.parametrize(
    "unit", "<div> <b> <ul><li> <table><td> <dd><dl> </i> <p>".split()
)
def test_deep_nesting_preserves_all_text(unit):
    assert render_html(f"{unit}x " * 5000).count("x") == 5000


def test_long_cell_does_not_inflate_table_output():
    markup = (
        f"<table><tr><td>{'a' * 50_000}<td>z"
        + "<tr><td>b<td>c" * 1000
        + f"&#{'9' * 5000};"
    )
    assert 50_000 < len(render_html(markup)) < 120_000


def test_extract_text_handles_edge_cases(table):
    rows = [
        (None, ""),
        ("", ""),
        ("<p>a", "a"),
        ("<p>a", "a"),
        ("<i>é</i>" * 50_000, "é" * 50_000),
    ]
    pages_df = with_conflicting_columns(
        table("html string", *((markup,) for markup, _ in rows)), "text"
    )
    assert_conflicting_columns_preserved(extract_text(pages_df))
    assert_rows_equal(extract_text(pages_df).select("html", "text"), rows)
    assert extract_text(table("html string")).collect() == []


def test_extracted_words_match_reference_parser(spark, small_data):
    class WordCollector(HTMLParser):
        def handle_data(self, data):
            if self.lasttag not in ("script", "style", "title"):
                expected_words.extend(re.findall(r"\w+", data))

    texts = {
        row.page_id: row.text for row in queries.page_texts(spark, small_data).collect()
    }
    for page_id, markup in read_table_rows(small_data, "pages", "page_id", "html"):
        expected_words = []
        WordCollector().feed(f"{markup}<hr>")
        assert re.findall(r"\w+", texts.pop(page_id)) == expected_words
    assert not texts

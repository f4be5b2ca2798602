"""Test HTML text extraction against handwritten expected output. The inline markup is synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordermill.llm import queries
from ordermill.llm.html_text import extract_visible_text, with_visible_text
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import make_df, read_sample_rows

EXPECTED_TEXT_BY_HTML = {
    "": "",
    " a \n b<b> c </b> d<i>e</i>": "a b c de",
    "<h1>T</h1><p>one<p>two<br>three<div>x</div><div>y</div>": "T\n\none\n\ntwo\nthree\n\nx\ny",
    "a<br><br/>b</br>c</p>d": "a\n\nb\nc\n\nd",
    "<head><title>t</title><meta charset=x><p>no end of head": "no end of head",
    "&lt;&copy;&nbsp;&#x41;&bogus; 1 < 2": "<© A&bogus; 1 < 2",
    "<script>'</p>'</script><!-- c --><template><p>t</template><noscript>n</noscript>a": "a",
    "<b><p>mis</b>nested</p>after": "misnested\n\nafter",
    "<![if x]>a<![bad>b": "ab",
    "<p hidden>gone<p>shown<div style='DISPLAY: none'><p>gone</div>": "shown",
    "<p style=visibility:hidden>gone <b style=visibility:visible>back</b>": "back",
    "<p class='a b'>1<p id=c>2<p class=d>3<style>.b, #c {display:none} "
    "@media print {.d {display:none}}</style>": "3",
    "<details><summary>s</summary>gone</details><details open>in</details>": "s\nin",
    "<span style=display:block>a</span>b<div style=display:inline>c</div>": "a\nbc",
    "<pre>\n a  b\n\n  <b>c</b></pre>d": " a  b\n\n  c\n\nd",
    "x<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li hidden>h<li>e</ul>y": (
        "x\n\n- a\n  9. b\n  10. c\n      d\n- e\n\ny"
    ),
    "<dl><dt>t<dd>d<dt>u</dl><blockquote>q</blockquote>": "t\n  d\nu\n\n  q",
    "<table><caption>C<tr><th>name<th>n<tr><td>a<td>100<tr><td><td>2</table>": (
        "C\nname  n\na     100\n      2"
    ),
    "<table><td colspan=2>wide cell<td>c<tr><td rowspan=2>r<td>b<td>c<tr><td>x<td>y</table>": (
        "wide cell  c\nr  b       c\n   x       y"
    ),
    "<table><tr><td>漢字<td>a<br>b<tr><td>x<td><table><td>1<td>2</table></tr>stray</table>": (
        "stray\n漢字  a\n      b\nx     1  2"
    ),
    "<div><table><td>a</div><td>b</table>c<td>d": "a  b\n\nc d",
    "<p style=white-space:pre-line>a   b \n  c": "a b\nc",
    "<ol reversed><li>a<li hidden>h<li>b<li>c</ol>": "3. a\n2. b\n1. c",
    "<ol type=A start=26><li>a<li>b<li value=0>c</ol>": "Z. a\nAA. b\n0. c",
    "<ol type=i start=1994><li>a<li value=4000>b</ol>": "mcmxciv. a\n4000. b",
}
STYLED_PAGE = "<div id=top><p class='b a'>1 <i>2</i></p></div><p class=a style=display:block>3<p>4"
VISIBLE_TEXT_BY_CSS = {
    ".a {display:none}": "3 4",
    ".a {display:none} .b {display:block}": "1 2 3 4",
    "p.b {display:none} .b {display:block}": "3 4",
    "div.b {display:none}": "1 2 3 4",
    ".a {display:none !important} #top .a {display:block}": "4",
    ".a {display:none!important; display:block}": "4",
    "body #top I {display:none}": "1 3 4",
    "#top > i {display:none}": "1 2 3 4",
    "div>*>i {display:none}": "1 3 4",
    "p:hover, p + p, :is(.x, :not(.y), p, .z) b, i {display:none}": "1 3 4",
    "> i, p >, p > > i, {display:none}": "1 2 3 4",
}
TAGS = "p div b ul ol li table tbody tr td caption dl dd pre h1 h2 br form blockquote".split()
MARKUP_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    "<td rowspan=2 colspan=3>",
]


@pytest.mark.parametrize("page", EXPECTED_TEXT_BY_HTML)
def test_layout(page):
    assert extract_visible_text(page) == EXPECTED_TEXT_BY_HTML[page]


@pytest.mark.parametrize("sheet", VISIBLE_TEXT_BY_CSS)
def test_css_cascade_determines_visibility(sheet):
    visible_text = extract_visible_text(f"<style>{sheet}</style>{STYLED_PAGE}")
    assert visible_text.split() == VISIBLE_TEXT_BY_CSS[sheet].split()


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=60))
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    page = "".join(f"{tag} w{index} " for index, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", extract_visible_text(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening",
    [
        "<div>",
        "<blockquote>",
        "<ul><li>",
        "<table><td>",
        "<font><b><i><div></i></b></font>",
    ],
)
def test_very_deep_nesting(opening):
    assert extract_visible_text(f"{opening}word " * 3000).count("word") == 3000


@pytest.mark.parametrize("opening", ["<div>", "<font>"])
@pytest.mark.parametrize("page", EXPECTED_TEXT_BY_HTML)
def test_layout_is_independent_of_nesting_depth(page, opening):
    assert extract_visible_text(opening * 2000 + page) == EXPECTED_TEXT_BY_HTML[page]


@pytest.mark.parametrize("sheet", VISIBLE_TEXT_BY_CSS)
def test_css_cascade_is_independent_of_nesting_depth(sheet):
    visible_text = extract_visible_text(
        f"{'<font>' * 2000}<style>{sheet}</style>{STYLED_PAGE}"
    )
    assert visible_text.split() == VISIBLE_TEXT_BY_CSS[sheet].split()


def test_ancestor_hides_descendants_at_any_depth():
    nested_spans = "<span>" * 20_000
    page = f"<div hidden>{nested_spans}gone</div><div id=top>{nested_spans}a <i>gone</i></div><i>b</i>"
    assert (
        extract_visible_text(f"<style>#top i {{display:none}}</style>{page}") == "a\nb"
    )


def test_sample_pages_preserve_all_visible_words(spark, sample_dir):
    texts = dict(
        collect_rows(queries.page_texts(spark, sample_dir).select("page_id", "text"))
    )
    for page_id, page in read_sample_rows(sample_dir, "pages", "page_id", "html"):
        body = re.sub(r"(?s)<head>.*?</head>|<!--.*?-->|</?b>", "", page).replace(
            "<li>", " - "
        )
        assert (
            texts[page_id].split()
            == html.unescape(re.sub(r"<[^>]*>", " ", body)).split()
        )


def test_edge_case_rows_and_empty_input(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        *[(2, "<p>a", "old")] * 2,
        (3, long_text, ""),
    ]
    schema = "page_id long, html string, text string"
    expected = [(None, None), (1, ""), (2, "a"), (2, "a"), (3, long_text.strip())]
    assert_rows(with_visible_text(make_df(spark, rows, schema)).drop("html"), expected)
    assert with_visible_text(make_df(spark, [], schema)).collect() == []

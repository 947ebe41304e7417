import random
import re
import time
from itertools import zip_longest

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm.html_text import extract_text, render
from airshed.llm.queries import page_texts
from airshed.session import create_small_df
from tests.llm.support import LONG_TEXT, read_parquet_table
from tests.support import get_data_dir

# Synthetic test pages, some with deliberately malformed markup.
HTML_CASES = {
    "blocks": (
        "<h1>T</h1><p>a\n  b<p>c<br>d</p><div>e</div><div>f</div>",
        "T\n\na b\n\nc\nd\n\ne\nf",
    ),
    "inline": (
        "un<b>bro</b>ken <i> and </i> 1 < 2 &amp; 3&nbsp;m",
        "unbroken and 1 < 2 & 3 m",
    ),
    "head": (
        '<head><title>t</title><script>x="</p><!--"</script><p>a<!-- <p>b -->c',
        "ac",
    ),
    "lists": (
        "<ol start=9><li>a<ul><li>b<li>c</ul><li>d<br>e<li value=3>f</ol>g",
        "9. a\n   * b\n   * c\n10. d\n    e\n3. f\n\ng",
    ),
    "letters": ("<ol type=a start=26><li>x<li>y<li value=0>z", "z. x\naa. y\n0. z"),
    "roman": ("<ol type=I start=1994><li>x<li value=4000>y", "MCMXCIV. x\n4000. y"),
    "countdown": ("<ol reversed><li>x<li>y", "2. x\n1. y"),
    "alignment": (
        "<table><td>a<td align=center>b<td style='text-align: right'>1<tr><td>c<td>ddddd<td>222",
        "a    b      1\nc  ddddd  222",
    ),
    "definitions": ("<dl><dt>term<dd>meaning<dt>next</dl>", "term\n  meaning\nnext"),
    "preformatted": ("a<pre>\n x  y\n\n  z\n</pre>b", "a\n\n x  y\n\n  z\n\nb"),
    "table": (
        "<table><caption>Sizes</caption><th>name<th>n"
        "<tr><td>漢<td>1<tr><td>a<br>bbbbbb<td>22</table>",
        "Sizes\nname    n\n漢      1\na       22\nbbbbbb",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide<tr><td>b<td>c</table>",
        "a  wide\n   b  c",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c</table><td>d</table>",
        "a  b  c  d",
    ),
    "stray text": ("<table>x<tfoot><td>z<tbody><td>y</table>", "x\ny\nz"),
    "hidden": (
        '<p hidden>a<p>b<span style="DISPLAY: none">c</span><template>d</template>',
        "b",
    ),
    "shown again": (
        '<div style="visibility:hidden">a<b style="visibility:visible">b</b></div>',
        "b",
    ),
    "style sheet": (
        "<style>.x,#y{display:none}@media print{p{display:none}}</style>"
        "<p class='w x'>a<p id=y>b<p>c",
        "c",
    ),
    "closed": ("<details><summary>s</summary>a</details><dialog>b</dialog>", "s"),
    "misnested": ("<p><b>a<p>b</b>c</span></div></p></p>d", "a\n\nbc\n\nd"),
    "attributes": (
        "<a title='1>2' href=x>a</a><svg><title/><text>b</text></svg><a href='",
        "ab",
    ),
    "deep": ("<blockquote><table><td>" * 2000 + "x" + "<i>" * 9000 + "y", "xy"),
    "reference": ("&#" + "9" * 5000 + ";", "\ufffd"),
}


@pytest.mark.parametrize("name", HTML_CASES)
def test_renders_expected_text(name):
    page, expected = HTML_CASES[name]
    assert render(page.encode()).lstrip(" ") == expected


@pytest.mark.parametrize("unclosed", ["<div>", "<font>"])
@pytest.mark.parametrize("depth", [70, 130, 5000])
def test_unclosed_tags_do_not_affect_visibility_or_layout(unclosed, depth):
    # Synthetic test page with deliberately unclosed tags.
    page = (
        "<style>.x{display:none}</style><div hidden><p>no</p></div><span class=x>no</span>"
        "<ul><li>a<ul><li>b</ul></ul><table><td>c<td>d<tr><td>eee<td>f</table>"
    )
    assert render((unclosed * depth + page).encode()) == "* a\n  * b\n\nc    d\neee  f"


STYLESHEET_PAGE = """<html class=js><div class='menu a' id=top><p class='sub tab'>1
    <p class='tab active'>2</div><p class='show hide' data-x='on off'>3
    <p class='a b' hidden>4<p style=display:block>5"""


@pytest.mark.parametrize(
    ("sheet", "shown"),
    [
        (".tab{HIDE} .tab.active{SHOW}", "235"),
        (".tab.active{SHOW} .tab{HIDE}", "235"),
        (".hide{HIDE} .show{SHOW}", "1235"),
        (".show{SHOW} .hide{HIDE}", "125"),
        (".menu .sub, .menu .show{HIDE}", "235"),
        (".a.b{SHOW} .a.menu{HIDE}", "345"),
        ("p{HIDE !important} #top .sub{SHOW}", ""),
        (".js > body > p{HIDE} .no-js .tab{HIDE}", "125"),
        ("div + p{HIDE} #top ~ [hidden]{SHOW}", "1245"),
        ("p[data-x~='off'], .tab:not(.active){HIDE}", "25"),
        (".tab:first-child, .tab:hover, p::after{HIDE}", "235"),
        (".tab{HIDE} .tab:nth-of-type(odd){SHOW} p:has(b){HIDE}", "1235"),
        ("@media screen{.sub{HIDE}} @media print{p{HIDE}}", "235"),
        (
            "@media (max-width: 40em){p{HIDE}} @media all and (min-width:900px){div{HIDE}}",
            "35",
        ),
    ],
)
def test_css_rules_cascade_by_importance_specificity_and_order(sheet, shown):
    sheet = sheet.replace("HIDE", "display:none").replace("SHOW", "display:block")
    assert render(f"<style>{sheet}</style>{STYLESHEET_PAGE}".encode()).split() == list(
        shown
    )


@pytest.mark.parametrize("span", [70, 0])
def test_rowspan_extends_to_end_of_row_group(span):
    page = (
        f"<table><tbody><td rowspan={span}>a<td>b" + "<tr><td>b" * 68 + "<tbody><td>c"
    )
    assert render(page.encode()).split("\n") == ["a  b", *["   b"] * 68, "c"]


def test_long_cells_wrap_except_in_last_column():
    words = " ".join(["word"] * 20)
    lines = render(
        f"<table><td>{words}<td>1<tr><td>{'x' * 90}<td>{words}".encode()
    ).split("\n")
    assert lines == [f"{words[:79]:92}1", words[80:], f"{'x' * 90}  {words}"]


@pytest.mark.parametrize("level", ["<ul><li>x", "<blockquote>x", "<table><td>y<td>x"])
def test_deep_nesting_with_text_at_every_level_renders_quickly(level):
    start_time = time.process_time()
    text = render(("<style>ul li ul b{display:none}</style>" + level * 4000).encode())
    assert text.count("x") == 4000
    assert time.process_time() - start_time < 2


def generate_random_block(rng, depth):
    """Generate random markup and its expected lines, using a naive recursive layout."""
    if not depth or rng.random() < 0.2:
        word = "w" * rng.randint(1, 6)
        return f"<i>{word}</i><b hidden>no</b>", [word]
    markup, blocks = zip(*(generate_random_block(rng, depth - 1) for _ in range(4)))
    tag = rng.choice(["ul", "ol", "blockquote", "table"])
    if tag == "table":
        width = max(map(len, blocks[0] + blocks[2])) + 2
        pairs = [
            *zip_longest(*blocks[:2], fillvalue=""),
            *zip_longest(*blocks[2:], fillvalue=""),
        ]
        page = "<table><td>{}<td>{}<tr><td>{}<td>{}</table>".format(*markup)
        return page, [(left.ljust(width) + right).rstrip() for left, right in pairs]
    lines = []
    for number, block in enumerate(blocks, 1):
        marker = {"ol": f"{number}. ", "blockquote": "  "}.get(tag, "* ")
        lines += [""] * (tag == "blockquote" and number > 1) + [marker + block[0]]
        lines += [line and " " * len(marker) + line for line in block[1:]]
    if tag == "blockquote":
        return "".join(f"<{tag}>{child}</{tag}>" for child in markup), lines
    return f"<{tag}><li>{'<li>'.join(markup)}</{tag}>", lines


@pytest.mark.parametrize("seed", range(20))
def test_random_pages_match_naive_recursive_layout(seed):
    page, expected_lines = generate_random_block(random.Random(seed), 4)
    assert render(page.encode()).split("\n") == expected_lines


_TAGS = (
    "p div b a ul li table tr td tbody caption pre h1 br select option svg dd".split()
)
_HTML_FRAGMENTS = st.sampled_from(
    [" w ", *(f"<{slash}{tag}>" for tag in _TAGS for slash in ("", "/"))]
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(_HTML_FRAGMENTS | st.just(" w "), max_size=60))
def test_word_count_is_preserved_for_any_tag_order(fragments):
    assert render("".join(fragments).encode()).split().count("w") == fragments.count(
        " w "
    )


def test_edge_case_rows_each_produce_one_output_row(spark):
    rows = [(1, None, "old"), (None, "", "old"), *[(3, f"<p>{LONG_TEXT}", "old")] * 2]
    pages = create_small_df(spark, rows, "page_id bigint, html string, text string")
    assert extract_text(pages).collect() == [(1, ""), (None, ""), *[(3, LONG_TEXT)] * 2]
    assert extract_text(pages.limit(0)).collect() == []


def test_page_texts_keep_menus_and_footers_and_strip_scripts(spark):
    texts = (
        page_texts(spark, get_data_dir("sf0.001"))
        .toPandas()
        .merge(read_parquet_table("pages"))
    )
    assert len(texts) == len(read_parquet_table("pages"))
    for text, page in zip(texts.text, texts.html, strict=True):
        assert len(re.findall(r"^\* ", text, re.MULTILINE)) >= page.count("<li>")
        assert "©" in text
        assert "track(" not in text

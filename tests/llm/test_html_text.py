"""Tests for main text extraction. The pages are synthetic, and some have intentionally malformed markup."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastewatch.llm.html_text import extract_main_text
from tastewatch.llm.kernels.content import classify_dense_lines, main_text
from tests.compare import assert_same_rows
from tests.explain import count_shuffles
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.llm.pages import RandomPage
from tests.shop import create_df

RANDOM = Random(9)
BLOCKS = [
    "A headline",
    generate_text(RANDOM, 60),
    "Yes.",
    generate_text(RANDOM, 90),
    generate_text(RANDOM, 30),
    "The end.",
]
ARTICLE = "\n".join(BLOCKS)
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
UNRELATED_TEXT = generate_text(RANDOM, 70)


def wrap_in_tags(tag, blocks):
    return "".join(f"<{tag}>{block}</{tag.split()[0]}>" for block in blocks)


PARAGRAPHS = wrap_in_tags("p", BLOCKS[1:])
LINKS = "<ul>" + '<li><a href="/">Somewhere else</a>' * 6 + "</ul>"
COMMENTS_HTML = (
    f'<div class="k9"><div><a href="/u">reader</a></div><p>{UNRELATED_TEXT}</p></div>'
    * 9
)
COPYRIGHT_HTML = "<div>© Someone, some year</div>"
H2_HEADLINE = f"<h2>{BLOCKS[0]}</h2>"
START = wrap_in_tags("p", BLOCKS[1:3])
REST = wrap_in_tags("p", BLOCKS[3:])

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{HEADLINE}<p>By me</p>
        </header>{PARAGRAPHS}<footer>{UNRELATED_TEXT}</footer></article><section id="comments">{COMMENTS_HTML}</section></main>
        <aside><p>{UNRELATED_TEXT}</p></aside><footer>{UNRELATED_TEXT}</footer>""",
    "named": f"""<div class="cookieNotice">{UNRELATED_TEXT}</div><div class="page has-sidebar"><div class="post">{HEADLINE}
        {PARAGRAPHS}<div class="share-box">Tell all</div></div><div id="side_bar">{UNRELATED_TEXT}</div></div>""",
    "unnamed": f"<div>{UNRELATED_TEXT}</div><div>{LINKS}</div><div>{HEADLINE}{PARAGRAPHS}</div><div>{COMMENTS_HTML}</div>",
    "headline outside": f"<div>{LINKS}</div><div>{HEADLINE}<div>{PARAGRAPHS}</div><div>{COMMENTS_HTML}</div></div>",
    "divs for paragraphs": f"{LINKS}<div>{HEADLINE}{wrap_in_tags('div', BLOCKS[1:])}</div>{COPYRIGHT_HTML}",
    "breaks for paragraphs": f"{LINKS}<div>{HEADLINE}{'<br> <br/>'.join(BLOCKS[1:])}</div>{COPYRIGHT_HTML}",
    "table": f"<table><tr><td>{LINKS}<td>{HEADLINE}{PARAGRAPHS}<td>{UNRELATED_TEXT}<tr><td>{COPYRIGHT_HTML}</table>",
    "sections": f"""{LINKS}<div>{HEADLINE}<section>{wrap_in_tags('p', BLOCKS[1:3])}</section>
        <section>{wrap_in_tags('p', BLOCKS[3:])}</section></div>{COPYRIGHT_HTML}""",
    "flat": f"{LINKS}{HEADLINE}{PARAGRAPHS}{LINKS}{COPYRIGHT_HTML}",
    "unclosed": f"<nav>{LINKS}</nav><article>{HEADLINE}<p><b>{'<br><p>'.join(BLOCKS[1:])}</article><footer>{UNRELATED_TEXT}",
    "in one form": f"<form><nav>{LINKS}</nav><div>{HEADLINE}{PARAGRAPHS}</div>{COPYRIGHT_HTML}</form>",
    "interrupted": f"""<article>{HEADLINE}<div class="ad">{UNRELATED_TEXT}</div><script>x = "</p>"</script><p hidden>{UNRELATED_TEXT}</p>
        <form><label>Write to us</label><input></form><!-- {UNRELATED_TEXT} -->{PARAGRAPHS}{LINKS}
        <article class="comment"><p>{UNRELATED_TEXT}</p></article></article>""",
    "own header": f'<div class="header"><h1>Site</h1></div><div><div class="post-header">{HEADLINE}</div>{PARAGRAPHS}',
    "named wrapper": f'<div class="sidebar-right"><article>{HEADLINE}{PARAGRAPHS}</article></div><div>{COMMENTS_HTML}</div>',
    "teasers": f"<div>{HEADLINE}{PARAGRAPHS}</div><div><article><p>Also worth a read.</p></article></div>",
    "columns": f'<div class="col">{HEADLINE}{PARAGRAPHS}</div><div class="col"><p>About us.</p>{LINKS}</div>',
    "nested article": f"<article>{HEADLINE}{PARAGRAPHS}<h2>Said</h2><article><p>{UNRELATED_TEXT}</p></article></article>",
    "remarks inside": f"{LINKS}<div>{HEADLINE}{PARAGRAPHS}<div><h3>Said</h3>{COMMENTS_HTML}</div></div>",
    "remarks on a flat page": f"{LINKS}{HEADLINE}{PARAGRAPHS}<div>{COMMENTS_HTML}</div>{COPYRIGHT_HTML}",
    "announced remarks": f"<div>{HEADLINE}{PARAGRAPHS}<h3>2 Comments</h3><ol><li>{UNRELATED_TEXT}<li>{UNRELATED_TEXT}</ol></div>",
    "notices on a flat page": f"<div>{UNRELATED_TEXT}</div>{LINKS}{HEADLINE}{PARAGRAPHS}{LINKS}<div>{UNRELATED_TEXT}</div>",
    "unlike parts": f'{LINKS}<div>{HEADLINE}<div class="a1">{START}</div><div class="b2">{REST}</div></div>',
    "paragraphs after the body": f"{LINKS}<div>{HEADLINE}<div>{START}</div>{REST}</div>{COPYRIGHT_HTML}",
    "unnamed advert": f'<article>{HEADLINE}{START}<div><a href="/buy">Buy this now</a> today</div>{REST}</article>',
    "box of links": f"<article>{HEADLINE}{START}<div><h3>Read more</h3>{LINKS}</div>{REST}</article>",
    "links at the end": f"<div>{HEADLINE}{PARAGRAPHS}<h3>Read more</h3>{LINKS}</div>",
    "prompt": f"<div>{HEADLINE}{PARAGRAPHS}<div><h3>Stay</h3><p>We write weekly.</p><form><input></form></div></div>",
    "state class": f'<div>{HEADLINE}<div class="entry-content comments-open">{PARAGRAPHS}</div></div>{COPYRIGHT_HTML}',
    "misnested": f"{LINKS}<font><div>{HEADLINE}{START}</font>{REST}</div>{COPYRIGHT_HTML}",
    "lesser headline outside": f"{LINKS}<div>{H2_HEADLINE}<div>{PARAGRAPHS}</div></div>{COPYRIGHT_HTML}",
    "lesser headline in a header": f"<article><header>{H2_HEADLINE}</header>{PARAGRAPHS}</article>",
    "lesser headline in a form": f"<form><nav>{LINKS}</nav><div>{H2_HEADLINE}{PARAGRAPHS}</div></form>",
    "site name": f'<div><h1><a href="/">Site</a></h1></div><div>{H2_HEADLINE}{PARAGRAPHS}</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><html><head><title>Title</title><style>p {margin: 0}</style></head><body>"
    assert main_text(head + LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    ("style", "exact_share"), [("semantic", 1), ("named", 1), ("opaque", 0.95)]
)
def test_random_layouts_keep_all_content_and_rarely_include_boilerplate(
    style, exact_share
):
    pages = [RandomPage(seed, style) for seed in range(1_000, 1_300)]
    results = [(page.blocks, main_text(page.html).splitlines()) for page in pages]
    assert all(set(blocks) <= set(lines) for blocks, lines in results)
    assert np.mean([blocks == lines for blocks, lines in results]) >= exact_share


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ('<div class="k1">Step<p>Stir well.</p></div>' * 2, ["Step", "Stir well."] * 2),
        ("<div><button>Copy</button><pre>x = 1</pre></div>", ["x = 1"]),
        (
            "<blockquote><p>So it is.</p><cite>Someone</cite></blockquote>" * 2,
            ["So it is.", "Someone"] * 2,
        ),
        ("<h2>Comments on the method</h2>", ["Comments on the method"]),
    ],
    ids=["steps", "listing", "quotations", "heading"],
)
def test_keeps_article_content_that_resembles_boilerplate(html, lines):
    text = main_text(f"{LINKS}<div>{HEADLINE}{START}{html}{REST}</div>")
    assert text.splitlines() == [*BLOCKS[:3], *lines, *BLOCKS[3:]]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t<i>b</i>c&nbsp;&amp;amp; &lt;p&gt; &#x1F33F;<br>d </p>",
            "a bc &amp; <p> \U0001f33f d",
        ),
        (
            '<article><p>See <a href="/">this</a> too<ul><li>one<li>two</ul></article>',
            "See this too\none\ntwo",
        ),
        ('<pre>x = 1 <span class="comment"># why</span></pre>', "x = 1 # why"),
        (
            f"<article><p>Short.</p></article><footer>{UNRELATED_TEXT}</footer>",
            "Short.",
        ),
        ("<p>before<![junk[ x ]> after", "before after"),
        ("no markup", "no markup"),
        (f"<nav>{UNRELATED_TEXT}</nav>{LINKS}", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<section>" * 20_000 + PARAGRAPHS, "\n".join(BLOCKS[1:])),
    ],
    ids=[
        "references",
        "lists",
        "code",
        "short",
        "bad section",
        "plain",
        "no article",
        "deep",
        "deep sections",
    ],
)
def test_decodes_entities_and_normalizes_whitespace(html, text):
    assert main_text(html) == text


def test_smoothing_keeps_short_line_between_dense_lines_but_not_among_links():
    ratios = np.array([0, 0, 3, 0, 0, 0, 300, 3, 200, 400, 0, 0, 0])
    assert np.flatnonzero(classify_dense_lines(ratios)).tolist() == [6, 7, 8, 9]


HTML_FRAGMENTS = "<p> </p> <div> </div> <h1> <article> </article> <main> <nav> <header> <section> <td> <li> <svg> <br>".split()
HTML_FRAGMENTS += (
    "<h2> </h2> </h1> <form> <input> <time> <b> </b> </a> </section> Comments".split()
)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS,
                "<a href=x>",
                "<p hidden>",
                "<![",
                "<!--",
                "&#",
                "<",
                ">",
                "word ",
                UNRELATED_TEXT,
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_preserves_all_rows_and_passthrough_columns(spark):
    pages = [(1, LAYOUTS["flat"], ARTICLE)] * 2 + [
        (None, None, ""),
        (2, "", ""),
        (3, "<p>\U0001f33f", "\U0001f33f"),
    ]
    pages.append(
        (4, f"<p>{UNRELATED_TEXT}" * 3_000, "\n".join([UNRELATED_TEXT] * 3_000))
    )
    rows = [(n, html, "old", "old") for n, html, _ in pages]
    pages_df = create_df(
        spark, rows, "n long, html string, text string, n_chars string"
    )
    result = extract_main_text(with_conflicting_columns(pages_df))
    assert_same_rows(
        result.select("n", "text", "n_chars", "row"),
        [(n, text, len(text), "row") for n, _, text in pages],
    )
    assert "html" not in result.columns


def test_empty_input_returns_empty_result_without_shuffle(spark):
    result = extract_main_text(create_df(spark, [], "html string"))
    assert (
        result.columns == ["text", "n_chars"]
        and result.isEmpty()
        and count_shuffles(result) == 0
    )

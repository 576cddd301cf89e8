"""Test main-text extraction on synthetic pages with known article text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventmere.llm.main_text import article_text, extract_main_text
from tests.llm.page_maker import make_page
from tests.llm.samples import make_prose, with_clashing_columns
from tests.support import collect_multiset, create_df

BLOCKS = [make_prose(1, 60), "Short.", make_prose(2, 45), make_prose(3, 80)]
ARTICLE_HTML = "".join(f"<p>{block}</p>" for block in BLOCKS)
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{make_prose(n, 3)}</a>" for n in range(8))
    + "</ul>"
)
BOILERPLATE_TEXT = make_prose(9, 25)
COMMENTS_HTML = f"<div><b>reader</b><p>{make_prose(10, 200)}</p></div>" * 5

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><main><article><header><h1>Title"
    f"</h1></header>{ARTICLE_HTML}<footer>{BOILERPLATE_TEXT}</footer></article></main><aside>{BOILERPLATE_TEXT}</aside>",
    "named": f"<div class='page has-sidebar'><div id=cookieNotice>{BOILERPLATE_TEXT}</div><div class=post>"
    f"<h1>Title</h1>{ARTICLE_HTML}<div class=ad-slot>{BOILERPLATE_TEXT}</div></div><div id=comments>{COMMENTS_HTML}</div>"
    "</div>",
    "nameless": f"<div>{LINK_LIST_HTML}</div><div>{BOILERPLATE_TEXT}</div><div><div><h1>Title</h1>{ARTICLE_HTML}{LINK_LIST_HTML}</div>"
    f"<div><h3>More</h3><p>{BOILERPLATE_TEXT}</p>{LINK_LIST_HTML}</div></div><div>{BOILERPLATE_TEXT}<a href=x>Terms</a></div>",
    "table": f"<table><tr><td>{LINK_LIST_HTML}<td><b>Title</b><br>{'<br><br>'.join(BLOCKS)}"
    f"<td>{BOILERPLATE_TEXT}</table>",
    "title apart": f"<div><h1>Title</h1><div class=text>{ARTICLE_HTML}</div>{LINK_LIST_HTML}</div>"
    f"<div>{BOILERPLATE_TEXT}</div>",
    "in two parts": f"<div>{LINK_LIST_HTML}</div><div class=part><h1>Title</h1><p>{BLOCKS[0]}<p>{BLOCKS[1]}"
    f"</div><div>{LINK_LIST_HTML}</div><div class=part><p>{BLOCKS[2]}<p>{BLOCKS[3]}</div>",
    "in a form": f"<form><div>{LINK_LIST_HTML}</div><div><h1>Title</h1>{ARTICLE_HTML}</div></form>"
    f"<form>{BOILERPLATE_TEXT}</form>",
    "unclosed": f"<head><title>Site</title><script>x = '</p>'</script><body><article><h1>Title</h1>"
    f"<p><b>{'<p>'.join(BLOCKS)}<!-- note --><p hidden>{BOILERPLATE_TEXT}</article><footer>{BOILERPLATE_TEXT}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert article_text(LAYOUTS[layout]) == " ".join(["Title", *BLOCKS])


@pytest.mark.parametrize(
    ("style", "least"), [("tags", 200), ("names", 196), ("nameless", 180)]
)
def test_random_layouts_meet_exact_match_threshold(style, least):
    pages = [make_page(seed, style) for seed in range(1_000, 1_200)]
    assert sum(article_text(html) == article for html, article in pages) >= least


@pytest.mark.parametrize("sizes", [(4, 3), (12, 2), (2, 9), (5, 1, 3)])
@pytest.mark.parametrize("box", ["<div id=part{n}>{text}</div>", "<div>{text}</div>"])
def test_extracts_full_article_split_across_containers(box, sizes):
    parts = [
        [make_prose(100 * n + m) for m in range(size)] for n, size in enumerate(sizes)
    ]
    containers = "".join(
        box.format(
            n=n, text="<h1>Title</h1>" * (n == 0) + "".join(f"<p>{p}</p>" for p in part)
        )
        for n, part in enumerate(parts)
    )
    html = f"<div>{LINK_LIST_HTML}</div>{containers}<div class=sidebar>{ARTICLE_HTML}</div><div>{BOILERPLATE_TEXT}</div>"
    assert article_text(html) == " ".join(["Title", *map(" ".join, parts)])


def test_keeps_content_with_incidental_boilerplate_keywords_in_class_or_id():
    html = "<div class='post has-comments'><h2 id=related-work>A</h2><pre>b <i class=comment>c</i>"
    assert article_text(html) == "A b c"


def test_decodes_entities_once_and_splits_words_only_at_block_tags():
    html = "<article><p> un<em>broken</em>\n &amp;lt; &eacute;&#x1F600;</p><ul><li>a<li>b</ul>"
    html += "c<br>d<p>see <a href=x>this</a>."
    assert article_text(html) == "unbroken &lt; é😀 a b c d see this."


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a~href> </a> <li> <tr> <td> <nav> <article> <h1> </body> <br/> "
            "<![x <!-- <script> &#; &#9999999999; < > word ~ \0".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    text = article_text("".join(fragments).replace("~", " "))
    assert text == " ".join(text.split())


def test_edge_case_pages(spark):
    long_text = make_prose(1, 30_000)
    pages = {
        (1, "u", "<div>" * 5_000 + f"<p>{long_text}"): long_text,
        (None, None, "bare text"): "bare text",
        (2, "u", None): "",
        (3, "u", ""): "",
        (4, "u", f"<nav>{LINK_LIST_HTML}</nav>"): "",
        (5, "u", "&#" + "9" * 5_000 + ";"): "\ufffd",
    }
    pages_df = with_clashing_columns(
        create_df(spark, "page_id bigint, url string, html string", [*pages] * 2)
    )
    expected = [(*page[:2], text, len(text)) for page, text in pages.items()]
    assert collect_multiset(extract_main_text(pages_df)) == collect_multiset(
        expected * 2
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0

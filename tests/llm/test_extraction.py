"""Test that extraction returns full articles without site boilerplate. All pages are synthetic."""

import pytest

from linernotes.llm.dom import parse_html
from linernotes.llm.extraction import extract_main_text
from linernotes.llm.wrappers import Pattern, Wrapper, match_trees, build_slot_tree
from tests.compare import assert_rows_equal
from tests.llm.corpus import prose, add_conflicting_columns

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><div class="ad">{other}</div>
        <main><article><header><h1>{title}</h1></header>{body}<aside>{other}</aside>
        <form>Mail: <input></form><section id="comments"><p>{long}</p></section></article></main>
        <footer>{other}</footer>""",
    "meaningless classes": """<div class="a1">Welcome to the site</div><div class="w">
        <div class="l">{links}</div><div class="m"><h1>{title}</h1>{body}
        <div class="n">We use cookies.</div></div><div class="r"><p>{other}</p></div></div>""",
    "bare": """<div><div>Welcome to the site</div>{links}</div><div><h1>{title}</h1>{body}</div>
        <div><div>{other}</div><div>Small print</div></div>""",
    "headline apart": """<div class="t"><h1>{title}</h1></div><div class="b">{body}</div>
        <div class="c">{other}</div>""",
    "table": """<table><tr><td colspan=2>Welcome to the site<tr><td>{links}
        <td><h1>{title}</h1>{body}<tr><td>Small print</table>""",
    "all in a form": """<form><div class="has-sidebar"><article><h1>{title}</h1>{body}
        <p>Follow us for more.</p></article><div class="sideBar widget">{long}</div>
        </div></form>""",
    "rotating advert": """<article><h1>{title}</h1><div class="k">{turn}</div>{body}</article>""",
    "misleading names": """<div class="sidebar-left"><header><h1>Site</h1>{links}</header>
        <div class="post"><div class="post-header"><h1>{title}</h1></div>{body}</div>
        <div class="z"><div class="u"><b>{turn}</b><p>{other}</p></div></div></div>""",
    "long template": """<div class="x"><p>{fixed}</p></div>
        <div class="y"><h2>{title}</h2>{body}</div>""",
}


def make_page(layout, seed):
    """Return the HTML of a synthetic page and its expected main text."""
    title, *paragraphs = [
        prose(100 * seed + k, 40 if k else 5) for k in range(3 + seed % 4)
    ]
    body = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        links=f"<ul>{''.join(f'<li><a href=/{k}>{prose(seed + k, 2)}</a>' for k in range(5))}</ul>",
        other=prose(-seed - 1, 8),
        long=prose(-seed - 1, 400),
        turn=prose(seed % 3, 9, "de"),
        fixed=prose(77, 600),
    )
    html = f"<html><head><title>{title}</title></head><body>{body}"
    return html, " ".join(" ".join([title, *paragraphs]).split())


def extract_pages(*html_pages):
    slot_trees = [build_slot_tree([parse_html(html)]) for html in html_pages]
    return list(map(Wrapper(slot_trees).extract, slot_trees))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_each_layout(layout):
    html_pages, expected_texts = zip(*[make_page(layout, n) for n in range(14)])
    assert extract_pages(*html_pages) == list(expected_texts)


def test_detects_boilerplate_by_tree_alignment_not_markup():
    html_pages = [make_page("meaningless classes", n)[0] for n in range(2)]
    assert "We use cookies." in extract_pages(html_pages[0])[0]
    assert "We use cookies." not in extract_pages(*html_pages)[0]


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    div_pattern = Pattern(
        "div", [Pattern("h2", [Pattern("#text")]), Pattern("p", [Pattern("#text")])]
    )
    pattern = Pattern("html", [Pattern("ul"), div_pattern])
    tree = build_slot_tree([parse_html("<div><h2>a</h2><p>b<p>c</div><ul></ul>")])
    labels = sorted(slot.label for _, slot in match_trees(pattern, tree))
    assert labels == ["#text", "#text", "div", "h2", "html", "p"]


@pytest.mark.parametrize("layout", ["semantic", "bare"])
def test_duplicate_articles_are_not_treated_as_boilerplate(layout):
    html, text = make_page(layout, 3)
    assert extract_pages(*[html] * 10) == [text] * 10


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain &amp; simple", "plain & simple"),
        (
            "<p>un<b>bro</b>ken<br>line\n\t two<p>&lt;p&gt; &#233;&#x1F3B5;",
            "unbroken line two <p> é🎵",
        ),
        ("<p>a<script>x = '</p>'</script>b<!-- <p>c --><style>p {}</style></p>", "ab"),
        (
            "<p>a <span class=ad><span>b</span> c</span>d <i hidden>e</i><button>f</button>",
            "a d",
        ),
        ("<nav>menu<article><h1>a</h1><p>b <a href=x>c</a></article>", "a b c"),
        ("<p title='a > b'>1 < 2</div></b>", "1 < 2"),
        ("<p>a <span class=ad>never closed<p>b", "a b"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article></article><footer>only this</footer>", ""),
        ("<![unknown[ x ]]><p>a</p><![", "a"),
    ],
    ids=range(10),
)
def test_handles_markup_edge_cases(html, text):
    assert extract_pages(html) == [text]


def test_extracts_text_for_every_row_regardless_of_cohort(spark):
    pages = [
        (n, f"HTTP://user@Hot.example:80/{n}", *make_page("bare", n))
        for n in range(150)
    ]
    pages += [
        (200 + n, f"//small.example?{n}", *make_page("meaningless classes", n))
        for n in range(2)
    ]
    long_text = prose(1, 300_000)
    pages += [
        pages[0],
        (None, None, *make_page("semantic", 1)),
        (300, "not a url", *make_page("semantic", 2)),
        (301, "http://hot.example/", None, ""),
        (302, "http://hot.example/", "", ""),
        (
            303,
            "http://long.example/",
            long_text.replace("\n", "<h2></h2><p>"),
            " ".join(long_text.split()),
        ),
    ]
    pages_df = spark.createDataFrame(
        pages, "page_id long, url string, html string, text string"
    )
    actual_df = extract_main_text(
        add_conflicting_columns(pages_df), cohort_bytes=50_000
    )
    assert_rows_equal(actual_df, pages_df.drop("html"))

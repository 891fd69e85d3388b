"""Tests for main-text extraction. All pages are synthetic."""

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from kickstand import session
from kickstand.llm import extraction, queries
from kickstand.llm.corpus import read_table
from kickstand.llm.dom import Page
from tests.compare import assert_rows, values
from tests.llm.made_up import prose

PAGES_SCHEMA = "url string, html string, expected string"

# These templates have no semantic tags or class names. {a} and {b} differ on every page.
NON_SEMANTIC_TEMPLATES = [
    """<div class=k1>Welcome to our site</div><div class=k2><h1>{title}</h1>{body}<div class=k3>Please sign up
    today</div></div><div class=k4>{a}</div><p>All rights reserved""",
    """<table><tr><td><a href=/1>{a}</a> <a href=/2>{b}</a><td><h2>{title}</h2>{body}<tr><td>Contact us</table>""",
    """<div>The Daily Example</div><div><div><h1>{title}</h1></div><div>{body}</div></div><div>Imprint</div>""",
    """<div class=k1>{a}</div><div class=k2><h1>{title}</h1></div><div class=k3>{body}</div><div class=k4>{b}""",
    """<div class=k1><h1>{title}</h1>{body}</div><div class=k2><h2>Readers</h2><p>{a} {b} {a}<p>{b} {a} {b}""",
]
SEMANTIC_TEMPLATES = [
    """<header><h1>{a}</h1></header><nav>{b}</nav><main><article><header><h1>{title}</h1></header>
    <div class="ad-slot">{a}</div>{body}<footer>{b}</footer></article><section id=comments><article>{a}
    </article></section></main><aside><article>{b}</article></aside><div>{a}</div>""",
    """<form id=page><div class=has-sidebar><div class=post><h1>{title}</h1>{body}<form><label>{a}</form></div>
    <div class=sideBar role=complementary>{b}</div><p class=cookieNotice>{a}<ol class=comment-list><li>{b}</ol>""",
]


def site(host, layout, num_pages):
    rng = random.Random(host)
    for i in range(num_pages):
        title, paragraphs = prose(rng, 5), [
            prose(rng, 40) for _ in range(rng.randint(1, 4))
        ]
        paragraphs.insert(1, "The end.")
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        page = layout.format(title=title, body=body, a=prose(rng, 6), b=prose(rng, 6))
        yield f"https://{host}/{i}", page, " ".join([title, *paragraphs])


def assert_extracted(pages_df, **options):
    rows = values(extraction.extract_main_text(pages_df, **options), "text", "expected")
    assert len(rows) == pages_df.count()
    for text, expected in rows:
        assert text == expected


@pytest.mark.parametrize("broadcast_bytes", [session.MAX_BROADCAST_BYTES, -1])
def test_site_tree_removes_boilerplate_without_semantic_markup(
    frames, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages = [
        page
        for i, layout in enumerate(NON_SEMANTIC_TEMPLATES)
        for page in site(f"site{i}.test", layout, 8)
    ]
    assert_extracted(frames.of(PAGES_SCHEMA, pages), use_markup=False)


def test_removes_tagged_boilerplate_regardless_of_site_size(frames):
    sites = [
        site(f"{i}-{size}.test", layout, size)
        for i, layout in enumerate(SEMANTIC_TEMPLATES)
        for size in (1, 6)
    ]
    assert_extracted(
        frames.of(PAGES_SCHEMA, [page for pages in sites for page in pages])
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>{title}</h1>{body}<p>Please <b>sign up</b> for our letter today.</article>",
        "<main><h1>{title}</h1><p>Our readers pay for this site.{body}</main>",
        "<article><p>Read about us and our long history.</article><div class=k1><h1>{title}</h1>{body}</div>",
        "<article>Welcome<div class=k1><h1>{title}</h1>{body}</div></article>",
    ],
)
def test_site_tree_removes_boilerplate_inside_content_tags(frames, layout):
    assert_extracted(frames.of(PAGES_SCHEMA, list(site("a.test", layout, 8))))


def test_near_duplicates_keep_shared_plain_paragraphs(frames):
    rng = random.Random(2)
    texts = [(prose(rng, 8), body) for body in [prose(rng, 60)] * 4 + [prose(rng, 600)]]
    pages = [
        (
            "http://a.test/",
            "<article><h1>{}</h1><p>{}</article>".format(*text),
            " ".join(text),
        )
        for text in texts
    ]
    assert_extracted(frames.of(PAGES_SCHEMA, pages))


def test_duplicate_article_is_not_treated_as_boilerplate(frames):
    rng = random.Random(1)
    articles = [
        [prose(rng, 20) for _ in range(size)] for size in (2, 2, 2, 3, 3, 3, 3, 3, 7)
    ]
    layout = "<p class=k1>Welcome<div class=k2><h1>{}</h1><div>{}</div><p class=k3>Sign up</div>"
    pages = [
        (
            "http://a.test/",
            layout.format(title, "</div><div>".join(paragraphs)),
            " ".join([title, *paragraphs]),
        )
        for title, *paragraphs in articles + articles[-1:] * 3
    ]
    assert_extracted(frames.of(PAGES_SCHEMA, pages))


def test_content_importance_is_one_minus_entropy_across_pages(frames):
    texts = [("same", "ab"[i // 2], f"own{i}") for i in range(4)]
    pages = [
        (
            "http://a.test/",
            "<div id=x>{}</div><div id=y>{}</div><div id=z>{}</div>".format(*t),
        )
        for t in texts
    ]
    trees_df = extraction.build_site_trees(frames.of(PAGES_SCHEMA, pages)).filter(
        "parent IS NOT NULL"
    )
    assert_rows(
        trees_df.select("pages", "content", "importance"),
        [(4, 0.0, 0.0), (4, 0.5, 0.45), (4, 1.0, 0.9)],
    )


def test_extracts_sample_articles_with_and_without_markup(spark, sample_folder):
    pages_df = read_table(spark, sample_folder, "pages")
    expected = []
    for page_id, url, page in values(pages_df):
        article = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, sample_folder), expected)
    tree_only_df = extraction.extract_main_text(pages_df, use_markup=False)
    large_site_df = tree_only_df.filter(F.col("url").contains("tionsh.")).drop("html")
    assert len(values(large_site_df)) > 10 and set(values(large_site_df)) <= {
        row[:3] for row in expected
    }


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<P>a<B>b</b>c<br/>d<li>e\n\t f", "abc d e f"),
        (
            "&lt;p&gt; &amp;amp; &#x41;&eacute;&nbsp;x &nothing;",
            "<p> &amp; Aé x ¬hing;",
        ),
        (
            '<script>var a = "</p>";</script><style>p{}</style><title>t</title><!-- <p>c -->x',
            "x",
        ),
        (
            "<p title='a > b'>1 < 2</div></span> y<p hidden>z<p style='display: none'>z",
            "1 < 2 y",
        ),
        (
            "a<span class=ad>b<span>c</span>d</span>e<pre><span class=comment># f</span></pre>",
            "ae # f",
        ),
        ("a<!-- never closed <p>b", "a"),
        ("a<p class='never closed", "a"),
        pytest.param("<div>" * 20_000 + "deep" + "<a x=" * 20_000, "deep", id="deep"),
    ],
)
def test_parses_html_leniently(page, text):
    parsed = Page(page)
    assert parsed.text(set(parsed.boxes)) == text


def test_handles_edge_cases_duplicates_and_column_collisions(frames):
    long_text = "word " * 300_000
    pages = [
        (None, None, ""),
        ("http://a.test/", "", ""),
        (None, "<p>No host", "No host"),
    ]
    pages += [("junk", long_text, long_text.strip())]
    pages += [("http://copies.test/", "<div>Same story</div>", "Same story")] * 4
    pages += [
        ("http://ads.test/", f"<article>Story</article><div>Offer {n}</div>", "Story")
        for n in range(4)
    ]
    assert_extracted(
        frames.of(PAGES_SCHEMA, pages).withColumns(
            {name: F.lit(1) for name in ("text", "host", "row")}
        )
    )
    assert_extracted(frames.of(PAGES_SCHEMA, []))

"""Tests for main text extraction. All sites and pages are synthetic."""

import random

import pytest

from barloom.llm.markup import ParsedPage
from barloom.llm.style_tree import (
    extract_main_text,
    select_content_nodes,
    build_outline,
)
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTML_WITH_BOILERPLATE = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>a = "</p><p>x"</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><!-- <p>old</p> -->
<div id="cookieNotice">We use cookies</div><div class="wrap with-ads"><article class="post tag-social">
<header><h1>Title</h1></header><p>One <b>bold<br><p>Two</p><div class="ad-slot">Buy</div><p hidden>No</p>
<ul><li>Three<li>Four</ul><section class="comments"><article><p>First!</p></article></section></article>
<aside>Other stories</aside></div><form><p>Mail us <input name=a><button>Send</button></form><footer>&copy;</footer>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (HTML_WITH_BOILERPLATE, "Title\nOne bold\nTwo\nThree\nFour"),
        (
            "<P title='a>b'>A &amp; B&#33; &lt;p&gt; &eacute;\n\t x<i>y</i>z 1 < 2",
            "A & B! <p> é xyz 1 < 2",
        ),
        (
            "<div>a<div>b</div>c<hr>d</div></div></p>e<svg><svg></svg><text>f</text></svg>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><p>again</p><p>again</p>",
            "a\nb\nc\nagain\nagain",
        ),
        (
            "<div><a href=a>One</a></div><div>See <a href=c>this</a> for more</div>",
            "See this for more",
        ),
        ("<form><main><p>Wrapped</p></main></form>", "Wrapped"),
        (
            "<div class=content-sidebar><main>Kept</main><div class=sidebar>Not kept</div></div>",
            "Kept",
        ),
        ("<nav>Only a menu</nav>", ""),
        ("cut <script>never closed", "cut"),
        ("<div>" * 20_000 + "deep" + '<a href="' * 20_000, "deep"),
    ],
    ids=range(10),
)
def test_extracts_single_page_content_from_markup(html, text):
    page = ParsedPage(html)
    tree = [{**node, "importance": node["unlinked"]} for node in build_outline(page)]
    assert page.text_of(select_content_nodes(tree, 0.5)) == text


def test_learns_site_template_without_semantic_markup(frame, at_any_size):
    rng = random.Random(0)
    header = generate_text(rng, 15)
    sidebar = generate_text(rng, 150)
    footer = generate_text(rng, 20)
    shared_paragraph = generate_text(rng, 8)
    teasers = [generate_text(rng, 10) for _ in range(2)]

    def render_page(page_id, paragraphs):
        article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        boilerplate = f"<div><p>{sidebar}</p></div><div>{teasers[page_id % 2]}</div><div>{footer}<div>Visit {page_id}</div></div>"
        return f'<div>{header}</div><div><div id="post-{page_id}">{article}</div>{boilerplate}</div>'

    articles = [
        [*(generate_text(rng, 25) for _ in range(rng.randint(1, 4))), shared_paragraph]
        for _ in range(20)
    ]
    articles[3] = [generate_text(rng, 30) for _ in range(2000)]
    urls = ["https://one.example/a", "HTTP://user@ONE.example:80?q", "one.example/b#c"]
    rows = [
        (page_id, urls[page_id % 3], render_page(page_id, article))
        for page_id, article in enumerate(articles)
    ]
    expected = [(*row[:2], "\n".join(article)) for row, article in zip(rows, articles)]

    # Duplicate pages must not be treated as a template, and one site's boilerplate may be another site's content.
    rows += [rows[0]] * 30 + [
        (None, "//two.example", f"<div>{header}</div>"),
        (50, None, "x"),
        (51, urls[0], None),
    ]
    expected += [expected[0]] * 30 + [
        (None, "//two.example", header),
        (50, None, "x"),
        (51, urls[0], ""),
    ]
    assert_rows(
        extract_main_text(with_conflicting_columns(frame(PAGE_SCHEMA, rows))), expected
    )

"""Test main text extraction on synthetic pages, with and without semantic markup."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from crawlsight.llm.html_extraction import extract_main_text
from crawlsight.llm.page_outline import Outline
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, random_text

PAGES = "page_id long, url string, html string"


def assert_extracts(spark, cases: list[tuple]) -> None:
    """Check the extracted text for each ``(page_id, url, html, expected_text)`` case."""
    actual_df = extract_main_text(documents(spark, [case[:3] for case in cases], PAGES))
    assert_same_rows(
        actual_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )


def test_detects_site_boilerplate_by_entropy_alone(cluster):
    rng = random.Random(0)
    header, notice, footer, duplicate_body = (
        random_text(rng, size) for size in (12, 90, 30, 40)
    )
    cases = []
    for page_id in range(30):
        title, body = (
            (random_text(rng, 3), random_text(rng, 40))
            if page_id % 3
            else ("Same", duplicate_body)
        )
        html = (
            f"<div><p>{header}</p></div><table><tr><td>{notice}<td><h2>{title}</h2><p>{body}</table>"
            f"<div><div>{footer}</div><div>Day {page_id}</div></div>"
        )
        cases.append(
            (
                page_id,
                f"https://{'aA'[page_id % 2]}.example/{page_id}",
                html,
                f"{title}\n{body}",
            )
        )
    other_site_case = (
        99,
        "https://b.example/",
        f"<div><p>{header}</p></div><div>{notice}</div>",
        f"{header}\n{notice}",
    )
    assert_extracts(cluster, [*cases, other_site_case])


def test_uses_markup_for_single_page_sites(cluster):
    page_template = (
        "<header><h1>Site</h1></header><nav>Menu</nav><div id=cookie-bar>Accept</div>{}"
        "<aside>More</aside><section class='comments'><article><p>First!</article></section>"
        "<form>Name</form><footer>End</footer>"
    )
    expected_by_html = {
        page_template.format(
            "<article><header><h1>A &amp; B</h1></header><p>x<p>y</article>Tags"
        ): "A & B\nx\ny",
        page_template.format(
            "<div><p>one <b>tw</b>o<br>\n three&nbsp; &#x1F600;</div>"
        ): "one two three 😀",
        page_template.format(""): "",
        "<form><div class=has-sidebar><h1>Title</h1>Body<div class=sidebar>x</div>": "Title\nBody",
        "<ul><li><a href='/a>b'>Home</a><li><a>News</a></ul><p>Text <a>link</a>": "Text link",
        "<main><p>a <span class=ad>Buy</span>b<button>Go</button>": "a b",
        "<main><div hidden>x</div><ol><li>c<li>d": "c\nd",
        "<div><h1>Title</h1>Body</div><div CLASS=commentList><p>Nice</div>": "Title\nBody",
        "<div role=main><p>Body<p style='Visibility: hidden'>x</div><div>Read on</div>": "Body",
        "<title>T</title><script>a='</p>'</script><!--<p>x--><style>p</style>1 < 2 <p": "1 < 2",
        "<div>" * 5_000 + "deep": "deep",
        "<p>word " * 50_000: "\n".join(["word"] * 50_000),
    }
    assert_extracts(
        cluster,
        [
            (n, f"http://{n}.example", *case)
            for n, case in enumerate(expected_by_html.items())
        ],
    )


def test_handles_edge_case_rows(cluster):
    duplicates = [
        (page_id, "http://c.example", "<p>Only text", "Only text")
        for page_id in [1, *range(1, 20)]
    ]
    assert_extracts(
        cluster,
        [*duplicates, (None, None, "a", "a"), (30, "?", None, ""), (31, None, "", "")],
    )
    assert_extracts(cluster, [])


FRAGMENTS = "< > </ <p <div <li <a <nav> </nav> <svg/> <button> </p> </div> = ' <!-- &#9 x".split()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([*FRAGMENTS, " ", "\n"])).map("".join))
def test_arbitrary_markup_yields_normalized_nonempty_blocks(html):
    assert all(
        text == " ".join(text.split()) != "" for _, text in Outline("site", html).blocks
    )

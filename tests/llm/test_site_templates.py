import html
import re

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from nextshelf.llm import jobs
from nextshelf.llm.html_blocks import ParsedPage
from nextshelf.llm.site_templates import (
    extract_main_text,
    find_templates,
    remove_templates,
)
from nextshelf.sources.tables import create_small_df
from tests.llm.samples import (
    assert_extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [*"<>/=\"' a&;", *"<p> </p> <b> </b> <!-- --> <li <svg> <script>".split()]
STORY = generate_text("story", 40)
# Synthetic pages, mapped to the text expected when each is extracted in isolation.
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text &amp; more": "just text & more",
    "<title>T</title><p>a<br>b<p><b>c<p>d</b>e": "a b\n\nc\n\nde",
    "&lt;i&gt; &#233;&#x41; 1 < 2": "<i> éA 1 < 2",
    "<SCRIPT>x='</p>'</SCRIPT><style>p{}</style><!-- <p>c --><p title='a>b'>kept</P>": "kept",
    "<header>H</header><nav>N</nav><div>one<p>two</p>three</div><footer>F": "one\n\ntwo\n\nthree",
    "<div class='cookie-notice'>C</div><form>F<button>B</button></form><p hidden>H<p>kept": "kept",
    "<div><a href=a>Home</a> | <a href=b>News</a></div><p>see <a href=/c>it</a> now": "see it now",
    "<div class='with-sidebar page-ads'><article><header><h1>T</h1></header>"
    "<p>body <span class=ad>A</span></p><aside>S</aside></article><p>teaser</div>"
    "<ol id=comments><li><article>C": "T\n\nbody",
    "<table><tr><td>a<td>b<tr><td>c</table><ul><li class=ad>x<li>y</ul>": "a\n\nb\n\nc\n\ny",
    "<article><h2 id=related-work>W</h2><pre>x <i class=comment>y</i></pre><p id=ad>A": "W\n\nx y",
    "<p>a</br>b</p>c</p>d": "a b\n\nc\n\nd",
    "<div class=cookieBanner>C</div><div id=left-SideBar>S</div><div class=hasAds>kept": "kept",
    # Content wrappers that resemble boilerplate, and boilerplate that resembles a content wrapper.
    f"<form id=page><div id=nav>N</div><h1>T</h1><p>{STORY}</p></form>": f"T\n\n{STORY}",
    f"<div class=content-sidebar-wrap><h1>T</h1>{STORY}<div class=sidebar>S": f"T\n\n{STORY}",
    f"<article class='post comments-open'><h2>T</h2>{STORY}</article>": f"T\n\n{STORY}",
    f"<div class=top-banner><h1>Site</h1></div><form>{STORY}</form>": "",
    f"<div class=sidebar><h1>About</h1>{STORY}</div>short": "short",
    f"<h1>T</h1>short<div class=comment-list><article><h2>Me</h2>{STORY}": "T\n\nshort",
    # Teasers and comments marked up as <article>, and a real article that starts like a teaser.
    f"<main><h1>T</h1>{STORY}<article><a href=/x>Next</a><p>more</article>": f"T\n\n{STORY}",
    f"<article><h1>T</h1>short<section><article>{STORY}</article></section>": "T\n\nshort",
    f"<h1>Site</h1><article><h2><a href=/x>T</a></h2>{STORY}</article>": f"T\n\n{STORY}",
    "&#" + "9" * 5_000 + ";": "\ufffd",
    "<div>" * 20_000 + "deep": "deep",
    "<p>word " * 30_000: "\n\n".join(["word"] * 30_000),
}


def create_pages_df(spark, rows):
    rows = [
        {"page_id": i, "url": url, "html": body} for i, (url, body) in enumerate(rows)
    ]
    return create_small_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)


def collect_texts(df):
    return [row.text for row in sorted(df.select("page_id", "text").collect())]


def wrap_in_template(*paragraphs):
    """Wrap paragraphs in a site template that cannot be detected from its markup alone."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div><p>Welcome</p><p>to our site</p></div><section>{body}</section><div>Imprint</div>"


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_arbitrary_markup_yields_normalized_blocks_and_valid_subtrees(markup):
    page = ParsedPage(markup)
    assert all(
        block.text == " ".join(block.text.split()) != "" for block in page.blocks
    )
    assert all(
        0 <= tree.start < tree.stop <= len(page.blocks) for tree in page.subtrees
    )


def test_handles_standalone_and_edge_case_pages(spark):
    rows = [(url, body) for url in (None, "no host") for body in SINGLE_PAGE_CASES]
    result_df = extract_main_text(
        with_conflicting_columns(create_pages_df(spark, rows))
    )
    assert collect_texts(result_df) == [*SINGLE_PAGE_CASES.values()] * 2
    assert_extra_columns_preserved(result_df.limit(3).collect(), [])


def test_template_removal_is_scoped_to_host(spark, any_limits):
    articles = [
        [generate_text(i, 9), "Imprint"] if i < 20 else [generate_text(i, 9)]
        for i in range(100)
    ]
    rows = [
        (f"https://u@Big.example:8{i}/", wrap_in_template(*article))
        for i, article in enumerate(articles)
    ]
    rows += [("http://small.example/", wrap_in_template("alone"))]
    *texts, other_host_text = collect_texts(
        extract_main_text(create_pages_df(spark, rows))
    )
    assert texts == ["\n\n".join(article) for article in articles]
    assert other_host_text == "Welcome\n\nto our site\n\nalone\n\nImprint"


def test_duplicate_page_content_is_not_treated_as_template(spark):
    articles = ["copied"] * 30 + ["second", "third"]
    rows = [("http://a.example/", wrap_in_template(article)) for article in articles]
    assert collect_texts(extract_main_text(create_pages_df(spark, rows))) == articles


def test_removes_article_blocks_only_if_on_nearly_every_page(spark):
    articles = [[f"story {i}", "a popular quote"][: 1 + i % 2] for i in range(10)]
    pages = [
        "<article><p>" + "<p>".join([*article, "Share this"]) for article in articles
    ]
    pages_df = create_pages_df(spark, [("http://a.example/", page) for page in pages])
    result_df = remove_templates(
        pages_df.filter("page_id < 2"), find_templates(pages_df)
    )
    assert collect_texts(result_df) == ["story 0", "story 1\n\na popular quote"]
    assert [row.n_template_blocks for row in result_df.collect()] == [1, 1]


def test_empty_table(spark):
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


def test_job_extracts_article_text(spark, large_dir):
    expected = set()
    for page in pq.read_table(f"{large_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.add((page["page_id"], page["url"], text, len(text)))
    assert set(jobs.extract_pages(spark, large_dir).collect()) == expected

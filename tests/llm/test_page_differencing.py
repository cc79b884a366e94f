"""Test extraction on synthetic sites with known articles, and alignment against a dynamic-programming LCS."""

import random
import re
from html import unescape

import pytest

from skyledger.llm import page_differencing
from skyledger.llm.html_lines import select_lines_around_headline, extract_page_lines
from skyledger.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
    page_texts,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    index_by_id,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
)


def reference_lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for index, right_item in enumerate(right):
            row.append(
                prev_row[index] + 1
                if left_item == right_item
                else max(prev_row[index + 1], row[-1])
            )
    return row[-1]


@pytest.mark.parametrize("most_cells", [1, 50, 10_000])
def test_alignment_is_longest_common_subsequence(most_cells):
    rng = random.Random(most_cells)
    for _ in range(300):
        left, right = (
            rng.choices(range(rng.randint(1, 9)), k=rng.randrange(40)) for _ in range(2)
        )
        indices, right_iter = longest_common_subsequence(left, right, most_cells), iter(
            right
        )
        assert indices == sorted(set(indices)) and all(
            left[index] in right_iter for index in indices
        )
        assert len(indices) == reference_lcs_length(left, right)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "plain 1 < 2 &amp;&#32;&lt;b&gt; &eacute;&nbsp; x&#xD800;",
            ["plain 1 < 2 & <b> é x\ufffd"],
        ),
        (
            "<P>in<B>li</b>ne\n\ttext<br/>next<p>open<li>item</ul></b>",
            ["inline text", "next", "open", "item"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><!-- <p>c --><style>p{}</style><p title="a>b">seen',
            ["seen"],
        ),
        (
            "<header>h</header><nav>n</nav><p>text<button>b</button> on<form>f</form><footer>c",
            ["text on"],
        ),
        (
            "<div class='cookie-bar'>c</div><p id=comments>r<p hidden>h<p class=adverb>text<p><a href=x>link</a>",
            ["text"],
        ),
        (
            "<p>out<article><header><h1>Head</h1></header><p><a>link</a><div class=ad>a</div><article>reply",
            ["Head", "link"],
        ),
        (
            "<aside><article>a long teaser</article></aside><main><p>text</main><p>out",
            ["text"],
        ),
        (
            "<form><div class=with-sidebar><article>text<aside>s</aside></article></div></form>",
            ["text"],
        ),
        ("<form><nav>n</nav><h1>Head</h1><p>text</form>", ["Head", "text"]),
        (
            "<div><h1>Head</h1><p>text</div><div class=comments><article>a much longer reply</article>",
            ["Head", "text"],
        ),
        (
            "<div><h1>Head</h1><div><p>the text</div></div><div class=x><div>one</div></div>",
            ["Head", "the text"],
        ),
        (
            "<section><h1>Head</h1><p>one</section><section><p>two</section><div>teaser</div>",
            ["Head", "one", "two"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>Back</a></div><p>see <a href=/c>this</a><p>* *",
            ["see this", "* *"],
        ),
        (
            "<div id=header>Site</div><h1>Head</h1><div class='post has-ads'>the whole text",
            ["Head", "the whole text"],
        ),
        (
            "<div><h1>Head</h1><p>one</div><div>advert</div><div><p>2<p>3</div><div><p>legal",
            ["Head", "one", "2", "3"],
        ),
        ("<p>cut <a href='x", ["cut"]),
        ("<div>" * 30_000 + "deep" + "</span>" * 30_000 + "<!--" * 30_000, ["deep"]),
    ],
    ids=range(17),
)
def test_extracts_content_lines_from_single_page(html, lines):
    assert [
        line.text
        for line in select_lines_around_headline(
            [line for line in extract_page_lines(html) if not line.is_furniture]
        )
    ] == lines


def unmarked_page(section, article):
    """Build a page whose boilerplate cannot be identified from its markup."""
    body = "".join(f"<div>{line}</div>" for line in article)
    return f"<div>Welcome to {section}</div><div>All about {section}</div>{body}<div>Write to {section}</div>"


def extract_page_texts(spark, pages):
    rows = [
        {"page_id": page_id, "url": url, "html": html}
        for page_id, (url, html) in enumerate(pages)
    ]
    extracted = index_by_id(
        extract_main_text(
            with_conflicting_columns(table(spark, rows, "pages")).selectExpr(
                "*", "1 AS text"
            )
        ),
        "page_id",
    )
    assert all(
        row[name] == "theirs"
        for row in extracted.values()
        for name in CONFLICTING_COLUMNS
    )
    return [extracted[page_id]["text"] for page_id in range(len(pages))]


def test_removes_section_templates_across_batches_of_large_host(spark, monkeypatch):
    monkeypatch.setattr(page_differencing, "_RUN_PAGES", 8)
    sections = ["news", "recipes", "sport"] * 15
    # The last line repeats template text out of order, so it counts as article content.
    articles = [
        [prose(page_id, 20), prose(-page_id - 100, 30), f"Welcome to {section}"]
        for page_id, section in enumerate(sections)
    ]
    articles = [
        article if page_id == 7 else article[:2]
        for page_id, article in enumerate(articles)
    ]
    hosts = ["http://site.example", "https://SITE.example"]
    pages = [
        (f"{hosts[n % 2]}/{section}/{n}#top", unmarked_page(section, articles[n]))
        for n, section in enumerate(sections)
    ]
    assert extract_page_texts(spark, pages) == [
        " ".join(article) for article in articles
    ]


def test_preserves_article_text_with_duplicates_other_hosts_and_malformed_rows(spark):
    article, other = prose(1, 30_000), prose(2, 20)
    page = unmarked_page("x", [article])
    full_text = f"Welcome to x All about x {article} Write to x"
    cases = [
        ("http://a.example/1", page, article),
        ("http://a.example/1", page, article),
        ("http://a.example/1?ref=2", page, article),
        ("http://a.example/2", unmarked_page("x", [other]), other),
        ("http://b.example/1", page, full_text),
        (None, page, full_text),
        ("", unmarked_page("x", []), "Welcome to x All about x Write to x"),
        ("http://c.example/", None, ""),
        ("::", "", ""),
    ]
    assert extract_page_texts(spark, [case[:2] for case in cases]) == [
        text for *_, text in cases
    ]
    assert extract_page_texts(spark, []) == []


def test_article_element_drops_only_lines_shared_by_all_neighbours(spark):
    articles = [
        [prose(page_id, 30), *["A saying that two quote."] * (page_id in (3, 4))]
        for page_id in range(8)
    ]
    pages = [
        (f"http://a.example/{n}", f"<article><p>{'<p>'.join(lines)}<p>Tell a friend")
        for n, lines in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages) == [" ".join(lines) for lines in articles]


def test_differencing_without_markup_hints_removes_only_shared_lines(spark):
    template = "<nav>Menu</nav><aside>Advert {0}</aside><article>Story {0}</article><footer>Imprint</footer>"
    rows = [
        {"page_id": n, "url": f"//a.example/{n}", "html": template.format(n)}
        for n in range(3)
    ]
    actual = index_by_id(
        extract_main_text(table(spark, rows, "pages"), trust_markup=False), "page_id"
    )
    assert [actual[n]["text"] for n in range(3)] == [
        f"Advert {n} Story {n}" for n in range(3)
    ]


def test_query_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in read_rows(sample_dir, "pages"):
        article = re.search(
            "<article>(.*)</article>", page.pop("html"), re.DOTALL
        ).group(1)
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = page | {"text": text, "n_chars": len(text)}
    assert index_by_id(page_texts(spark, sample_dir), "page_id") == expected

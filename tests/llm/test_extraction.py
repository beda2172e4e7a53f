"""Tests for main text extraction on pages with known articles, with and without semantic markup."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtally.llm import extraction
from adtally.llm.extraction import extract_main_text
from adtally.llm.markup import parse_page
from adtally.llm.queries import page_main_texts
from tests.llm.corpus import physical_plan, random_text, records
from tests.support import to_sorted_rows

BOILERPLATE_PAGE = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style>
<script>var t="</p><article>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header>
<nav><a href="/">Home</a></nav><div id="cookieNotice">We use cookies</div><!-- <p>note</p> -->
<main><article class="post tag-social"><header><h1>The  title</h1></header>
<p title="a > b">One <b>bo</b>ld &amp;lt; caf&eacute;&#33;<br>next\n line<span class="ad">Buy</span>
<p hidden>Unseen<p>1 < 2, see <a href="/x">the long name of a source</a>
<div class="ad-slot">Advert</div><form><label>Mail</label><input></form><ul><li>First<li>Second</ul>
<footer>Filed under</footer><article><p>A reader's reply</p></article></article>
<section id="comments"><p>Nice post, and what a very long comment this one is</p></section></main>
<aside><p>Popular</p></aside><footer>&copy; Site</footer>"""

SINGLE_PAGE_CASES = {
    BOILERPLATE_PAGE: "The title|One bold &lt; café! next line|"
    "1 < 2, see the long name of a source|First|Second",
    "<div><a href=/>Home</a> <a href=/b>News</a></div><div><p>Only</p><p>here": "Only|here",
    "<td>one<br>line<br/> <br />two": "one line|two",
    "<form><div class='layout sidebar-left'><main><p>Wrapped</main></div></form>": "Wrapped",
    f"<div><p>{random_text(1, 50)}</div><section><article>Teaser</article></section>": random_text(
        1, 50
    ),
    "<article><pre><span class=comment># code</span></pre></b></div><p>on": "# code|on",
    "<body><nav>Menu</nav><div class=ad>Advert</div><article></article>": "",
    "<div class=header><h1>Site</h1></div><div class='post comments-on'><h1>A</h1>b</div>": "A|b",
    "no markup <script>never closed": "no markup",
    "": "",
    None: "",
}


def pages(spark, htmls, host="example.org"):
    rows = [
        (page_id, host and f"https://{host}/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def extract_texts(table, **options):
    return [
        row["text"].replace("\n\n", "|")
        for row in records(extract_main_text(table, **options))
    ]


def to_html_paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def test_pages_without_host_are_extracted_from_markup_only(spark):
    assert extract_texts(pages(spark, SINGLE_PAGE_CASES, host=None)) == list(
        SINGLE_PAGE_CASES.values()
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 20_000, 500])
def test_removes_boilerplate_regardless_of_shard_size(spark, shard_bytes):
    """The pages have no semantic markup, and each advert appears on only 2 of the 100 pages."""
    quote = random_text(-1, 20)
    notice = random_text(-2, 60)
    articles = [
        [random_text(100 + n, 30), *[quote] * (n % 3 == 0), random_text(200 + n, 8)]
        for n in range(100)
    ]
    htmls = [
        f"<div>{random_text(300 + n // 2, 50)}</div>"
        f"<div>{to_html_paragraphs([*article, f'Thank you for reading all of our story number {n}'])}</div>"
        f"<div>{notice}</div>"
        for n, article in enumerate(articles)
    ]
    assert extract_texts(pages(spark, htmls), shard_bytes=shard_bytes) == list(
        map("|".join, articles)
    )


@pytest.mark.parametrize("shard_bytes", [1 << 22, 100_000])
def test_removes_infrequent_boilerplate_on_large_host(spark, shard_bytes):
    """A notice longer than the article appears on 1% of the pages, and each advert on only two."""
    articles = [random_text(n, 30) for n in range(3000)]
    htmls = [
        f"<div>{random_text(10_000 + n // 2, 20)}</div><div>{article}</div>"
        + f"<div>{random_text(20_000, 90)}</div>" * (n % 100 == 0)
        for n, article in enumerate(articles)
    ]
    assert extract_texts(pages(spark, htmls), shard_bytes=shard_bytes) == articles


def test_boilerplate_must_repeat_across_distinct_pages_of_same_host(spark):
    shared = random_text(1, 10)
    first = random_text(2, 60)
    second = random_text(3, 60)
    htmls = [
        f"<div>{body}</div><div>{shared}</div><div>{shared}</div>"
        for body in (first, second)
    ]
    assert extract_texts(pages(spark, htmls)) == [first, second]
    multi_host_df = pages(spark, htmls).withColumn(
        "url", F.format_string("http://h%d.org", "page_id")
    )
    assert extract_texts(multi_host_df) == [
        f"{body}|{shared}|{shared}" for body in (first, second)
    ]


@pytest.mark.parametrize("others", [0, 12])
def test_preserves_text_of_duplicate_articles(spark, others):
    articles = [["Title", random_text(1, 40), random_text(2, 9)]] * 6
    articles += [
        [f"Title {n}", random_text(10 + n, 40), random_text(50 + n, 9)]
        for n in range(others)
    ]
    htmls = [
        f"<article><h1>{title}</h1><p>{body}</p><div>{ending}</div></article><div>Ad</div>"
        for title, body, ending in articles
    ]
    assert extract_texts(pages(spark, htmls)) == list(map("|".join, articles))


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=k1>{0}</div><div class=k2><h1>{1}</h1>{2}</div><div class=k3>{3}</div>",
        "<div>{0}</div><div><div class=k1><h1>{1}</h1></div><div class=k2>{2}</div>{3}</div>",
        "<table><tr><td>{0}<td class=k1><h1>{1}</h1>{2}<tr><td class=k2>{3}</table>",
    ],
)
def test_excludes_unmarked_comments_longer_than_article(spark, layout):
    header = f"<a href=/>Home</a> <a href=/a>About</a><p>{random_text(-1, 40)}</p>"
    articles = [
        [random_text(10 + n, 4), random_text(20 + n, 15), random_text(30 + n, 10)]
        for n in range(4)
    ]
    comments = [f"<div class=k9>{random_text(40 + n, 40)}</div>" * 2 for n in range(4)]
    htmls = [
        layout.format(header, title, to_html_paragraphs(body), replies)
        for (title, *body), replies in zip(articles, comments)
    ]
    assert extract_texts(pages(spark, htmls)) == list(map("|".join, articles))


CARDS = [
    "<div><h3>Two remarks</h3><div><div>Ann 2024-05-01</div><p>{0}</div>"
    "<div><div>Bo, 3 days ago</div><p>{1}</div></div>",
    "<div><div><div>Ann, 9:30</div><div>{0}</div></div><div><div>Bo, 9:45</div><div>Yes</div>",
    "<div><ol><li><div>Ann says:</div><p>{0}</p><a href=#>Reply</a></ol></div>",
    "<div><div><a href=/1>Next story</a><p>{0}</div><div><a href=/2>Other</a><p>{1}</div></div>",
    "<div class=k1><p>{0}</p><form><input></form></div>",
    "<div class=k1><h3>Read on</h3><ul><li><a href=/1>One</a><li><a href=/2>Two</a></ul></div>",
]


def test_excludes_unmarked_comments_teasers_and_offers_from_standalone_pages(spark):
    article = ["Title", random_text(1, 30), random_text(2, 30)]
    body = f"<h1>Title</h1>{to_html_paragraphs(article[1:])}"
    htmls = [
        layout.format(body, card.format(random_text(3, 40), random_text(4, 40)))
        for layout in (
            "<article>{0}{1}</article>",
            "<div>{0}{1}</div>",
            "<div>{0}</div>{1}",
        )
        for card in CARDS
    ]
    assert extract_texts(pages(spark, htmls, host=None)) == ["|".join(article)] * len(
        htmls
    )


def test_article_sections_are_not_misclassified_as_cards(spark):
    a, b, c, d = (random_text(seed, 30) for seed in range(4))
    form = "<form><input></form>"
    source = "<p><a href=/s>Source</a></p>"
    bodies = {
        f"<div class=k1>{a}</div><div class=k2><p>{b}</div>": [a, b],
        f"<div class=k1>{a}</div><div class=k2><p>{b}</p>{form}</div>": [a, b],
        f"<p>{a} {b} {a}<div>{to_html_paragraphs([c, d])}{form}</div>": [
            f"{a} {b} {a}",
            c,
            d,
        ],
        f"<div class=k1>{a[:50]}x</div><div class=k2>{to_html_paragraphs([b, c])}": [
            f"{a[:50]}x",
            b,
            c,
        ],
        f"<p>{a[:50]}x<div>{to_html_paragraphs([b, c])}</div>": [f"{a[:50]}x", b, c],
        f"<p>{a}<section><p>{b}{source}</section><section><p>{c}{source}</section>": [
            a,
            b,
            c,
        ],
        f"<p>{a}<div><h2>9:30</h2>{b}</div><div><h2>9:45</h2>{c}</div>": [
            a,
            "9:30",
            b,
            "9:45",
            c,
        ],
        f"<p>{a}<div>Then<div>{b}</div><div>{c}</div><div>{d}</div>{form}": [
            a,
            "Then",
            b,
            c,
            d,
        ],
        f"<p>{a}<table><tr><td>2024-05-01<td>2024-05-02</table>": [
            a,
            "2024-05-01",
            "2024-05-02",
        ],
    }
    for tag in ("article", "div"):
        htmls = [f"<{tag}><h1>Title</h1>{body}" for body in bodies]
        expected = ["|".join(["Title", *blocks]) for blocks in bodies.values()]
        assert extract_texts(pages(spark, htmls, host=None)) == expected


def test_preserves_articles_when_all_host_pages_are_near_duplicates(spark):
    articles = [[random_text(1, 80), random_text(10 + n, 6)] for n in range(8)]
    htmls = [
        f"<article>{to_html_paragraphs(article)}</article>" for article in articles
    ]
    assert extract_texts(pages(spark, htmls)) == list(map("|".join, articles))


def test_prefers_duplicated_unmarked_article_over_unique_advert(spark):
    htmls = [
        f"<div class=a>{random_text(n, 12)}</div><div class=b>{random_text(9, 40)}</div>"
        for n in (1, 2)
    ]
    assert extract_texts(pages(spark, htmls)) == [random_text(9, 40)] * 2


def test_handles_long_pages_edge_case_rows_and_empty_input(spark):
    long_text = random_text(1, 400_000)
    htmls = [
        f"<p>{long_text}",
        "<div>" * 50_000 + "deep" + "</b>" * 50_000,
        "<p>same",
        "<p>same",
        "<a " * 50_000,
    ]
    pages_df = pages(spark, htmls).withColumns(
        dict.fromkeys(["text", "site", "id", "blocks"], F.lit(1))
    )
    assert extract_texts(pages_df) == [long_text, "deep", "same", "same", ""]
    null_keys_df = spark.createDataFrame(
        [(None, None, "x")] * 2, "page_id long, url string, html string"
    )
    assert to_sorted_rows(extract_main_text(null_keys_df)) == [(None, None, "x")] * 2
    assert extract_texts(pages(spark, [])) == []


FRAGMENTS = """< > </ <p> </p> <li> <div </div> <b> </b> <br> <nav> <main> <h1>
    <!-- --> <script> = " ' &#1 & x"""


@given(st.lists(st.sampled_from([*FRAGMENTS.split(), " ", "9" * 5000]), max_size=40))
def test_malformed_html_yields_trimmed_blocks_with_valid_box_indices(fragments):
    blocks, boxes = parse_page("".join(fragments))
    assert all(block.text == " ".join(block.text.split()) != "" for block in blocks)
    assert all(block.box < len(boxes) for block in blocks)


def test_pages_are_parsed_and_shuffled_once(spark, sample_tables):
    result_df = page_main_texts(spark, sample_tables)
    assert all(row["n_chars"] == len(row["text"]) > 0 for row in result_df.collect())
    final_plan = physical_plan(result_df).partition("Initial Plan")[0]
    assert (
        final_plan.count("ArrowEvalPython"),
        final_plan.count("ReusedExchange"),
    ) == (1, 2)


def test_parsed_pages_and_signatures_are_smaller_than_raw_html():
    htmls = pa.array(
        [to_html_paragraphs([random_text(seed, 500)]) for seed in range(40)]
    )
    shard_metadata = {"site": 1, "shard": 0, "shards": 2, "host_pages": 80}
    parsed = extraction._parse_pages(htmls)
    shard = pa.table(
        {name: [value] * len(htmls) for name, value in shard_metadata.items()} | parsed
    )
    signatures = extraction._compute_signatures(shard, extraction.TemplateRules())
    assert pa.table(parsed).nbytes + signatures.nbytes < htmls.nbytes
    assert len(extraction._decompress_rows(signatures)) > 40 * 490

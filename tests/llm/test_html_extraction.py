"""Tests for HTML parsing, repeat detection against brute force and synthetic site extraction."""

import random
import re
from collections import defaultdict
from html import unescape

import numpy as np
import pyarrow as pa
import pytest

from riskgate.llm.html_blocks import extract_content_blocks
from riskgate.llm.html_extraction import MainTextExtractor, page_main_texts
from riskgate.llm.suffix_array import TokenStream, build_suffix_array
from tests.compare import collect_by_key, collect_rows
from tests.llm.samples import prose, table, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"

MARKUP_CASES = {
    "plain \n text": ["plain text"],
    "<p>a <b>b</b>c<p> d&nbsp;&amp;&#233;&lt;i&gt; <br>e": ["a bc", "d &é<i>", "e"],
    "<p>1 < 2 > 0<!-- <p>no --></p></div></b><p title='>'>x<a href=\"": [
        "1 < 2 > 0",
        "x",
    ],
    '<title>t</title><SCRIPT>x="</p>"</SCRIPT><style>p{}</style>a<script>cut': ["a"],
    "<header>h</header><nav>n</nav><p>a<aside>s</aside><form>f</form><footer>c": ["a"],
    "<p class=ad>buy<p class='read add'>a<div id='cookieBar'><p>ok</div><p>b": [
        "a",
        "b",
    ],
    "<div hidden>x</div><p style='display: none'>y</p><svg/><p>a<button>go</button>": [
        "a"
    ],
    "<body class=sidebar><div class=has-sidebar><p>a": ["a"],
    "<div><a href=/>Home</a> <a href=/x>News</a></div><p>see <a>it</a> now": [
        "see it now"
    ],
    "<p>x<article><header><h1>T</h1></header><p>a<article>reply</article></article>": [
        "T",
        "a",
    ],
    "<article><h1>T</h1><div class=comments><p>first!</div></article><article>more": [
        "T"
    ],
    "<article>teaser</article><div>a story without any markup</div>": [
        "teaser",
        "a story without any markup",
    ],
    "<p>x<main><ul><li class=share>s<li>a<li>b</ul></main>": ["a", "b"],
    "<form><nav>n</nav><h1>T</h1><p>a</form>": ["T", "a"],
}


@pytest.mark.parametrize("html", MARKUP_CASES)
def test_extracts_content_blocks_without_boilerplate(html):
    assert extract_content_blocks(html)[0] == MARKUP_CASES[html]


@pytest.mark.parametrize(
    "piece", ["<div>", "</i>", "<a b='", "<!--", "<script>", "<", "<a =  "]
)
def test_pathological_markup_is_parsed_in_one_pass(piece):
    assert extract_content_blocks("<p>a</p>" + piece * 100_000)[0][0] == "a"


@pytest.mark.parametrize("depth", [2, 5, 8])
def test_suffix_array_finds_token_runs_shared_by_distinct_pages(depth):
    rng = random.Random(depth)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(60)))
        for _ in range(40)
    ]
    stream = TokenStream.of(pa.array(texts), np.arange(40) % 30, depth)
    runs = [
        tuple(stream.tokens[pos : pos + depth]) for pos in range(len(stream.tokens))
    ]
    assert [runs[pos] for pos in build_suffix_array(stream.tokens, depth)[0]] == sorted(
        runs
    )

    pages_by_run = defaultdict(set)
    starts = np.flatnonzero(stream.starts_run)
    for pos in starts:
        pages_by_run[runs[pos]].add(stream.page_of[pos])
    page_counts = {
        stream.run_hashes[pos]: len(pages_by_run[runs[pos]]) for pos in starts
    }
    expected = {
        run_hash: count for run_hash, count in page_counts.items() if count >= 3
    }
    actual_hashes, actual_counts = stream.repeated_runs(3)
    assert expected and dict(zip(actual_hashes, actual_counts)) == expected
    assert (stream.pages_containing(actual_hashes) == actual_counts).all()


def test_removes_repeated_boilerplate_without_semantic_markup_regardless_of_sharding(
    cramped,
):
    rng = random.Random(8)
    header, footer, promo, quote, *ads = (prose(rng, 11) for _ in range(9))
    articles = [prose(rng, 60) for _ in range(60)] + [prose(rng, 60)] * 30
    with_quotes = [
        f"{article}\n{quote}" if i < 4 else article
        for i, article in enumerate(articles)
    ]

    def to_divs(*texts: str) -> str:
        return "".join(
            f"<div>{line}</div>" for text in texts for line in text.split("\n")
        )

    cases = []
    for i, article in enumerate(articles):
        # Every block of a duplicated page repeats, so the ad is kept to avoid losing the article.
        ad = ads[i % 5]
        expected = article if i < 60 else f"{article}\n{ad}"
        cases.append(
            (
                f"https://Soup.example/{i}",
                to_divs(header, article, ad, footer),
                expected,
            )
        )
    cases += [
        ("//marked.example", f"<article>{to_divs(article, promo)}</article>", article)
        for article in with_quotes[:10]
    ]
    cases += [
        (
            "http://lone.example",
            to_divs(header, articles[0]),
            f"{header}\n{articles[0]}",
        )
    ]
    pages = table(cramped, [(i, *case) for i, case in enumerate(cases)], PAGE_SCHEMA)
    for extractor in (MainTextExtractor(), MainTextExtractor(shard_pages=7)):
        actual = collect_by_key(extractor.extract(pages), "page_id")
        assert [actual[i]["text"] for i in range(len(cases))] == [
            case[2] for case in cases
        ]
        assert [actual[i]["n_repeated_blocks"] for i in (0, 89, 90, 100)] == [
            3,
            2,
            1,
            0,
        ]


@pytest.mark.parametrize("shard_pages", [16, 1_000])
def test_repeat_threshold_is_three_pages_regardless_of_host_size(spark, shard_pages):
    rng = random.Random(10)
    notice, quote, ad = (prose(rng, 11) for _ in range(3))
    articles = [prose(rng, 60) for _ in range(397)] + [prose(rng, 60)] * 3
    extras = [notice] * 3 + [quote] * 2 + [""] * 375 + [ad] * 20
    texts = [f"{article}\n{extra}".strip() for article, extra in zip(articles, extras)]
    markup = ["<div>" + text.replace("\n", "</div><div>") for text in texts]
    markup[2] = f"<article>{markup[2]}</article>"
    pages = table(
        spark,
        [(n, "//large.example", html) for n, html in enumerate(markup)],
        PAGE_SCHEMA,
    )
    actual = collect_by_key(
        MainTextExtractor(shard_pages=shard_pages).extract(pages), "page_id"
    )
    assert [actual[n]["text"] for n in range(400)] == [
        *articles[:2],
        *texts[2:5],
        *articles[5:],
    ]


def test_preserves_row_count_and_counts_duplicate_rows_as_one_page(spark):
    long_text = prose(random.Random(9), 200_000)
    sentence = "nine words that a repeated row must not lose"
    rows = [
        (1, None, None),
        (2, "not a url", ""),
        (None, None, "😀"),
        *[(3, "//a", sentence)] * 9,
    ]
    rows += [(4, "//a", long_text.replace("\n", "<p>"))]
    pages = add_conflicting_columns(
        table(spark, rows, PAGE_SCHEMA), "text", "host", "shard"
    )
    actual = MainTextExtractor().extract(pages).select("n_chars", "text").collect()
    assert sorted(actual) == [
        (len(text), text) for text in ["", "", "😀", *[sentence] * 9, long_text]
    ]
    assert MainTextExtractor().extract(pages.limit(0)).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    actual = collect_by_key(page_main_texts(spark, sample_dir), "page_id")
    for page in collect_rows(spark.read.parquet(f"{sample_dir}/pages.parquet")):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        assert actual[page["page_id"]]["text"] == "\n".join(filter(None, blocks))

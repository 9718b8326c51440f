"""Test extraction on synthetic sites, and the suffix array against brute-force substring counts."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from ratebook.llm.extraction import ExtractionOptions, extract_text
from ratebook.llm.suffixes import find_shared_substrings, build_suffix_array
from tests.llm.support import prose, make_df
from tests.support.compare import assert_same_rows


def run_extraction(spark, rows, **options):
    pages = make_df(spark, "page_id long, url string, html string", rows)
    return extract_text(pages, ExtractionOptions(**options)).select("page_id", "text")


@pytest.mark.parametrize("length", [1, 3, 8])
def test_suffix_array_matches_brute_force_substring_counts(length):
    rng = Random(length)
    pages = [rng.choices(range(2), k=rng.randrange(25)) for _ in range(30)]
    tokens = [token for page in pages for token in page]
    suffix_array, _ = build_suffix_array(np.array(tokens), length)
    assert (prefixes := [tokens[pos : pos + length] for pos in suffix_array]) == sorted(
        prefixes
    )

    page_ids = np.array([page_id for page_id, page in enumerate(pages) for _ in page])
    page_substrings = (
        set(zip(*(page[offset:] for offset in range(length)))) for page in pages
    )
    counts = Counter(
        substring for substrings in page_substrings for substring in substrings
    )
    for min_pages in (1, 3):
        starts = find_shared_substrings(np.array(tokens), page_ids, length, min_pages)
        actual = sorted(tuple(tokens[pos : pos + length]) for pos in starts)
        assert actual == sorted(
            substring for substring, n in counts.items() if n >= min_pages
        )


@pytest.mark.parametrize("shard_bytes", [1, 2**30])
def test_removes_repeated_boilerplate_without_semantic_markup(spark, shard_bytes):
    """The other host is padded to exceed the site's size, so only `shard_bytes` splits the site."""
    rng = Random(7)
    header, footer, *ads = (prose(rng, 14) for _ in range(22))
    articles = [[prose(rng, 20), prose(rng, 30)] for _ in range(400)]
    articles[1] = articles[2] = articles[0]
    rows = [
        (
            n,
            f"https://user@News.example.com:80/{n}",
            f"<div>{header}</div><div><p>{first}<p>{second}</div>"
            f"<div>{ads[n % 20]}</div><div>{footer} {n}</div>",
        )
        for n, (first, second) in enumerate(articles)
    ]
    rows.append((400, "http://other.example.com", f"<div>{header}</div>" + " " * 2**21))
    expected = [*enumerate(map("\n\n".join, articles)), (400, header)]
    assert_same_rows(run_extraction(spark, rows, shard_bytes=shard_bytes), expected)


def test_removes_host_boilerplate_but_keeps_quotes_and_duplicate_articles(spark):
    rng = Random(8)
    boilerplate = prose(rng, 12)
    quote = prose(rng, 20)
    duplicate_text = prose(rng, 90)
    bodies = [[prose(rng, 40), *[quote] * (n < 4)] for n in range(10)]
    rows = [
        (
            n,
            "http://a.example",
            f"<article><p>{'<p>'.join(body)}<p>{boilerplate}</article>",
        )
        for n, body in enumerate(bodies)
    ]
    rows += [
        (n, "http://b.example", f"<article><h1>{n}</h1>{duplicate_text}")
        for n in range(10, 20)
    ]
    rows += [(20, "http://c.example", f"<p>{duplicate_text}")] * 6
    expected = [*enumerate(map("\n\n".join, bodies)), *[(20, duplicate_text)] * 6]
    expected += [(n, f"{n}\n\n{duplicate_text}") for n in range(10, 20)]
    assert_same_rows(run_extraction(spark, rows), expected)


MARKUP_CASES = {
    None: "",
    "": "",
    "plain  text": "plain text",
    "<title>T</title><style>p{}</style><script>x='</p>'</script><!-- c --><p>a": "a",
    "<p>a &amp; b&#33; &eacute;&lt;i&gt;\n\t c<br>d</p><p> </p><p>e": "a & b! é<i> c d\n\ne",
    "<p><b>un<i>closed<p>next</b> one</span>": "unclosed\n\nnext one",
    "<header>h</header><nav>n</nav><aside>s</aside><form>f</form>a<footer>f</footer>": "a",
    "<p class='top-ad'>buy<p class='read has-sidebar'>a<div id='comments'><article>c": "a",
    "out<article><header><h1>T</h1></header>a<button>x</button> b<p hidden>h</article>": "T\n\na b",
    "<ul><li><a href=/>Home</a><li>see <a href=/>this</a> long item</ul>": "see this long item",
    "<body class='sidebar'><div role=banner>b</div><![bad[ x ]]><main>a</main>": "a",
    "<div>" * 5_000 + "deep " * 50_000: " ".join(["deep"] * 50_000),
}


def test_parses_markup_of_pages_without_host(spark):
    rows = [
        (n, [None, "", "no host"][n % 3], html) for n, html in enumerate(MARKUP_CASES)
    ]
    expected = [*enumerate(MARKUP_CASES.values()), (None, "a")]
    assert_same_rows(
        run_extraction(spark, [*rows, (None, "http://x.example", "a")]), expected
    )


def test_handles_empty_table_and_host_with_only_empty_pages(spark):
    assert run_extraction(spark, []).isEmpty()
    assert_same_rows(run_extraction(spark, [(1, "http://x.example", None)]), [(1, "")])


def test_handles_host_with_all_rows_in_one_shard(spark):
    text = prose(Random(9), 50)
    rows = [(1, "http://x.example", text)] * 300
    assert_same_rows(run_extraction(spark, rows, shard_bytes=1), [(1, text)] * 300)

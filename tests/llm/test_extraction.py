"""Tests for main text extraction. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_rows
from tokentide.llm import page_layouts, queries
from tokentide.llm.crf import Crf, compute_pair_marginals
from tokentide.llm.extraction import (
    extract_pages,
    label_blocks,
    label_by_markup,
    train_extractor,
)
from tokentide.llm.html_blocks import extract_leaf_blocks
from tokentide.session import create_small_dataframe

LABELLED_SCHEMA = "page_id bigint, html string, main_text string"


def labelled_page(seed: int, n_paragraphs: int = 6) -> tuple[int, str, str]:
    """Generate a labelled page using semantic tags or class names, with an ad in the article and comments below it."""
    rng = random.Random(seed)

    def generate_text() -> str:
        return " ".join(prose(rng.random(), rng.choice([1, 5, 40])).split())

    def render_section(tag: str, class_name: str, content: str) -> str:
        return (
            f"<{tag}>{content}</{tag}>"
            if seed % 2
            else f'<div class="{class_name}">{content}</div>'
        )

    blocks = [
        generate_text() for _ in range(1 + rng.randint(n_paragraphs // 3, n_paragraphs))
    ]
    body = [f"<p>{block}</p>" for block in blocks[1:]]
    body.insert(rng.randrange(len(body)), f'<div class="ad">{generate_text()}</div>')
    sections = [
        render_section(
            "nav",
            "menu",
            "".join(f'<li><a href="/">{prose(i, 1)}</a>' for i in range(4)),
        ),
        render_section("article", "story", f"<h1>{blocks[0]}</h1>{''.join(body)}"),
        f'<div id="comments"><p>{generate_text()}</p><p>{generate_text()}</p></div>',
        render_section("footer", "bottom", generate_text()),
    ]
    return seed, "".join(sections), "\n\n".join(blocks)


def pages(spark, rows: list[tuple]):
    rows_without_urls = [(page_id, None, html) for page_id, html, *_ in rows]
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows_without_urls, "page_id bigint, url string, html string"
        )
    )


@pytest.fixture(scope="module")
def extractor(spark):
    rows = [
        *map(labelled_page, range(60)),
        labelled_page(60, 600),
        (None, None, ""),
        (61, "<p>unlabelled", None),
    ]
    return train_extractor(
        with_conflicting_columns(create_small_dataframe(spark, rows, LABELLED_SCHEMA))
    )


def test_extracts_held_out_and_edge_case_pages(spark, extractor):
    rows = [
        *map(labelled_page, range(100, 140)),
        labelled_page(100),
        labelled_page(141, 9000),
    ]
    rows += [
        (1, None, ""),
        (None, "", ""),
        (2, '<nav><li><a href="/">home</a></nav>', ""),
    ]
    expected = [(page_id, None, text, len(text)) for page_id, _, text in rows]
    assert_same_rows(extract_pages(pages(spark, rows), extractor), expected)
    assert extract_pages(pages(spark, []), extractor).collect() == []


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<P>a <B>b</B>c\n\t d<p>&lt;e&gt; &amp;amp; &#233;&#xE9;&copy",
            ["a bc d", "<e> &amp; éé©"],
        ),
        (
            "<!DOCTYPE html><head><title>t</title><style>p{}</style><script>'</p>'</script></head>x",
            ["x"],
        ),
        ("a<!-- <p>b --> c<![CDATA[d]]><?php e ?>", ["a c"]),
        ("<p title='a>b' x=\"c>d\">1 < 2 <3", ["1 < 2 <3"]),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        ("</div></p><ul><li>a<li>b</ul><td>c<td>d", ["a", "b", "c", "d"]),
        ("<p>a<svg/> b <svg><text>c</text></svg>d", ["a b d"]),
        ("kept<script>never closed", ["kept"]),
        ("kept<!-- never closed", ["kept"]),
        ("&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";", ["A �"]),
        ("<div>" * 100_000 + "deep", ["deep"]),
        ("kept" + '<a href="' * 100_000, ["kept"]),
    ],
    ids=range(12),
)
def test_extracts_blocks_from_malformed_html(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


# Pairs of HTML to insert into an article and the blocks it should add to the extracted text.
HTML_SNIPPETS = [
    (
        '<section id="history"><h2>History</h2><p>It was built in 1802.</p></section>',
        "History|It was built in 1802.",
    ),
    (
        '<section id="related-work"><h2 id="discussion">Talk</h2><p>Others tried.</p></section>',
        "Talk|Others tried.",
    ),
    (
        '<div class="commentary">Our critic thinks otherwise.</div>',
        "Our critic thinks otherwise.",
    ),
    ("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold.</p>", "Let x=2 hold."),
    (
        "<details><summary>Sources</summary>The parish records.</details>",
        "Sources|The parish records.",
    ),
    (
        "<p>It opened <relative-time>last week</relative-time> at noon.</p>",
        "It opened last week at noon.",
    ),
    (
        '<p>See <a title="a hidden gem" href="/x">the weir</a> from the path.</p>',
        "See the weir from the path.",
    ),
    ('<pre><code>x = 1 <span class="comment"># one</span></code></pre>', "x = 1 # one"),
    ("<table><thead><tr><th>Year<tbody><tr><td>1802</table>", "Year|1802"),
    (
        '<p>The wheel <span class="advert">Buy <span>cheap</span> flour!</span> turns.</p>',
        "The wheel turns.",
    ),
    ('<ins class="adsbygoogle advert">Buy our flour today and save.</ins>', ""),
    ('<img class="ad" src="x"><amp-ad>Holidays by the sea.</amp-ad>', ""),
    (
        "<aside><p>Read also our long story on the bridges of the county.</p></aside>",
        "",
    ),
    ("<form><p>Get our letter every week.</p><button>Send</button></form>", ""),
    ('<div class="comments"><p>I went there as a child and loved it.</p></div>', ""),
    ("<div hidden>Nobody sees this sentence.</div>", ""),
]


def make_labelled_page(
    snippet_html: str, snippet_text: str, depth: int = 0
) -> tuple[str, str]:
    opening = "The old mill by the river has ground corn for two centuries."
    ending = "It is open on Sundays."
    article = f"<article><h1>The mill</h1><p>{opening}</p>{snippet_html}<p>{ending}</p></article>"
    comments = '<div class="comments"><p>What a lovely piece, thank you so much for writing it.</p></div>'
    html = f'{"<div>" * depth}<nav><a href="/">Home</a></nav>{article}{comments}<footer>© The Post</footer>'
    return html, "\n\n".join(
        filter(None, ["The mill", opening, *snippet_text.split("|"), ending])
    )


def test_page_texts_is_exact_on_handwritten_pages_and_accurate_on_held_out_layouts(
    spark, small_sample, tmp_path
):
    handwritten = [
        *[make_labelled_page(*snippet) for snippet in HTML_SNIPPETS],
        make_labelled_page("", "", 600),
        make_labelled_page("", "", 50_000),
    ]
    held_out = list(map(page_layouts.labelled_page, range(10_000, 10_400)))
    synthetic_df = pages(
        spark, [(-1 - i, html) for i, (html, _) in enumerate(handwritten + held_out)]
    )
    sample_df = spark.read.parquet(f"{small_sample}/pages.parquet")
    sample_df.union(synthetic_df.select(sample_df.columns)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    extracted_df = (
        queries.page_texts(spark, str(tmp_path))
        .filter("page_id < 0")
        .selectExpr("-page_id", "text")
    )
    texts = [text for _, text in to_sorted_rows(extracted_df)]
    assert texts[: len(handwritten)] == [text for _, text in handwritten]

    actual_blocks, expected_blocks = (
        {
            (i, block)
            for i, text in enumerate(page_texts)
            for block in text.split("\n\n")
        }
        for page_texts in (texts[len(handwritten) :], [text for _, text in held_out])
    )
    assert len(actual_blocks & expected_blocks) > 0.95 * max(
        len(actual_blocks), len(expected_blocks)
    )


def test_page_texts_returns_no_rows_for_empty_input(spark, tmp_path):
    pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.page_texts(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("n_paragraphs", [190, 210])
def test_labels_repeated_paragraphs_but_not_matching_boilerplate(n_paragraphs):
    blocks = extract_leaf_blocks(
        "<nav>Title</nav><h1>Title</h1>"
        + "<p>same</p>" * n_paragraphs
        + "<footer>same</footer>"
    )
    labels = label_blocks(
        blocks, "\n\n".join(["Title", "absent", *["same"] * n_paragraphs])
    )
    assert labels == [False, *[True] * (1 + n_paragraphs), False]


def test_label_by_markup_only_labels_plain_articles(spark):
    plain_html = "<nav>menu</nav><article><h1>Title</h1><p>text</p></article>"
    rows = [
        (1, plain_html),
        labelled_page(3),
        (4, plain_html * 2),
        (5, "<p>text</p>"),
        (6, None),
    ]
    assert to_sorted_rows(label_by_markup(pages(spark, rows)).drop("html")) == [
        (1, "Title\n\ntext")
    ]


def test_training_requires_labels(spark):
    with pytest.raises(ValueError, match="no labelled"):
        train_extractor(create_small_dataframe(spark, [], LABELLED_SCHEMA))


def score_all_labellings(scores: np.ndarray) -> dict[tuple, float]:
    """Return the score of every possible label sequence of a linear chain."""
    return {
        labels: sum(
            scores[i, prev_label, label]
            for i, (prev_label, label) in enumerate(zip((0, *labels), labels))
        )
        for labels in product((0, 1), repeat=len(scores))
    }


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_highest_scoring_label_sequence(seed):
    rng = np.random.default_rng(seed)
    weights = rng.normal(size=7)
    transitions = rng.normal(size=(2, 2, 2))
    flags = rng.integers(2, size=7)
    path_scores = score_all_labellings(
        transitions[flags] + weights[:, None, None] * [0, 1]
    )
    crf = Crf(
        {str(i): weight for i, weight in enumerate(weights.tolist())},
        transitions.tolist(),
    )
    assert tuple(crf.decode([[str(i), "unknown"] for i in range(7)], flags)) == max(
        path_scores, key=path_scores.get
    )


def test_pair_marginals_match_brute_force():
    lengths = np.array([1, 5, 3])
    scores = np.random.default_rng(1).normal(size=(9, 2, 2))
    expected = np.zeros_like(scores)
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        for labels, path_score in score_all_labellings(
            scores[start : start + length]
        ).items():
            expected[
                np.arange(start, start + length), (0, *labels[:-1]), labels
            ] += np.exp(path_score)
    assert compute_pair_marginals(scores, lengths) == pytest.approx(
        expected / expected.sum(axis=(1, 2), keepdims=True)
    )

"""Main text extraction from web pages, using a conditional random field (CRF) over each page's leaf blocks.

Blocks are labelled jointly, so a short line within an article is kept and a long one among adverts
is dropped. Spark parses and labels a bounded sample of pages, the CRF is fitted on their
features alone, and extraction is then a single pass over all pages without a shuffle.
"""

from bisect import bisect_left
from collections import defaultdict
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    length,
    make_valid_utf8,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tokentide.llm.common import bounded_sample, map_texts, null_to_empty
from tokentide.llm.crf import Crf, fit_crf
from tokentide.llm.html_blocks import (
    BLOCK_SEPARATOR,
    Block,
    extract_block_features,
    flag_container_changes,
    join_blocks,
    extract_leaf_blocks,
    group_by_paragraph,
)
from tokentide.operators.skew import materialize

# Long pages are split into several chains, so that limiting the chain count bounds the training set size.
MAX_CHAIN_BLOCKS = 128
CHAINS_SCHEMA = "array<struct<features: array<array<string>>, flags: array<boolean>, labels: array<boolean>>>"


def label_blocks(blocks: list[Block], main_text: str) -> list[bool]:
    """Return whether each block is in `main_text`, matching paragraphs in order and as close together as possible."""
    candidates = defaultdict(dict)
    for paragraph_blocks in group_by_paragraph(blocks):
        for candidate in (
            [block for block in paragraph_blocks if not block.element.is_inline],
            paragraph_blocks,
        ):
            candidates[join_blocks(candidate)][
                paragraph_blocks[0].paragraph
            ] = candidate
    positions = {
        text: list(by_position) for text, by_position in candidates.items() if text
    }
    matched = []
    end = 0
    for text in (
        " ".join(paragraph.split()) for paragraph in main_text.split(BLOCK_SEPARATOR)
    ):
        if text in positions and positions[text][-1] >= end:
            matched.append(text)
            end = positions[text][bisect_left(positions[text], end)] + 1
    # Match backwards from the end to prefer a headline over the same words in a menu above it.
    main_blocks = set()
    for text in reversed(matched):
        end = positions[text][bisect_left(positions[text], end) - 1]
        main_blocks.update(candidates[text][end])
    return [block in main_blocks for block in blocks]


def _build_labelled_chains(page: str, main_text: str) -> list[tuple[list, list, list]]:
    blocks = extract_leaf_blocks(page)
    columns = (
        extract_block_features(blocks),
        flag_container_changes(blocks),
        label_blocks(blocks, main_text),
    )
    return [
        tuple(column[i : i + MAX_CHAIN_BLOCKS] for column in columns)
        for i in range(0, len(blocks), MAX_CHAIN_BLOCKS)
    ]


def train_extractor(labelled: DataFrame, max_chains: int = 2000) -> Crf:
    """Fit a CRF on pages (`page_id`, `html`) labelled with `main_text`, whose blocks are separated by blank lines.

    Seeded sampling selects at most `max_chains` pages, then at most that many chains of their blocks.
    Pages with a null `main_text` are skipped. Raises `ValueError` if there are no labelled blocks.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(CHAINS_SCHEMA))

    @arrow_udf(CHAINS_SCHEMA)
    def build_chains(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(_build_labelled_chains, pages.to_pylist(), main_texts.to_pylist())
            ),
            arrow_type,
        )

    training_set = labelled.select("page_id", "html", "main_text").where(
        "main_text IS NOT NULL"
    )
    utf8_cols = [make_valid_utf8(null_to_empty(name)) for name in ("html", "main_text")]
    chains = bounded_sample(training_set, max_chains, "page_id").select(
        "page_id", posexplode(build_chains(*utf8_cols))
    )
    return fit_crf(
        chains.orderBy(xxhash64("page_id", "pos"))
        .limit(max_chains)
        .select("col.*")
        .toArrow()
    )


def extract_pages(pages: DataFrame, extractor: Crf) -> DataFrame:
    """Return each page's `page_id`, `url`, the main `text` extracted from its full `html`, and its length `n_chars`.

    The text is the main blocks in page order, separated by blank lines; it is empty if the page is null,
    empty or has no main blocks. Malformed HTML is parsed on a best-effort basis, and a tied block is dropped.
    Duplicate rows get the same text. Empty input gives no rows; other columns are ignored.
    """

    def extract(page: bytes) -> str:
        blocks = extract_leaf_blocks(page.decode(errors="replace"))
        labels = extractor.decode(
            extract_block_features(blocks), flag_container_changes(blocks)
        )
        return join_blocks(compress(blocks, labels))

    texts = pages.select(
        "page_id", "url", map_texts(lambda: extract, "html", "string").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def _extract_unambiguous_article(page: bytes) -> str | None:
    blocks = [
        block
        for block in extract_leaf_blocks(page.decode(errors="replace"))
        if "in:article" in block.element.ancestry
    ]
    boxes = {block.element.box for block in blocks}
    names = {block.element.names for block in blocks}
    is_unambiguous = len(names) == 1 and [
        (box.tag, box.has_headline) for box in boxes
    ] == [("article", True)]
    return join_blocks(blocks) if is_unambiguous else None


def label_by_markup(pages: DataFrame, max_pages: int = 500) -> DataFrame:
    """Automatically label the pages with unambiguous markup in a seeded sample of `max_pages`.

    A page qualifies if it has a single `<article>` containing only a headline and body text.
    """
    sample = bounded_sample(pages.select("page_id", "html"), max_pages, "page_id")
    labelled = sample.withColumn(
        "main_text", map_texts(lambda: _extract_unambiguous_article, "html", "string")
    )
    return materialize(labelled, "labelled").where("main_text IS NOT NULL")

"""Extract the main text of web pages using shallow text features (Kohlschütter, Fankhauser and Nejdl, 2010).

Each page is flattened into text blocks. A decision tree classifies each block as content or boilerplate from
its word count and link density, those of its two neighbours, its enclosing markup, and its position in the page.
"""

from collections.abc import Callable, Iterable
from functools import cache, partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from dialmart.llm.arrays import lengths_to_offsets
from dialmart.llm.decision_tree import Tree, fit_tree
from dialmart.llm.html_blocks import FEATURE_NAMES, text_blocks
from dialmart.llm.page_layouts import MAIN_WORD, generate_example_pages
from dialmart.llm.workers import make_text_block_udf

MAX_DEPTH, MIN_LEAF = 12, 5


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add a `text` column with the `html` blocks that `tree` classifies as content, one per line in document order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    The default tree is trained on the labelled layouts in `page_layouts`.

    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed on a
    best-effort basis, and long pages are not truncated. Rows are processed independently, so
    duplicates and nulls elsewhere have no effect. An existing `text` column is replaced; other
    columns pass through.
    """
    extract_udf = make_text_block_udf(
        pages.sparkSession, partial(main_texts, tree=tree or default_tree()), "string"
    )
    return pages.withColumn("text", extract_udf(col("html").cast("string")))


def train_block_tree(labelled_pages: DataFrame, max_pages: int = 500) -> Tree:
    """Train a custom block classifier on up to `max_pages` rows of `html` and expected `text` (one block per line)."""
    pages = (
        labelled_pages.select("html", "text")
        .dropna()
        .orderBy(xxhash64("html", "text"))
        .limit(max_pages)
    )
    return _fit_block_tree(
        (html, set(text.split("\n")).__contains__) for html, text in pages.collect()
    )


@cache
def default_tree() -> Tree:
    """Return the general-purpose block classifier, trained on generated example pages."""
    return _fit_block_tree(
        (html, lambda text: MAIN_WORD in text) for html in generate_example_pages()
    )


def main_texts(pages: pa.Array, tree: Tree) -> pa.Array:
    """Extract the main text of each HTML page in an Arrow array."""
    texts, features = zip(*map(text_blocks, pages.to_pylist()))
    feature_matrix = np.array(
        [row for page in features for row in page], float
    ).reshape(-1, len(FEATURE_NAMES))
    content_masks = np.split(
        tree.predict(feature_matrix) >= 0.5,
        lengths_to_offsets(list(map(len, texts)))[1:-1],
    )
    return pa.array(
        [
            "\n".join(compress(blocks, mask))
            for blocks, mask in zip(texts, content_masks)
        ]
    )


def _fit_block_tree(pages: Iterable[tuple[str, Callable[[str], bool]]]) -> Tree:
    feature_rows, labels = [], []
    for html, is_main_text in pages:
        texts, features = text_blocks(html)
        feature_rows += features
        labels += map(is_main_text, texts)
    if not feature_rows:
        raise ValueError("the labelled pages hold no text to learn from")
    return fit_tree(
        np.array(feature_rows, float), np.array(labels), MAX_DEPTH, MIN_LEAF
    )

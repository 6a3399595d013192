"""Main-text extraction from HTML with a tree-structured graphical model.

Each DOM node has one of three states: boilerplate (`FURNITURE`), `CONTENT`, or a wrapper around
the content (`FRAME`). The state depends on both the node's features and its parent's state, so a
long reader comment is classified with its thread and a one-word list item with its article.
Sum-product belief propagation computes the marginals, and a text block is kept if its probability
of being content exceeds 0.5.

Null, empty and malformed HTML is parsed on a best-effort basis, and yields an empty string if no
content is found. Pages are processed independently, including duplicates.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from chartrhyme.llm.corpus import map_slices, store, text_or_empty
from chartrhyme.llm.dom import Node, Page, node_features, parse
from chartrhyme.llm.tree_field import Forest, TreeField
from chartrhyme.operators.skew import repartition_small_input

MAX_TRAINING_PAGES = 1000
MAX_TRAINING_PAGE_BYTES = 200_000

FURNITURE, CONTENT, FRAME = range(3)
_PAGES_PER_STEP = 20
_TREE_SCHEMA = "digest long, names array<string>, parent array<int>, depth array<int>, state array<int>"


def sample_pages(pages: DataFrame, max_pages: int, max_bytes: int) -> DataFrame:
    """Take a hash-based sample of up to `max_pages` distinct pages of at most `max_bytes` each."""
    pages = pages.filter(octet_length("html") <= max_bytes)
    digest = xxhash64("html")
    sampled_hashes = store(
        pages.select(digest.alias("drawn")).distinct().orderBy("drawn").limit(max_pages)
    )
    return pages.join(
        broadcast(sampled_hashes), digest == sampled_hashes.drawn, "semi"
    ).dropDuplicates(["html"])


def _extract_article_text(page: Page) -> str | None:
    nodes = page.nodes
    article_indices = [idx for idx, node in enumerate(nodes) if node.tag == "article"]
    if len(article_indices) != 1 or nodes[article_indices[0]].hint == "furniture":
        return None
    content_indices = set(article_indices)
    for idx in range(article_indices[0] + 1, nodes[article_indices[0]].end):
        node = nodes[idx]
        has_headline = any(n.tag == "h1" for n in nodes[idx : min(node.end, idx + 4)])
        is_link_list = node.blocks > 1 and 2 * node.link_chars > node.chars
        is_boilerplate = (node.hint == "furniture" or is_link_list) and not has_headline
        if node.parent in content_indices and not is_boilerplate:
            content_indices.add(idx)
    return "\n".join(
        nodes[idx].text for idx in sorted(content_indices) if nodes[idx].text
    )


def label_by_markup(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> DataFrame:
    """Return weakly labelled rows (`html`, `main_text`) for sampled pages with one `<article>`."""

    def label_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["html"],
            [_extract_article_text(parse(html)) for html in batch["html"].to_pylist()],
        ]

    article_pages = pages.select("html").filter(col("html").contains("<article"))
    sample = sample_pages(article_pages, max_pages, max_bytes)
    labelled_pages = map_slices(
        sample, label_batch, "html string, main_text string", sized_by="html"
    )
    return labelled_pages.filter("main_text != ''")


def _label_nodes(nodes: Sequence[Node], main_text: str) -> list[int]:
    """Label the blocks that align with `main_text`, and propagate the labels to their ancestors."""
    block_indices = [idx for idx, node in enumerate(nodes) if node.text]
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    block_texts = [nodes[idx].text for idx in block_indices]
    matches = SequenceMatcher(None, block_texts, lines).get_matching_blocks()
    content_indices = [
        idx for start, _, size in matches for idx in block_indices[start : start + size]
    ]
    states = [FURNITURE] * len(nodes)
    for idx in content_indices:
        state = CONTENT
        while idx >= 0 and states[idx] == FURNITURE:
            states[idx], node = state, nodes[idx]
            if (
                not node.text
                and idx <= content_indices[0]
                and content_indices[-1] < node.end
            ):
                state = FRAME
            idx = node.parent
    return states


@dataclass(frozen=True)
class Extractor:
    """A trained `TreeField` and its feature-to-id mapping. Id 0 is reserved for unknown features."""

    numbers: Mapping[str, int]
    field: TreeField

    def content_marginals(self, htmls: Iterable[str]) -> list[list[tuple[str, float]]]:
        """Return each page's text blocks in order, paired with their content probabilities."""
        pages = [parse(html) for html in htmls]
        get_feature_id = self.numbers.get
        nodes = [node for page in pages for node in page.nodes]
        feature_names = (
            name for page in pages for row in node_features(page) for name in row
        )
        features = np.array(
            [get_feature_id(name, 0) for name in feature_names]
        ).reshape(len(nodes), -1)
        forest = Forest.of(
            features, *np.array([(node.parent, node.depth) for node in nodes]).T
        )
        probs = iter(self.field.marginals(forest)[0][:, CONTENT].tolist())
        return [
            [(n.text, prob) for n, prob in zip(p.nodes, probs) if n.text] for p in pages
        ]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return each page's `page_id`, `url`, main `text` (one line per block) and `n_chars`."""

        def extract_batch(batch: pa.RecordBatch) -> list:
            scored_pages = self.content_marginals(batch["html"].to_pylist())
            main_texts = [
                "\n".join(text for text, prob in page if prob > 0.5)
                for page in scored_pages
            ]
            return [
                batch["page_id"],
                batch["url"],
                main_texts,
                [len(text) for text in main_texts],
            ]

        source = repartition_small_input(
            pages.select("page_id", "url", text_or_empty("html").alias("html"))
        )
        schema = "page_id long, url string, text string, n_chars long"
        return map_slices(source, extract_batch, schema, sized_by="html")


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> Extractor:
    """Train an extractor on a hash-based sample of up to `max_pages` (`html`, `main_text`) rows.

    Pages with a null `main_text` or larger than `max_bytes` are excluded. If the sample is empty,
    the extractor classifies nothing as content.
    """

    def featurize_batch(batch: pa.RecordBatch) -> list:
        pages = [parse(html) for html in batch["html"].to_pylist()]
        return [
            batch["digest"],
            [[name for row in node_features(page) for name in row] for page in pages],
            [[node.parent for node in page.nodes] for page in pages],
            [[node.depth for node in page.nodes] for page in pages],
            [
                _label_nodes(page.nodes, text)
                for page, text in zip(pages, batch["main_text"].to_pylist())
            ],
        ]

    valid_pages = labelled_pages.select("html", "main_text").dropna()
    sample = sample_pages(valid_pages, max_pages, max_bytes).withColumn(
        "digest", xxhash64("html")
    )
    trees = (
        map_slices(sample, featurize_batch, _TREE_SCHEMA, sized_by="html")
        .toArrow()
        .sort_by("digest")
    )

    vocabulary = pc.unique(pc.list_flatten(trees["names"]))
    batches = []
    for offset in range(0, len(trees), _PAGES_PER_STEP):
        feature_names, *columns = map(
            pc.list_flatten, trees.slice(offset, _PAGES_PER_STEP).columns[1:]
        )
        parents, depths, states = (column.to_numpy() for column in columns)
        features = (
            pc.index_in(feature_names, vocabulary).to_numpy().reshape(len(states), -1)
            + 1
        )
        batches.append((Forest.of(features, parents, depths), states))
    feature_ids = {
        name: feature_id for feature_id, name in enumerate(vocabulary.to_pylist(), 1)
    }
    return Extractor(
        feature_ids, TreeField.fit(batches, len(feature_ids) + 1, n_states=3)
    )

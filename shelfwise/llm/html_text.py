"""The main text of web pages.

Gradient-boosted trees judge every block element of a page by its subtree's
size and density, its tag and attributes, its depth and its siblings.  Decoding
then picks the best consistent choice for the whole tree: a block is kept only
inside kept blocks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import checkpointed
from shelfwise.llm.html_pages import Page, annotated_pages, block_features

#: Annotated pages that train the default model, and its trees.
TRAINING_PAGES, TREES, DEPTH = 1200, 32, 5
PAGES_AT_ONCE = 256


class BlockModel:
    """Trained trees as arrays, so that tasks judge all blocks of many pages at once."""

    def __init__(self, trees: Sequence[tuple[float, list[tuple[int, float, int, int, float]]]]):
        size = max(len(nodes) for _, nodes in trees)
        self.weights = np.array([w for w, _ in trees])
        packed = np.array([nodes + [(-1, 0.0, 0, 0, 0.0)] * (size - len(nodes)) for _, nodes in trees], float)
        self.feature, self.left, self.right = (packed[:, :, i].astype(np.int64) for i in (0, 2, 3))
        self.threshold, self.value = packed[:, :, 1], packed[:, :, 4]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of each block being part of the main text."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for t, weight in enumerate(self.weights):
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                feature = self.feature[t, at]
                down = np.where(rows[each, np.maximum(feature, 0)] <= self.threshold[t, at], self.left[t, at], self.right[t, at])
                at = np.where(feature < 0, at, down)
            total += weight * self.value[t, at]
        return 2 * total


def _tree_nodes(root) -> list[tuple[int, float, int, int, float]]:
    """(feature or -1, threshold, left, right, value) of a trained tree's nodes."""
    nodes: list = []

    def add(node) -> int:
        at = len(nodes)
        nodes.append(None)
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            nodes[at] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()), 0.0)
        else:
            nodes[at] = (-1, 0.0, 0, 0, node.prediction())
        return at

    add(root)
    return nodes


def labelled_blocks(examples: DataFrame) -> DataFrame:
    """(features, label) of every block of the (html, text) ``examples``.  A
    block belongs to the main text if a line of it stands in the block or below."""
    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page, lines = Page(html or ""), set((text or "").split("\n"))
                main = [False] * len(page.blocks)
                for at, run in page.runs:
                    while run in lines and not main[at]:
                        main[at] = True
                        at = page.blocks[at].parent
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block_features(page), pa.list_(pa.float64())), pa.array(main).cast(pa.float64())], ["features", "label"])

    return examples.select("html", "text").mapInArrow(labelled, "features array<double>, label double")


def fit_block_model(examples: DataFrame) -> BlockModel:
    """Trees trained on pages of known main text, one (html, text) row each."""
    data = checkpointed(labelled_blocks(examples).select(array_to_vector("features").alias("features"), "label").coalesce(2))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=3).fit(data)
    return BlockModel([(w, _tree_nodes(tree._java_obj.rootNode())) for w, tree in zip(model.treeWeights, model.trees)])


def default_model(spark: SparkSession) -> BlockModel:
    """The model trained on ``TRAINING_PAGES`` annotated layouts."""
    return fit_block_model(spark.createDataFrame(annotated_pages(TRAINING_PAGES), "html string, text string"))


def main_text(page: Page, odds: Sequence[float]) -> str:
    """The text of the blocks kept by the best choice in which no block is kept
    inside one that is not; one line for each run of text."""
    worth = list(odds)
    for i in range(len(page.blocks) - 1, 0, -1):
        worth[page.blocks[i].parent] += max(0.0, worth[i])
    kept = [True] * len(page.blocks)
    for i, block in enumerate(page.blocks[1:], 1):
        kept[i] = kept[block.parent] and worth[i] > 0
    return "\n".join(text for at, text in page.runs if kept[at])


def extract_main_text(pages: DataFrame, model: BlockModel | None = None, id_col: str = "page_id",
                      url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: page_id, url, text and n_chars.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by a line feed.  Elements hidden by
    their own attributes have no text.  A null page, an
    empty one and one without an article have an empty text.  Without ``model``
    ``default_model`` is trained.
    """
    judge = model or default_model(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                parsed = [Page(html.as_py() or "") for html in batch.column(2).slice(at, PAGES_AT_ONCE)]
                odds = judge.log_odds(np.array([row for page in parsed for row in block_features(page)]))
                ends = np.cumsum([len(page.blocks) for page in parsed])
                texts += [main_text(page, own.tolist()) for page, own in zip(parsed, np.split(odds, ends[:-1]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(extracted, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")

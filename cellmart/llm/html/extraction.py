"""Main text extraction from HTML pages, using a decision tree over shallow text features.

The features are the word count and link density of a block and of its two neighbours (Kohlschütter
et al., "Boilerplate detection using shallow text features", 2010), plus signals from the markup.
The tree is trained with MLlib and applied as a column expression, so pages are not shuffled.
"""

import csv
from collections.abc import Mapping
from dataclasses import dataclass
from importlib.resources import files
from itertools import groupby
from operator import itemgetter

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.llm.html.blocks import (
    BLOCK_SCHEMA,
    MAIN,
    NAMED_CONTENT,
    UNMARKED,
    Block,
    blocks_of,
)
from cellmart.llm.tasks import Batches, slice_by_bytes, map_batches
from cellmart.sources.tables import create_small_dataframe

# Hand-labelled outlines of typical pages: one row per block, or per run of similar blocks.
LABELLED_BLOCKS_PATH = files(__package__) / "labelled_blocks.csv"
MAX_DEPTH = 6

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Split:
    """A decision tree node. Each child is a node or a leaf (True: content, False: boilerplate)."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def extract_text(pages: DataFrame, tree: Split | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each ``(page_id, url, html)`` row.

    The text consists of the content blocks in page order, one per line, and is empty if there are
    none or the html is null. Duplicate rows are preserved, and other columns are ignored. If no
    ``tree`` is given, one is trained on the bundled labelled blocks.
    """

    def parse_blocks(batches: Batches):
        for batch in slice_by_bytes(batches, "html", _SLICE_BYTES):
            yield [
                batch["page_id"],
                batch["url"],
                list(map(blocks_of, batch["html"].to_pylist())),
            ]

    tree = tree or train_tree(load_labelled_pages(pages.sparkSession))
    html_df = pages.select(F.col("page_id").cast("long"), "url", "html")
    blocks_df = map_batches(
        html_df, parse_blocks, f"page_id long, url string, {_blocks_field()}"
    )
    content = F.filter(
        "blocks",
        lambda block, index: _tree_to_column(tree, _block_features(block, index)),
    )
    return blocks_df.select(
        "page_id", "url", F.array_join(content["text"], "\n").alias("text")
    )


def train_tree(labelled_df: DataFrame, max_depth: int = MAX_DEPTH) -> Split:
    """Fit a decision tree to pages whose ``blocks`` each have a ``content`` label of 0 or 1.

    The root always splits on whether the markup places a block in the article. Each subtree is
    trained on its own blocks, so both marked and unmarked blocks are required. This stops rules
    learned for short lines on unmarked pages from dropping short paragraphs in marked articles.
    """

    def build_example(block: Column, index: Column) -> Column:
        values = F.array(*_block_features(block, index).values()).cast("array<double>")
        return F.struct(
            values.alias("values"), block["content"].cast("double").alias("label")
        )

    examples = labelled_df.select(F.inline(F.transform("blocks", build_example)))
    examples = examples.withColumn("features", array_to_vector(F.col("values")))
    feature_names = list(_block_features(F.col("block"), F.lit(0)))
    is_marked = F.col("values")[feature_names.index("region")] > UNMARKED
    classifier = DecisionTreeClassifier(maxDepth=max_depth, maxBins=64, seed=0)
    models = (
        classifier.fit(examples.filter(condition))
        for condition in (~is_marked, is_marked)
    )
    return Split(
        "region",
        UNMARKED,
        *(_convert_tree_node(m._java_obj.rootNode(), feature_names) for m in models),
    )


def load_labelled_pages(spark: SparkSession) -> DataFrame:
    """Load each bundled labelled page in three forms: full markup, class names only, no markup."""
    with LABELLED_BLOCKS_PATH.open(encoding="utf-8") as csv_file:
        rows = [
            row for row in csv.DictReader(csv_file) for _ in range(int(row["times"]))
        ]
    pages = []
    for _, page_rows in groupby(rows, itemgetter("page")):
        blocks = [
            {name: int(row[name]) for name in (*Block._fields[1:], "content")}
            for row in page_rows
        ]
        class_only = [
            b | {"region": NAMED_CONTENT} if b["region"] == MAIN else b for b in blocks
        ]
        pages += [
            (blocks,),
            (class_only,),
            ([block | {"region": UNMARKED} for block in blocks],),
        ]
    return create_small_dataframe(
        spark, _blocks_field(", content int"), pages
    ).coalesce(1)


def _blocks_field(extra_fields: str = "") -> str:
    return f"blocks array<struct<{BLOCK_SCHEMA}{extra_fields}>>"


def _block_features(block: Column, index: Column) -> dict[str, Column]:
    """Build a block's feature columns. Features of a missing neighbour default to 0."""
    features = {name: block[name] for name in ("region", "heading", "sentence")}
    prev_block = F.get("blocks", index - 1)
    next_block = F.get("blocks", index + 1)
    for prefix, col in (("", block), ("previous_", prev_block), ("next_", next_block)):
        features[f"{prefix}words"] = F.coalesce(col["words"], F.lit(0))
        features[f"{prefix}link_density"] = F.coalesce(
            col["linked_words"] / col["words"], F.lit(0)
        )
    features["next_heading"] = F.coalesce(next_block["heading"], F.lit(0))
    return features


def _tree_to_column(tree: Split | bool, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    is_left = features[tree.feature] <= tree.threshold
    return F.when(is_left, _tree_to_column(tree.at_most, features)).otherwise(
        _tree_to_column(tree.above, features)
    )


def _convert_tree_node(node, feature_names: list[str]) -> Split | bool:
    if node.getClass().getSimpleName() == "LeafNode":
        return bool(node.prediction())
    branches = (
        _convert_tree_node(child, feature_names)
        for child in (node.leftChild(), node.rightChild())
    )
    return Split(
        feature_names[node.split().featureIndex()], node.split().threshold(), *branches
    )

"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, xxhash64

from patronage.llm.arrays import iter_chunks
from patronage.llm.block_features import (
    FEATURE_BITS,
    NUM_EDGE_TYPES,
    FEATURES,
    extract_block_features,
    build_feature_matrix,
)
from patronage.llm.corpus import prepare_pages, prepare_session
from patronage.llm.crf import LabelledSequence, LinearChainCrf, fit_crf
from patronage.llm.dom import parse_page
from patronage.llm.layouts import generate_page
from patronage.sources import files

LABELLED_PAGE_SCHEMA = "html string, main_text string"


def _to_labelled_batch(pairs: list[tuple[str, str]]) -> pa.RecordBatch:
    columns = [pa.array([pair[i] for pair in pairs], pa.string()) for i in (0, 1)]
    return pa.record_batch(columns, ["html", "main_text"])


def _sample_by_hash(pages: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` pages with the lowest hashes, regardless of row order. Each task keeps at most that many."""
    return pages.orderBy(xxhash64(*pages.columns)).limit(size)


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 800, first_seed: int = 0
) -> DataFrame:
    """Generate labelled pages in a variety of layouts; see :mod:`patronage.llm.layouts`."""
    prepare_session(spark)

    def generate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_labelled_batch(
                [generate_page(seed) for seed in batch["id"].to_pylist()]
            )
            for batch in batches
        )

    return spark.range(first_seed, first_seed + num_pages, numPartitions=4).mapInArrow(
        generate_partition, LABELLED_PAGE_SCHEMA
    )


def _extract_main_text_from_markup(html: str) -> str | None:
    page = parse_page(html)
    blocks_with_flags = zip(page.blocks, extract_block_features(page)[0])
    article_blocks = [
        (block, flags)
        for block, flags in blocks_with_flags
        if flags & FEATURE_BITS["in_article"]
    ]
    parents = {page.elements[block.element].parent for block, _ in article_blocks}
    text_tag_mask = (
        FEATURE_BITS["is_p"] | FEATURE_BITS["is_h1"] | FEATURE_BITS["is_heading"]
    )
    is_single_article = (
        len(parents) == 1 and article_blocks[0][1] & FEATURE_BITS["is_headline"]
    )
    if is_single_article and all(
        flags & text_tag_mask and not flags & FEATURE_BITS["in_margin"]
        for _, flags in article_blocks
    ):
        return "\n".join(block.text for block, _ in article_blocks)
    return None


def pseudo_label_pages(pages: DataFrame, sample_size: int = 200) -> DataFrame:
    """Sample pages and label those with unambiguous markup: a single article with a headline and plain paragraphs."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _to_labelled_batch(
                [
                    (html, _extract_main_text_from_markup(html))
                    for html in batch["html"].to_pylist()
                ]
            )

    sample = _sample_by_hash(prepare_pages(pages).select("html"), sample_size)
    return sample.mapInArrow(label_partition, LABELLED_PAGE_SCHEMA).filter(
        isnotnull("main_text")
    )


def train_extractor(labelled_pages: DataFrame, max_pages: int = 1000) -> LinearChainCrf:
    """Fit the model on up to ``max_pages`` rows of ``html`` and ``main_text``, which has one block per line.

    Parsing and feature extraction run on the executors; ten bytes per block are collected to the driver for
    training. Rows with a null in either column are skipped. Raises ``ValueError`` if no page has any text.
    """
    prepare_session(labelled_pages.sparkSession)

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            page = parse_page(row["html"])
            labels, (flags, edge_types) = np.zeros(
                len(page.blocks), bool
            ), extract_block_features(page)
            lines = [" ".join(line.split()) for line in row["main_text"].split("\n")]
            matcher = SequenceMatcher(
                None, [block.text for block in page.blocks], lines, autojunk=False
            )
            for start, _, size in matcher.get_matching_blocks():
                labels[start : start + size] = True
            fields = {
                "described": np.array(flags, "<u8"),
                "edges": np.array(edge_types, np.int8),
                "labels": labels,
            }
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in fields.items()}
            )

    sample = _sample_by_hash(
        labelled_pages.select("html", "main_text").dropna(), max_pages
    )
    rows = sample.mapInArrow(
        featurize_partition, "described binary, edges binary, labels binary"
    ).collect()
    sequences = [
        LabelledSequence(
            build_feature_matrix(np.frombuffer(flags, "<u8")),
            np.frombuffer(edge_types, np.int8),
            np.frombuffer(labels, bool),
        )
        for flags, edge_types, labels in rows
        if labels
    ]
    if not sequences:
        raise ValueError("there is no labelled page with text to learn from")
    return fit_crf(sequences, NUM_EDGE_TYPES)


def bootstrap_extractor(
    pages: DataFrame, num_synthetic: int = 800, sample_size: int = 200
) -> LinearChainCrf:
    """Train a model for an unlabelled crawl on synthetic pages and a pseudo-labelled sample of the crawl."""
    labelled_pages = generate_synthetic_pages(pages.sparkSession, num_synthetic).union(
        pseudo_label_pages(pages, sample_size)
    )
    return train_extractor(labelled_pages, num_synthetic + sample_size)


def save_extractor(spark: SparkSession, model: LinearChainCrf, path: str) -> None:
    """Write a model to a new JSON file, with weights keyed by feature name."""
    weights = dict(zip(FEATURES, model.weights.tolist(), strict=True))
    files.write_json_atomic(
        spark, path, {"weights": weights, "transitions": model.transitions.tolist()}
    )


def load_extractor(spark: SparkSession, path: str) -> LinearChainCrf:
    """Load a model written by :func:`save_extractor`. Raises ``ValueError`` if it was trained on different features."""
    saved = files.read_json(spark, path)
    if saved is None:
        raise FileNotFoundError(f"no extractor is saved at {path}")
    if mismatched_features := saved["weights"].keys() ^ set(FEATURES):
        raise ValueError(
            f"{path} differs in the features {', '.join(sorted(mismatched_features))}"
        )
    return LinearChainCrf(
        np.array([saved["weights"][name] for name in FEATURES]),
        np.array(saved["transitions"]),
    )


def predict_main_text(html: str, model: LinearChainCrf) -> str:
    """Return the blocks of a page that the model labels as main content, one per line."""
    page = parse_page(html)
    flags, edge_types = extract_block_features(page)
    return "\n".join(
        block.text
        for block in compress(
            page.blocks, model.decode(build_feature_matrix(flags), edge_types)
        )
    )


def extract_main_text(pages: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and ``text``: its main content blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed. Null or empty html and pages
    without main content yield empty text; a null url stays null. Long, deeply nested and malformed pages are parsed
    in full. Rows with a null id are dropped, ids are deduplicated, and an empty input returns no rows.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "html"):
            texts = pa.array(
                [predict_main_text(html, model) for html in chunk["html"].to_pylist()],
                pa.string(),
            )
            yield chunk.drop_columns("html").append_column("text", texts)

    return prepare_pages(pages).mapInArrow(
        extract_partition, "page_id bigint, url string, text string"
    )

"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve their input columns, including any
extra ones. Every stage drops rows with a null ``doc_id``, deduplicates by ``doc_id`` (keeping the maximum text
value), processes long texts without truncation, and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, struct, when

from patronage.llm import jobs, language, packing, phrase_index, repeats, simhash
from patronage.llm.corpus import deduplicate_by_id, read_table, stored
from patronage.llm.tokens import resolve_tokenizer_path
from patronage.operators.columns import align_columns, quoted
from patronage.operators.joins import broadcast_if_small
from patronage.sources import files
from patronage.sources.workspace import Workspace


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    filtered_df = deduplicate_by_id(docs).join(
        broadcast_if_small(stored(rejected_df.select("doc_id"))), "doc_id", "left_anti"
    )
    return align_columns(filtered_df, docs.columns)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages of the labelled documents in ``sf_dir``.

    Texts without letters, including null and empty ones, are dropped. A null ``lang`` or ``source`` does not
    cause a row to be rejected.
    """
    model = language.TrigramLanguageModel.train(read_table(spark, sf_dir, "documents"))
    predictions = language.identify_languages(
        language.build_document_evidence(docs), "doc_id", model
    )
    return _exclude_rejected(docs, predictions.filter(~col("accepted")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash group. Null and empty texts form one group."""
    duplicate_groups = simhash.find_near_duplicate_groups(
        docs, shingle_words=3, max_distance=3
    )
    return _exclude_rejected(docs, duplicate_groups.filter("doc_id != component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a smaller ID, and update ``n_chars``.

    A document is dropped if all its words are removed. Documents with no words removed, including those with
    null or empty text, are unchanged.
    """
    passthrough_columns = [
        struct(*map(quoted, docs.drop("text").columns)).alias("given"),
        isnotnull("text").alias("had_text"),
    ]
    deduplicated_df = repeats.remove_repeats(docs, carried=passthrough_columns).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated_columns = {
        "text": when(col("had_text"), col("text")),
        "n_chars": when(col("n_removed") > 0, length("text")).otherwise(
            col("given.n_chars")
        ),
    }
    return deduplicated_df.select(
        *(
            updated_columns.get(name, col("given")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    report = phrase_index.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return _exclude_rejected(docs, report.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per segment with its token IDs.

    A null or empty text yields only the end-of-sequence token.
    """
    return jobs.with_piece_checksums(
        packing.pack_documents(
            docs, resolve_tokenizer_path(jobs.TOKENIZER), jobs.SEQUENCE_END_ID
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage writes Parquet output that the next stage reads.

    Rerunning with the same ``output_dir`` and inputs resumes after the last completed stage.
    """
    input_signatures = [
        files.signature(spark, files.join_path(sf_dir, f"{name}.parquet"))
        for name in ("documents", "benchmark")
    ]
    workspace = Workspace.open(spark, output_dir).section("corpus", input_signatures)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.stage(name, partial(stage, spark, docs, sf_dir))
    return docs

"""Jobs that run the corpus operators with production settings over the full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text). When an operator produces text or files, its job returns their counts and digests for auditing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from patronage.llm import (
    extraction,
    language,
    packing,
    phrase_index,
    ppm,
    repeats,
    simhash,
    spotsigs,
    warc,
)
from patronage.llm.adaptive_ppm import compute_adaptive_scores
from patronage.llm.corpus import create_temp_folder, read_table
from patronage.llm.token_files import read_token_files, write_token_files
from patronage.llm.tokens import tokenize, resolve_tokenizer_path
from patronage.operators.columns import union_all

TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2
SEQUENCE_END_ID = 1


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the first document of its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (``doc_id``) and page (``page_id``), training on labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages")
    model = language.TrigramLanguageModel.train(docs)
    doc_languages = language.identify_languages(
        language.build_document_evidence(docs), "doc_id", model
    )
    page_languages = language.identify_languages(
        language.build_page_evidence(pages), "page_id", model
    )
    return union_all(doc_languages, page_languages).select(
        "doc_id", *page_languages.columns
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    pages = read_table(spark, data_dir, "pages")
    texts = extraction.extract_main_text(pages, extraction.bootstrap_extractor(pages))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to compressed token files, then read back each document's offset and checksum."""
    output_path = output_dir or create_temp_folder(spark, "tokens").path
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        tokenize(docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), FILE_END_ID),
        output_path,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_archive_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back the record metadata."""
    output_path = output_dir or create_temp_folder(spark, "warc").path
    warc.write_warc(read_table(spark, data_dir, "pages"), output_path)
    records = warc.resolve_revisits(warc.read_warc(spark, output_path, payloads=False))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
        "offset",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences of 512, 1,024 and 2,048 tokens and return each piece's position."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), SEQUENCE_END_ID
    )
    return with_piece_checksums(pieces).drop("ids")


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum column to packed pieces, after ``length``."""
    leading_cols = ["doc_id", "start", "length"]
    return pieces.select(
        *leading_cols,
        crc32("ids").alias("ids_crc32"),
        *pieces.drop(*leading_cols).columns
    )


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words removed from each document as repeats, with a digest of the remaining words."""
    deduplicated = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a PPM model and a unigram baseline, both trained on a 90% split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    train_docs = docs.filter(~is_held_out)
    model = ppm.PpmModel.train(train_docs)
    baseline = ppm.UnigramBaseline.train(train_docs)
    return (
        model.score(docs)
        .join(baseline.score(docs), "doc_id")
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            lit(baseline.tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
            "bits_per_byte",
        )
    )


def adaptive_ppm_scores(
    spark: SparkSession, data_dir: str, order: int = 4
) -> DataFrame:
    """Compute each document's code length under its own adaptive PPM model: low if repetitive, high if noisy."""
    return compute_adaptive_scores(read_table(spark, data_dir, "documents"), order)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, with a digest of the matched item ids."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return phrase_index.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a SpotSigs similarity of at least 0.7 and label each with its cluster's first document."""
    return spotsigs.cluster_by_similarity(
        spotsigs.fingerprint_documents(read_table(spark, data_dir, "documents"))
    )

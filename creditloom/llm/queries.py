"""Queries that run the corpus operators with production settings, given a Spark session and a tables directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    create_map,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from creditloom.llm.decontamination import with_benchmark_matches
from creditloom.llm.language import fit_language_model, with_language
from creditloom.llm.licenses import BASE_PHRASES, with_licenses
from creditloom.llm.packing import pack, tokenize_and_split
from creditloom.llm.pretokens import resolve_tokenizer_path
from creditloom.llm.quality import compute_quality_scores
from creditloom.llm.simhash import find_near_duplicate_groups
from creditloom.llm.text_classifier import fit_text_classifier
from creditloom.llm.token_counts import build_counter, with_token_counts
from creditloom.llm.warc import read_archive, write_archive
from creditloom.sources.tables import table_path
from creditloom.storage.scratch import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 512
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
BENCHMARK_WINDOW = 10
LANGUAGE_FOLDS = 5
ARCHIVE_SHARD_BYTES = 1 << 25

# DuckDB reference implementation of `benchmark_contamination` for the tests, based on word n-gram matching.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda i: {'start': i, 'passage': array_to_string(words[i:i + width - 1], ' ')}), recursive := true)
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, doc.start, doc.width, doc.start - item.start AS shift
    FROM windows doc JOIN windows item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
), covered AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS word FROM hits)
    GROUP BY id
), runs AS (
    SELECT id, count(*) + max(width) - 1 AS length
    FROM (SELECT *, start - row_number() OVER (PARTITION BY id, item_id, shift ORDER BY start) AS run FROM hits)
    GROUP BY id, item_id, shift, run
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated,
    coalesce((SELECT max(length) FROM runs WHERE runs.id = worded.id), 0) AS longest_match
FROM worded LEFT JOIN covered USING (id)
WHERE NOT is_item
"""


def read_corpus_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = tokenize_and_split(
        docs,
        resolve_tokenizer_path(WORD_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return one row per piece."""
    return packing_layout(read_corpus_table(spark, tables_dir))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest `doc_id` in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, tables_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    docs = read_corpus_table(spark, tables_dir)
    benchmark = read_corpus_table(spark, tables_dir, "benchmark")
    return with_benchmark_matches(docs, benchmark, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    docs = read_corpus_table(spark, tables_dir)
    counts = with_token_counts(
        docs, build_counter(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language. One fold in five is marked `held_out` and excluded from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    docs = read_corpus_table(spark, tables_dir).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a deduplicated WARC archive and read back each page's record."""
    path = scratch_folder(spark, "archive")
    write_archive(
        read_corpus_table(spark, tables_dir, "pages"),
        path,
        shard_bytes=ARCHIVE_SHARD_BYTES,
    )
    records = read_archive(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report where each document mentions the four common licences, plus all its licence labels and their terms."""
    label_by_phrase = create_map(
        *(lit(text) for pair in BASE_PHRASES.items() for text in pair)
    )
    base_notices = F.filter("notices", lambda notice: notice.phrase.isin(*BASE_PHRASES))
    base_labels = sort_array(
        array_distinct(transform("base.phrase", lambda phrase: label_by_phrase[phrase]))
    )
    return (
        with_licenses(read_corpus_table(spark, tables_dir))
        .withColumn("base", base_notices)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.word").alias("first_word"),
            array_max("base.word").alias("last_word"),
            array_join(base_labels, ",").alias("base_labels"),
            array_join("labels", ",").alias("labels"),
            "score",
            "terms",
        )
    )


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score quality and toxicity. Documents have no URL, so `source` is used as the host and `lang` as the path."""
    classifier = fit_text_classifier(docs, labels, ("quality", "toxic"))
    return compute_quality_scores(
        docs, classifier, host=col("source"), path=col("lang"), unwanted=("toxic",)
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, given its text and site."""
    return classify_quality(
        read_corpus_table(spark, tables_dir),
        read_corpus_table(spark, tables_dir, "labels"),
    )

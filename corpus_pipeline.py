"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last returns a subset of its input rows with the schema unchanged, regardless
of column names. Empty input produces empty output. Each stage documents how it handles nulls, ties
and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from creditloom.llm import queries
from creditloom.llm.decontamination import decontaminate
from creditloom.llm.language import fit_language_model, filter_by_language
from creditloom.llm.quality import filter_by_quality
from creditloom.llm.simhash import drop_near_duplicates
from creditloom.session import build_session
from creditloom.storage.scratch import scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely junk or toxic documents. Null text is treated as empty; rows sharing an id are filtered together."""
    return filter_by_quality(
        docs,
        queries.classify_quality(
            docs, queries.read_corpus_table(spark, sf_dir, "labels")
        ),
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that clearly match no corpus language, including null text and text without letters.

    Rows with a null `lang` are evaluated normally. If no row has a language, all texts containing a letter are kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the benchmark. Null and empty texts never match."""
    return decontaminate(
        docs,
        queries.read_corpus_table(spark, sf_dir, "benchmark"),
        queries.BENCHMARK_WINDOW,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences. Null or empty text contributes only its end token."""
    return queries.packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared scratch directory."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

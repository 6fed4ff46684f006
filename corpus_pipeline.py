"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Run ``python corpus_pipeline.py DATA_DIR OUTPUT``. The data directory contains ``documents``,
``labels`` and ``benchmark`` as Parquet, and ``TOKENIZER_DIR`` points to the vocabulary directory.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns, including extra columns of any name. Empty input produces empty output, texts are never
truncated, and nulls in columns other than ``text`` are passed through.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehealth.llm.bpe import encode_texts, read_vocabulary
from routehealth.llm.decontamination import drop_contaminated
from routehealth.llm.jaccard import drop_near_duplicates
from routehealth.llm.lines import drop_repeated_lines
from routehealth.llm.quality import drop_low_quality, select_trusted_documents
from routehealth.llm.queries import read_corpus_table
from routehealth.scratch import keeps_only_result, release
from routehealth.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(
        docs, select_trusted_documents(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents left with no text are dropped, but those that were already null or empty are kept.
    Rows with the same id and text keep the same lines.
    """
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates.

    Null and empty texts never count as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and packed ``ids`` per row. A null text has no tokens."""
    return encode_texts(docs, read_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
        release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )

"""Queries that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routehealth.folders import HadoopFolder
from routehealth.llm.bpe import encode_and_decode, read_vocabulary
from routehealth.llm.decontamination import flag_contaminated
from routehealth.llm.jaccard import jaccard_join
from routehealth.llm.languages import fit_language_model, identify_languages
from routehealth.llm.lines import dedup_lines
from routehealth.llm.pii import find_personal_data
from routehealth.llm.pii_labelers import BASE_KINDS
from routehealth.llm.quality import assess_quality, select_trusted_documents
from routehealth.llm.sharding import ShardTree, assign_shards
from routehealth.llm.substrings import dedup_substrings
from routehealth.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls

NUM_FOLDS = 5

CRAWL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from a data directory.

    A single file of 1 to 128 MiB usually has one row group and would be processed by one task,
    so it is repartitioned across all cores.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    is_single_file = len(df.inputFiles()) == 1
    if (
        is_single_file
        and 2**20 < HadoopFolder(spark, data_dir).size(f"{name}.parquet") < 2**27
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from all documents, keeping the first occurrence."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess document quality, using those labelled good and non-toxic as the trusted set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return assess_quality(
        docs,
        select_trusted_documents(docs, read_corpus_table(spark, data_dir, "labels")),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained on 80% of the documents.

    Documents whose id has a CRC-32 divisible by five are ``held_out`` for measuring accuracy.
    Documents with a null id are in neither split.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return identify_languages(docs, fit_language_model(docs.filter(fold != 0))).select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score", "mixture"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, and count and hash the base spans."""
    base_spans = F.filter("spans", lambda span: span["base"])

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a ``benchmark`` item, and identify the match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    tokenized = encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), read_vocabulary()
    )
    return tokenized.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings from all documents, keeping the first occurrence."""
    return dedup_substrings(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``CRAWL_RULES``, falling back to host reputation."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), CRAWL_RULES)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to eight shards across two regions of two racks each.

    ``grown_shard`` is a document's shard after a ninth shard is added in a third region. ``law``
    is ``key``: placement depends only on the id, and scaling out moves documents only to the new
    shard.
    """
    tree = ShardTree.even(regions=2, racks_per_region=2, shards_per_rack=2)
    expanded_tree = tree.with_shard(region=2, rack=4)
    return assign_shards(read_corpus_table(spark, data_dir, "documents"), tree).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        expanded_tree.place(F.col("doc_id"))["shard"].alias("grown_shard"),
        "region",
        "rack",
    )

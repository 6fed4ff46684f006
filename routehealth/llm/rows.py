"""Helpers for joining results back to their documents with minimal shuffling of text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.scratch import materialize_with_metrics

# Ids may be null or duplicated, so the row key combines the id with a hash of the text.
ROW_KEY = ("doc_id", "text_key")

MAX_BROADCAST_BYTES = 32 * 2**20
_FIXED_ROW_BYTES = 64


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text_key``, ``text`` with invalid UTF-8 replaced, and ``extra_cols``."""
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_key"),
        F.make_valid_utf8(text).alias("text"),
        *extra_cols,
    )


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid column name collisions."""
    return F.struct("*").alias("row")


def corpus_position(*position_cols: str) -> Column:
    """Return a sort key ordering by row key (null ids last), then by ``position_cols``."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY, *position_cols)


def materialize_lookup(
    rows: DataFrame, payload_bytes: Column | None = None
) -> DataFrame:
    """Materialize the small side of a join, and broadcast it if its measured size allows.

    ``payload_bytes`` is the size of a row's strings and arrays. A table larger than
    ``MAX_BROADCAST_BYTES`` falls back to a shuffle join, with the same result.
    """
    row_bytes = F.lit(_FIXED_ROW_BYTES) + (
        0 if payload_bytes is None else payload_bytes
    )
    lookup, metrics = materialize_with_metrics(rows, bytes=F.sum(row_bytes))
    return (
        F.broadcast(lookup)
        if (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES
        else lookup
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

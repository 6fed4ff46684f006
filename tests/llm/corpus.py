"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from tests.helpers import get_executed_plan, make_df

SYLLABLES = "ka lo mi ne ru sa te vo pli dra gen hul fob wix zet quo".split()

# Names that the operators use for their own intermediate and output columns.
COLLIDING_COLUMNS = (
    "row text_key words hashes score kept count size node first shingles lines numbers spans "
    "start end digest ids shard slot place host rule verdict a.b"
).split()


def generate_text(seed, num_words=60, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_words(text, *positions, replacement="changed"):
    words = text.split(" ")
    for position in positions:
        words[position] = replacement
    return " ".join(words)


def make_documents(spark, rows):
    """Create a ``(doc_id, text)`` DataFrame with colliding columns, coalesced to three partitions."""
    return with_colliding_columns(
        make_df(spark, list(rows), "doc_id long, text string")
    ).coalesce(3)


def with_colliding_columns(df):
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("extra")))


def assert_native_plan(df):
    plan = get_executed_plan(df)
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
        if keyword in plan
    ]

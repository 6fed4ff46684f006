import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from routehealth.llm.bpe import decode_ids, read_vocabulary
from tests.helpers import make_df, tuples
from tests.llm.corpus import make_documents, replace_words, generate_text

ITEM = generate_text(900, 30)
FOOTER = "All rights reserved, 2024."
CLEAN_TEXTS = {key: generate_text(key, 80) for key in range(30)}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a synthetic corpus with content for each stage to remove and return its directory."""
    texts = CLEAN_TEXTS | {
        30: "too short",
        31: generate_text(31, 200).replace(" ", " | "),
        32: f"{generate_text(32)}\n{FOOTER}",
        33: f"{generate_text(33)}\nALL RIGHTS RESERVED 2025",
        34: CLEAN_TEXTS[1],
        35: replace_words(CLEAN_TEXTS[2], 0)
        .replace(" ", "\n", 1)
        .replace(" ", "\t", 39)
        .replace(" ", "\n", 1),
        36: f"{generate_text(36)} {ITEM} {generate_text(37)}",
    }
    rows = [(doc_id, text, "xx", None, len(text)) for doc_id, text in texts.items()]
    tables = {
        "documents": (
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (
            [(doc_id, 1, 0) for doc_id in range(20)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": ([(1, ITEM)], "item_id long, text string"),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        make_df(spark, *table).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, data_dir):
    decoded_df = decode_ids(corpus_pipeline.run(spark, data_dir), read_vocabulary())
    expected = CLEAN_TEXTS | {
        32: f"{generate_text(32)}\n{FOOTER}",
        33: generate_text(33),
    }
    assert {doc_id: data.decode() for doc_id, data in decoded_df.collect()} == expected


@pytest.mark.parametrize(
    "name, staying",
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("line_dedup", [None, 1, 2, 3, 3, 4]),
        ("near_duplicates", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3]),
        ("byte_bpe", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, staying):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (None, generate_text(0)),
        (1, None),
        (2, ""),
        (3, generate_text(3)),
        (3, generate_text(3)),
    ]
    docs = make_documents(spark, [*rows, (4, f"{generate_text(4, 30_000)} {ITEM}")])
    docs = docs.withColumn("n_chars", F.lit(None).cast("long"))
    result = stage(spark, docs, data_dir)
    assert tuples(result, "doc_id") == [(doc_id,) for doc_id in staying]
    if name != "byte_bpe":
        assert result.dtypes == docs.dtypes
        assert set(tuples(result, "row", "text_key", "count")) == {("extra",) * 3}
    assert stage(spark, docs.limit(0), data_dir).isEmpty()

from routehealth.llm.__main__ import main


def test_writes_query_result_to_output_dir(spark, sample_dir, sample_texts, tmp_path):
    main(["shard_manifest", sample_dir, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(sample_texts)

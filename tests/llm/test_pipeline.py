"""Tests that each pipeline stage takes effect and leaves clean documents unchanged."""

from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.sources.folders import staged
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, generate_text

BENCHMARK_ITEM = generate_text(30, 1000)


def write_data_folder(spark, folder, docs):
    docs.write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_removes_targeted_content(spark, tmp_path, tokenizer):
    clean_texts = [
        generate_text(3000, 1),
        *(generate_text(100, seed) for seed in range(2, 10)),
    ]
    # The token is a fake credential used only for testing.
    template = generate_text(40, 20) + ' token = "{}" ' + generate_text(40, 21)
    with_secret = template.format("9f2c4e7a1b8d3065cafe71d20b94e6a85c3f07d1")
    texts = [
        *clean_texts,
        with_secret,
        f"{generate_text(50, 22)} {BENCHMARK_ITEM.upper()}",
        clean_texts[1],
        clean_texts[0] + " end",
        "404 - 500",
        None,
    ]
    data_dir = write_data_folder(spark, tmp_path, documents(spark, texts))

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), expected_count in zip(corpus_pipeline.STAGES, [13, 11, 10, 10]):
        input_docs = docs
        docs = staged(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        assert_rows_equal(
            docs.select("doc_id"), [(doc_id,) for doc_id in range(expected_count)]
        )
    assert docs.filter(F.length("text") != F.col("n_chars")).isEmpty()

    expected = enumerate(
        map(tokenizer.encode_ordinary, [*clean_texts, template.format("[SECRET]")])
    )
    assert_rows_equal(
        corpus_pipeline.tokenize(spark, docs, data_dir).select("doc_id", "ids"),
        expected,
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path, awkward_documents):
    encoded = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, awkward_documents)
    )
    assert encoded.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    expected_hashes = (
        awkward_documents.filter(F.col("text").rlike(r"\p{L}"))
        .select(F.sha2("text", 256))
        .distinct()
    )
    assert_rows_equal(encoded.select("decoded_sha256"), expected_hashes)

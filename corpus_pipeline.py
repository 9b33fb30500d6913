"""From raw documents to token ids: keep known languages, drop duplicates and benchmark leaks, redact, tokenize.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve their input columns. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import bpe
from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.language_id import filter_by_language_score, train_language_filters
from orderloom.llm.secret_examples import train_baseline_model
from orderloom.llm.secret_scan import redact_secrets
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.llm.vocabulary import load_vocabulary
from orderloom.session import build_session
from orderloom.sources.folders import staged
from orderloom.sources.warehouse import Warehouse, resolve_input_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on documents with a ``lang`` label, and drop documents that match none of them.

    Null texts and texts without letters are dropped. Unlabelled documents are kept if their language is recognised.
    """
    return filter_by_language_score(docs, train_language_filters(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id per near-duplicate cluster and one copy of identical rows."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, resolve_input_tables(spark, sf_dir)["benchmark"])


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs, train_baseline_model(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token count, token ``ids`` (empty for null text) and SHA-256 of the decoded bytes."""
    return bpe.encode(docs, load_vocabulary(), ["ids", "decoded"]).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", scrub_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = resolve_input_tables(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for token_ids.parquet")
    args = parser.parse_args()
    spark = build_session()
    Warehouse(spark, args.output).write("token_ids", run(spark, args.data))


if __name__ == "__main__":
    main()

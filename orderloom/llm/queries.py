"""Queries that run the text operators on the ``documents`` table and return metrics and digests per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import bpe
from orderloom.llm.decontamination import find_benchmark_passages
from orderloom.llm.language_id import identify_language, train_language_filters
from orderloom.llm.pii import detect_pii_spans
from orderloom.llm.quality import evaluate_quality
from orderloom.llm.secret_examples import train_baseline_model
from orderloom.llm.secret_scan import scan_secrets
from orderloom.llm.simhash import find_near_duplicate_groups
from orderloom.llm.token_counts import SENTENCE_PATTERN, count_tokens_by_pattern
from orderloom.llm.vocabulary import load_vocabulary
from orderloom.operators.joins import broadcast_if_small
from orderloom.sources.folders import staged
from orderloom.sources.warehouse import Input, resolve_input_tables

BASE_PII_KINDS = ("email", "ip", "card", "phone")


def sentence_token_counts(
    spark: SparkSession, data: Input, rank_file: str | None = None
) -> DataFrame:
    """Return total and per-sentence token counts for each document."""
    counts = count_tokens_by_pattern(
        _load_documents(spark, data), load_vocabulary(rank_file), SENTENCE_PATTERN
    )
    sentence_columns = {
        "sentence_ends": F.col("sections.end"),
        "sentence_tokens": F.col("sections.n_tokens"),
    }
    return counts.withColumns(sentence_columns).drop("sections")


def simhash_groups(spark: SparkSession, data: Input) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the lowest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(_load_documents(spark, data))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data_report(spark: SparkSession, data: Input) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the kinds in ``BASE_PII_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return (
        _load_documents(spark, data)
        .select("doc_id", detect_pii_spans(F.col("text")).alias("found"))
        .select(
            "doc_id",
            *(
                F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
                for kind in BASE_PII_KINDS
            ),
            F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias(
                "base_sha256"
            ),
            format_spans(F.col("found")).alias("spans"),
        )
    )


def language_predictions(spark: SparkSession, data: Input) -> DataFrame:
    """Predict each document's language. About a third of the documents are ``held_out`` from training."""
    docs = _load_documents(spark, data)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_language(
        docs, train_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, data: Input, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    return bpe.encode(
        _load_documents(spark, data),
        load_vocabulary(rank_file),
        ["packed_ids", "decoded"],
    ).select(
        "doc_id",
        F.expr("length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, data: Input) -> DataFrame:
    """Return each document's candidate count and the spans that the forest model classifies as secrets."""
    docs = _load_documents(spark, data)
    return scan_secrets(docs, train_baseline_model(docs)).withColumn(
        "n_secrets", F.size("secrets").cast("bigint")
    )


def contamination_report(spark: SparkSession, data: Input) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching benchmark ``item_ids`` and minimum edit distance."""
    tables = resolve_input_tables(spark, data)
    matches = find_benchmark_passages(tables["documents"], tables["benchmark"])
    matches_by_doc = matches.groupBy(F.struct("doc_id").alias("document")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("fewest_edits"),
    )
    doc_ids = tables["documents"].select(F.struct("doc_id").alias("document"))
    return doc_ids.join(
        broadcast_if_small(staged(matches_by_doc)), "document", "left"
    ).select(
        "document.doc_id",
        F.isnotnull("fewest_edits").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "fewest_edits",
    )


def quality_report(spark: SparkSession, data: Input) -> DataFrame:
    """Return each document's text counts, perplexity with per-language bounds, and whether it is kept."""
    return evaluate_quality(_load_documents(spark, data))


def _load_documents(spark: SparkSession, data: Input) -> DataFrame:
    return resolve_input_tables(spark, data)["documents"]

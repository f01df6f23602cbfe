"""Jobs that run each corpus operator on a corpus directory and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from tieout.llm.corpus import read_corpus_table, read_documents
from tieout.llm.decontamination import find_contamination
from tieout.llm.jaccard_join import jaccard_components
from tieout.llm.packing import pack_near_duplicates_apart
from tieout.llm.paragraph_dedup import remove_repeated_paragraphs
from tieout.llm.quality import fit_quality_model, is_held_out, score_quality
from tieout.llm.secret_scan import find_secrets, masking_edits
from tieout.llm.suffix_dedup import remove_repeated_substrings
from tieout.llm.token_counts import apply_edits, index_tokens
from tieout.llm.tokenizer import load_vocabulary
from tieout.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rule_table

# Default URL filter rules: (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count tokens per document and incrementally update the count when masking secrets."""
    ranks = load_vocabulary(spark, vocabulary)
    indexed = find_secrets(index_tokens(read_documents(spark, data_dir), ranks))
    edit_columns = {"n_before": col("n_tokens"), "edits": masking_edits(col("secrets"))}
    return apply_edits(indexed.withColumns(edit_columns), ranks).select(
        "doc_id",
        col("n_before").alias("n_tokens"),
        col("n_tokens").alias("n_tokens_masked"),
        col("n_recounted").alias("n_chars_recounted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(col("doc_id"))
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier paragraphs from each document."""
    return remove_repeated_paragraphs(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret counts and spans per document, with a digest of the known-pattern spans."""
    pattern_kinds = ("assign", "access", "hex")

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_secrets(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_components(read_documents(spark, data_dir))


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences."""
    docs = read_documents(spark, data_dir)
    return pack_near_duplicates_apart(docs, load_vocabulary(spark, vocabulary))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes duplicated from earlier documents and a digest of each deduplicated text."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with a digest of the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )

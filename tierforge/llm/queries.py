"""Queries that run each corpus operator on all of ``documents`` with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tierforge.llm import quality
from tierforge.llm.block_naming import find_exact_duplicates
from tierforge.llm.corpus import is_in_fold, read_dataset
from tierforge.llm.credentials import STRONG_RULES, find_credentials
from tierforge.llm.decontamination import flag_contaminated
from tierforge.llm.kneser_ney import KneserNey
from tierforge.llm.language_id import LanguageIdentifier
from tierforge.llm.line_alignment import dedup_lines
from tierforge.llm.repeated_spans import deduplicate_substrings
from tierforge.llm.simhash import find_near_duplicates
from tierforge.llm.tokenization import tokenize


def aligned_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    return dedup_lines(read_dataset(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five label folds for evaluation."""
    docs = read_dataset(spark, data_dir, "documents")
    return quality.score_quality(docs, training_labels(spark, data_dir)).select(
        "doc_id",
        is_in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the quality labels."""
    return read_dataset(spark, data_dir, "labels").filter(~is_in_fold(0, 5))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes; return per-document counts and a hash of the retained bytes."""
    return deduplicate_substrings(read_dataset(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, in which the largest id is retained."""
    return find_exact_duplicates(read_dataset(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark 13-gram with at most two word substitutions."""
    docs, benchmark = (
        read_dataset(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def credential_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of strong findings, plus the spans of all findings."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.stop),
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return size(F.filter("findings", lambda finding: finding.kind == kind)).cast(
            "long"
        )

    return find_credentials(read_dataset(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(rule.name).alias(f"n_{rule.name}") for rule in STRONG_RULES),
        sha2(
            format_spans(F.filter("findings", lambda finding: finding.strong)), 256
        ).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on six of seven folds."""
    docs = read_dataset(spark, data_dir, "documents")
    is_held_out = is_in_fold(2, 7)
    model = KneserNey.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = read_dataset(spark, data_dir, "documents")
    is_held_out = is_in_fold(0, 5)
    predictions_df = LanguageIdentifier.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    components_df = find_near_duplicates(read_dataset(spark, data_dir, "documents"))
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    return tokenize(read_dataset(spark, data_dir, "documents"))

"""Queries that run each operator on a table in a data directory and return one row per document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, pii, secret_scan
from tidemark.llm.capture_index import find_captures, write_index
from tidemark.llm.decontamination import find_leaks
from tidemark.llm.language import fit_language_model, identify_language
from tidemark.llm.line_dedup import remove_shared_lines
from tidemark.llm.repetition import judge_repetition
from tidemark.llm.rows import text_or_empty
from tidemark.llm.simhash import group_near_duplicates
from tidemark.llm.spans import Pattern, count_kind, format_spans
from tidemark.llm.substring_dedup import remove_repeated_passages
from tidemark.llm.tables import BENCHMARK, DOCUMENTS, PAGES, read_corpus_table
from tidemark.llm.warc import read_records, resolve_revisits, write_archives
from tidemark.sources import files
from tidemark.workspace import new_run_folder, write_table


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document; ``leaks`` lists item:start:end:edits."""
    docs = read_corpus_table(spark, data_dir, DOCUMENTS)
    leaks_df = find_leaks(docs, read_corpus_table(spark, data_dir, BENCHMARK))
    fields = ("item_id", "start", "end", "edits")
    formatted_leaks = F.transform(
        "leaks", lambda leak: F.concat_ws(":", *(leak[name] for name in fields))
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size(F.array_distinct("leaks.item_id")).cast("long").alias("n_items"),
        F.array_join(formatted_leaks, ",").alias("leaks"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 35-word windows and report word counts and a hash of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, DOCUMENTS), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty("kept_text"), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, whether it is kept, and its failed rules."""
    metrics_df = judge_repetition(read_corpus_table(spark, data_dir, DOCUMENTS))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return metrics_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_rules
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive and index all pages, then look up every URL and summarize the records read back."""
    pages = read_corpus_table(spark, data_dir, PAGES)
    run_dir = output_dir or new_run_folder(spark)
    archive_dir = files.join_path(run_dir, "archives")
    index_dir = files.join_path(run_dir, "index")
    write_index(write_archives(pages, archive_dir), index_dir)
    payload_stats = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records_df = read_records(find_captures(pages, index_dir), archive_dir)
    stats_df = write_table(records_df.withColumns(payload_stats).drop("payload", "url"))
    resolved_df = resolve_revisits(stats_df, stats_df, list(payload_stats))
    return resolved_df.select("page_id", *payload_stats, "record_type", "refers_to")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling probabilities and outcomes for tempered source, language and topic shares."""
    enriched_df = mixing.with_tokens_and_topic(
        read_corpus_table(spark, data_dir, DOCUMENTS)
    )
    profile_df = write_table(
        enriched_df.select("doc_id", *mixing.DIMENSIONS, "n_tokens")
    )
    copy_counts_df = mixing.draw_copy_counts(
        profile_df, mixing.rake(profile_df, mixing.tempered_targets(profile_df))
    )
    sampling_cols = F.col("rate").alias("probability"), (F.col("copies") > 0).alias(
        "selected"
    )
    return copy_counts_df.select(*profile_df.columns, *sampling_cols)


def _span_report(patterns: Sequence[Pattern]) -> list[Column]:
    pattern_spans = F.col("pattern_spans")
    return [
        F.col("doc_id"),
        *(
            count_kind(pattern_spans, pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in patterns
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a hash of the pattern matches."""
    docs = read_corpus_table(spark, data_dir, DOCUMENTS)
    model = secret_scan.fit_randomness_model(
        secret_scan.bootstrap_training_samples(docs)
    )
    return secret_scan.find_secrets(docs, model).select(
        _span_report(secret_scan.KNOWN_FORMS)
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and report counts and a hash of the remaining text."""
    deduplicated_df = remove_shared_lines(
        read_corpus_table(spark, data_dir, DOCUMENTS), min_chars=10
    )
    digest = F.sha2(text_or_empty("kept_text"), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its group."""
    docs = read_corpus_table(spark, data_dir, DOCUMENTS)
    groups_df = group_near_duplicates(docs, shingle_words=3, max_distance=3)
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the pattern matches."""
    docs = read_corpus_table(spark, data_dir, DOCUMENTS)
    tagger = pii.fit_tagger(pii.bootstrap_training_examples(docs))
    return pii.find_personal_data(docs, tagger).select(_span_report(pii.KNOWN_FORMS))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, DOCUMENTS).withColumn(
        "held_out", is_held_out
    )
    predictions_df = identify_language(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")

"""Build a training mix from raw documents: language ID, deduplication, decontamination, sampling.

Each stage takes the Spark session, the previous stage's output and the data directory. Input
columns outside the ``documents`` schema are dropped. Empty input produces empty output.
"""

import logging
import sys
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.cli import main
from tidemark.llm import mixing
from tidemark.llm.decontamination import decontaminate
from tidemark.llm.language import fit_language_model, identify_language
from tidemark.llm.line_dedup import remove_shared_lines
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.llm.tables import BENCHMARK, DOCUMENTS, read_corpus_table
from tidemark.sources import files
from tidemark.workspace import new_run_folder, write_table

log = logging.getLogger("tidemark.corpus_pipeline")

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Completion marker written to a stage's output directory. Holds the fingerprint of its inputs.
_FINGERPRINT_FILE = "_BASIS"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the language predicted by a model trained on the labelled rows.

    Drops documents whose text is null, has no letters or matches no known language.
    """
    docs = docs.select(*COLUMNS)
    accepted = identify_language(docs, fit_language_model(docs)).filter(
        ~F.col("rejected")
    )
    return accepted.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line only in the first document containing it, and recompute ``n_chars``.

    All rows are preserved, even if the text is null or empty after deduplication.
    """
    updates = {
        "text": F.col("kept_text"),
        "n_chars": F.length("kept_text").cast("long"),
    }
    return (
        remove_shared_lines(docs.select(*COLUMNS)).withColumns(updates).select(*COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document per SimHash cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table. Null texts are kept."""
    return decontaminate(
        docs.select(*COLUMNS), read_corpus_table(spark, sf_dir, BENCHMARK)
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 65% of the tokens using temperature-scaled source, language and topic shares.

    Adds ``topic``, ``n_tokens`` and the sampling ``rate``. A null source or language is treated
    as its own group.
    """
    enriched = mixing.with_tokens_and_topic(docs.select(*COLUMNS))
    cells = write_table(enriched.groupBy(*mixing.DIMENSIONS).agg(mixing.token_total()))
    mixture = mixing.rake(cells, mixing.tempered_targets(cells), token_share=0.65)
    return mixing.sample_mixture(enriched, mixture).drop("copy")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_targets),
]
_RAW_INPUTS = {"language_id": DOCUMENTS, "decontamination": BENCHMARK}


def _resolve_stage_dir(spark: SparkSession, folder: str, name: str, basis: str) -> str:
    """Return the first stage directory that is unused or complete with fingerprint ``basis``."""

    def is_usable(path: str) -> bool:
        fingerprint = files.read_text(spark, files.join_path(path, _FINGERPRINT_FILE))
        return fingerprint == basis or not files.exists(spark, path)

    stems = chain([name], (f"{name}-{attempt}" for attempt in count(2)))
    return next(
        filter(
            is_usable, (files.join_path(folder, f"{stem}.parquet") for stem in stems)
        )
    )


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to Parquet for the next to read.

    Outputs are written to ``<name>.parquet`` in ``output_dir``, or in a scratch directory. Reruns
    reuse completed stages unless the files of an upstream table have changed. Nothing is
    overwritten: if an output is stale or incomplete, ``<name>-2.parquet`` is used, and so on.
    """
    folder = output_dir or new_run_folder(spark)
    basis = ""
    docs = read_corpus_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        if table := _RAW_INPUTS.get(name):
            basis += f"{files.fingerprint_path(spark, files.join_path(sf_dir, f'{table.name}.parquet'))} "
        basis += f"{name}\n"
        path = _resolve_stage_dir(spark, folder, name, basis)
        if not files.exists(spark, path):
            write_table(stage(spark, docs, sf_dir), path)
            files.write_text(spark, files.join_path(path, _FINGERPRINT_FILE), basis)
        docs = spark.read.parquet(path)
        log.info("Stage %s kept %d documents in %s", name, docs.count(), path)
    return docs


if __name__ == "__main__":
    sys.exit(main(available={"run": run}))

"""Language identification using a nearest-centroid classifier over character n-grams.

Each text is represented as a unit vector of TF-IDF weights. Each language has several centroids,
fitted with spherical k-means, so that its scripts and registers can be modelled separately. A text
is rejected if it is much further from the nearest centroid than that language's training texts of
similar size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.rows import cells, make_row_udf, uniform_draw, utf8_bytes, with_fields
from tidemark.llm.sequences import RollingHash, normalize_chars, folding_table
from tidemark.operators.panel import distribute
from tidemark.sources.schemas import InputError
from tidemark.workspace import write_table

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_LETTERS_AND_MARKS = "LM"
_NGRAM_LENGTHS = (1, 2, 3)
_HASH_BITS = 14
_DIMENSIONS = 1 << _HASH_BITS
_CHARS_AT_ONCE = 1 << 18
# Limits the size of the broadcast model (64 kB per centroid).
_MAX_LANGUAGES = 500
_TEXTS_PER_CENTROID = 25
_KMEANS_STEPS = 10


def _count_ngrams(table: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams of a text's lower-cased, space-padded words, and their counts."""
    letters, _ = normalize_chars(text.decode(errors="replace") + " ", table)
    letters = np.concatenate([letters[-1:], letters])
    counts = None
    for start in range(0, max(len(letters), 1), _CHARS_AT_ONCE):
        hasher = RollingHash(
            letters[start : start + _CHARS_AT_ONCE + max(_NGRAM_LENGTHS)]
        )
        hashes = np.concatenate(
            [hasher.every(n)[:_CHARS_AT_ONCE] for n in _NGRAM_LENGTHS]
        )
        slots = (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        chunk_counts = np.bincount(slots, minlength=_DIMENSIONS)
        counts = chunk_counts + counts if start else chunk_counts
    ngrams = np.flatnonzero(counts > 0)
    return ngrams, counts[ngrams]


def _normalized_tfidf(
    ngrams: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts.astype(np.float32))) * idf[ngrams]
    return weights / np.sqrt(weights @ weights)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    Each centroid has one column in ``centroids`` and one entry in ``languages`` and ``curves``.
    Short texts are far from every centroid, so ``curves`` models a language's expected cosine
    similarity as the slope and intercept of a log-log fit against the distinct n-gram count.
    """

    languages: list[str]
    centroids: np.ndarray
    curves: np.ndarray
    idf: np.ndarray
    table: np.ndarray

    def nearest(self, text: bytes) -> tuple[str, float, float]:
        """Return the nearest language, the cosine similarity and its ratio to the expected one."""
        if not self.languages:
            return UNDETERMINED, 0.0, 1.0
        ngrams, counts = _count_ngrams(self.table, text)
        similarities = _normalized_tfidf(
            ngrams, counts, self.idf
        ) @ self.centroids.take(ngrams, axis=0)
        best = similarities.argmax()
        slope, intercept = self.curves[best]
        expected_score = np.exp(min(intercept + slope * np.log(max(len(ngrams), 1)), 0))
        score = min(float(similarities[best]), 1.0)
        return self.languages[best], score, score / expected_score


def _fit_centroids(idf: np.ndarray, max_centroids: int, texts: pa.Table) -> pa.Table:
    """Fit one language's centroids and similarity curve, seeding k-means with the first texts."""
    texts = texts.sort_by("draw")
    ngrams, counts = (
        list(cells(texts[name].combine_chunks())) for name in ("ngrams", "counts")
    )
    vectors = np.zeros((len(texts), _DIMENSIONS), np.float32)
    for vector, text_ngrams, text_counts in zip(vectors, ngrams, counts):
        vector[text_ngrams] = _normalized_tfidf(text_ngrams, text_counts, idf)
    centroids = vectors[: np.clip(len(texts) // _TEXTS_PER_CENTROID, 1, max_centroids)]
    for _ in range(_KMEANS_STEPS):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        sums = (assignments == np.unique(assignments)[:, None]).astype(
            np.float32
        ) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)

    log_sizes = np.log([len(text_ngrams) for text_ngrams in ngrams])
    log_similarities = np.log((vectors @ centroids.T).max(axis=1))
    # Similarity grows roughly as sqrt(size), so use a prior slope of 0.5 worth one observation.
    deviations = log_sizes - log_sizes.mean()
    slope = (deviations @ log_similarities + 0.5) / (deviations @ deviations + 1)
    curve = [slope, np.median(log_similarities - slope * log_sizes)]
    rows = [
        {"lang": texts["lang"][0].as_py(), "centroid": c, "curve": curve}
        for c in centroids
    ]
    return pa.Table.from_pylist(rows)


def _sample_training_texts(
    labelled: DataFrame, max_texts: int, table: np.ndarray
) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per language and count their n-grams.

    An initial count sets a hash cutoff, so only about ``2 * max_texts`` texts per language are
    shuffled.
    """
    valid_rows = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    texts = valid_rows.select("lang", "text", uniform_draw(0, "text").alias("draw"))
    lang_counts = texts.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n"))
    lang_counts = lang_counts.orderBy("lang").limit(_MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > _MAX_LANGUAGES:
        raise InputError(f"lang holds more than {_MAX_LANGUAGES} different values")
    cutoffs = [F.lit(x) for lang, n in lang_counts for x in (lang, 2 * max_texts / n)]
    if cutoffs:
        texts = texts.filter(F.col("draw") < F.create_map(*cutoffs)[F.col("lang")])
    ngram_udf = make_row_udf(
        partial(_count_ngrams, table), "ngrams array<bigint>, counts array<bigint>"
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = distribute(texts.distinct(), "lang").withColumn("rank", rank)
    return with_fields(
        ranked.filter(F.col("rank") <= max_texts), ngram_udf(utf8_bytes())
    ).drop("text", "rank")


def fit_language_model(
    labelled: DataFrame, max_texts_per_language: int = 1000, max_centroids: int = 4
) -> LanguageModel:
    """Fit on ``text`` and ``lang``, using at most ``max_texts_per_language`` texts per language.

    Rows with a null language or no letters are ignored, and texts are deduplicated. The result
    does not depend on ids, row order or partitioning.
    """
    table = folding_table(_LETTERS_AND_MARKS)
    texts = write_table(_sample_training_texts(labelled, max_texts_per_language, table))
    doc_freq = np.zeros(_DIMENSIONS)
    for ngram, n in texts.select(F.explode("ngrams")).groupBy("col").count().collect():
        doc_freq[ngram] = n
    idf = (1 + np.log((1 + texts.count()) / (1 + doc_freq))).astype(np.float32)

    def fit_group(group: pa.Table) -> pa.Table:
        return _fit_centroids(idf, max_centroids, group)

    schema = "lang string, centroid array<float>, curve array<double>"
    fitted = distribute(texts, "lang").groupBy("lang").applyInArrow(fit_group, schema)
    rows = fitted.toArrow().sort_by("lang")
    centroids = (
        rows["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, _DIMENSIONS)
    )
    curves = np.array(rows["curve"].to_pylist())
    return LanguageModel(
        rows["lang"].to_pylist(), centroids.T.copy(), curves, idf, table
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_closeness: float = 0.4
) -> DataFrame:
    """Predict each document's language from its full text alone, in one scan without a shuffle.

    Adds ``lang_pred``, ``score`` (cosine similarity, from 0 to 1), ``closeness`` (the ratio of the
    score to the expected score for that language and text size) and ``rejected`` (true when
    ``closeness`` is below ``min_closeness``). A rejected text keeps its nearest language; ties are
    broken by language name.

    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. An empty
    model also labels all other texts ``und``, but does not reject them. Rows are processed
    independently, so ids may be null or duplicated.
    Empty input yields no rows. Other columns pass through unless an output column replaces them.
    """

    def classify(text: bytes, has_letter: bool | None) -> tuple[str, float, float]:
        return model.nearest(text) if has_letter else (UNDETERMINED, 0.0, 0.0)

    classify_udf = make_row_udf(
        classify, "lang_pred string, score double, closeness double"
    )
    classified = with_fields(
        docs, classify_udf(utf8_bytes(), F.col("text").rlike(_LETTER))
    )
    return classified.withColumn("rejected", F.col("closeness") < min_closeness)

"""Credential detection in text using only built-in Spark functions.

Regex patterns match well-known formats. Other long tokens are scored by two character-level Markov
chains, one trained on random strings and one on ordinary identifiers. A token is flagged as a
secret if it is much more likely under the random-string model.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.arrays import bind, array_sum
from tidemark.llm.rows import sample_documents, text_or_empty
from tidemark.llm.spans import Pattern, add_spans, find_pattern_spans

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_FORMS = (
    Pattern(
        "assign",
        _ASSIGNMENT,
        lambda m: F.length(F.regexp_extract(m, _ASSIGNMENT, 2)) >= 6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}", needs="AKIA"),
    Pattern("hex", "[0-9a-f]{24,}"),
)

# Token characters, grouped into classes with similar transition statistics.
_CHARACTER_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    string.digits,
    "/_-",
    "+",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTERS = "A-Za-z0-9+/_-"
# Bigram probabilities are interpolated with class-level estimates. The class estimate gets half the
# weight, or more if the first character has fewer observations than this threshold. This keeps
# words that differ from the training samples from being flagged as random.
_ENOUGH_OBSERVATIONS = 200


def _transitions(token: Column) -> Column:
    """Encode each character bigram of a token as an integer."""
    encoded = F.translate(
        token, _ALPHABET, "".join(map(chr, range(1, len(_ALPHABET) + 1)))
    )

    def encode_bigrams(codes: Column) -> Column:
        left = F.slice(codes, 1, F.size(codes) - 1)
        right = F.slice(codes, 2, F.size(codes))
        return F.zip_with(left, right, lambda a, b: a * len(_ALPHABET) + b)

    return bind(
        F.transform(F.split(encoded, ""), lambda c: F.ascii(c) - 1), encode_bigrams
    )


def _log_probabilities(counts: Counter) -> list[float]:
    """Compute smoothed transition log probabilities from bigram counts."""
    class_of = {
        character: members for members in _CHARACTER_CLASSES for character in members
    }
    char_counts = Counter()
    class_counts = Counter()
    class_bigram_counts = Counter()
    for (a, b), n in counts.items():
        char_counts[a] += n
        class_counts[class_of[a]] += n
        class_bigram_counts[class_of[a], class_of[b]] += n

    def estimate_probability(a: str, b: str) -> float:
        mean_count = class_bigram_counts[class_of[a], class_of[b]] / len(class_of[b])
        prior = (mean_count + 1) / (class_counts[class_of[a]] + len(_ALPHABET))
        weight = max(_ENOUGH_OBSERVATIONS, char_counts[a])
        return (counts[a, b] + weight * prior) / (char_counts[a] + weight)

    return [math.log(estimate_probability(a, b)) for a in _ALPHABET for b in _ALPHABET]


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a token of letters, digits and ``+/_-`` in nats. Higher means more random."""
        ratios_csv = F.lit(",".join(f"{ratio:.3f}" for ratio in self.log_ratios))
        lookup = F.split(ratios_csv, ",").cast("array<double>")
        return array_sum(_transitions(token), lambda transition: lookup[transition])


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov chains on the string column ``sample`` and the label ``is_random``.

    Transitions are counted in Spark, so only two 66 x 66 count tables are collected. Rows with
    nulls and characters outside the alphabet are ignored. With no samples, every log ratio is 0.
    """
    token = F.regexp_replace("sample", f"[^{_TOKEN_CHARACTERS}]", "")
    labelled = samples.dropna(subset=["sample", "is_random"])
    bigrams = labelled.select(
        "is_random", F.explode(_transitions(token)).alias("transition")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, n in (
        bigrams.groupBy("is_random", "transition").count().collect()
    ):
        a, b = divmod(transition, len(_ALPHABET))
        counts[is_random][_ALPHABET[a], _ALPHABET[b]] = n
    random_logp = _log_probabilities(counts[True])
    ordinary_logp = _log_probabilities(counts[False])
    return RandomnessModel(tuple(a - b for a, b in zip(random_logp, ordinary_logp)))


def _random_choice(choices: list[Column], seed: Column) -> Column:
    return F.array(*choices)[F.pmod(seed, F.lit(len(choices))).cast("int")]


def bootstrap_training_samples(
    docs: DataFrame, n_docs: int = 500, max_samples: int = 10_000
) -> DataFrame:
    """Generate up to ``max_samples`` synthetic samples per label, for use without labelled data.

    Identifiers are phrases from about ``n_docs`` documents, formatted in common naming styles so
    that corpus vocabulary is treated as ordinary. Random strings are digests in common encodings.
    """
    phrase = F.explode(
        F.regexp_extract_all("text", F.lit(r"\b[A-Za-z]++ [a-z]++ [a-z]++\b"), 0)
    )
    phrases = sample_documents(docs, n_docs).select(phrase.alias("phrase"))
    sampled_phrases = phrases.orderBy(F.xxhash64("phrase")).limit(max_samples)

    words = F.lower("phrase")
    seed = F.crc32(F.col("phrase").cast("binary"))
    pascal = F.replace(F.initcap(words), F.lit(" "))
    styles = [F.replace(words, F.lit(" "), F.lit(sep)) for sep in ("", "_", "-", "/")]
    styles += [F.upper(styles[0]), F.upper(styles[1]), pascal]
    styles += [F.concat(F.left(words, F.lit(1)), F.substr(pascal, F.lit(2)))]
    styles += [F.concat(pascal, seed % 97), F.concat_ws("_", styles[1], seed % 9973)]
    digest = F.sha2("phrase", 256)
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/", "")
    encodings = [F.left(digest, F.lit(40)), F.upper(F.right(digest, F.lit(32))), base64]
    encodings += [
        F.translate(base64, "+/", "-_"),
        base62,
        F.upper(base62),
        F.lower(base62),
    ]
    by_label = F.create_map(
        F.lit(False),
        _random_choice(styles, seed),
        F.lit(True),
        _random_choice(encodings, seed),
    )
    return sampled_phrases.select(F.explode(by_label).alias("is_random", "sample"))


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_chars: int = 16,
    min_score: float = 8.0,
    min_score_per_char: float = 0.3,
) -> DataFrame:
    """Add ``pattern_spans`` (``KNOWN_FORMS`` matches) and ``spans`` (all secrets, sorted by start).

    Spans detected by the model have the kind ``random``. They cover tokens that have at least
    ``min_chars`` characters, include a letter, meet both log-likelihood ratio thresholds and are
    not contained in a pattern span. Texts are processed in full in a single scan with no shuffle.
    Use ``spans.redact`` to mask the results.

    Null and empty texts have no spans. Spans with the same start follow ``KNOWN_FORMS`` order.
    Rows are processed independently, so ids may be null or duplicated. Empty input returns no rows.
    Other columns are preserved unless an output column has the same name.
    """

    def is_random(token: Column) -> Column:
        threshold = F.greatest(F.lit(min_score), F.length(token) * min_score_per_char)
        return token.rlike("[A-Za-z]") & (
            model.log_likelihood_ratio(token) >= threshold
        )

    token_pattern = Pattern(
        "random", f"[{_TOKEN_CHARACTERS}]{{{min_chars},}}", is_random
    )
    matched = docs.withColumn(
        "pattern_spans", find_pattern_spans(text_or_empty(), KNOWN_FORMS)
    )
    spans = add_spans(F.col("pattern_spans"), token_pattern.find(text_or_empty()))
    return matched.withColumn("spans", spans)

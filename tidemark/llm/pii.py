"""Detect personally identifiable information (PII) in text.

Built-in Spark functions detect formats that a regex and a checksum can identify. A semi-Markov
conditional random field (CRF) adds ambiguous entities such as national phone numbers, obfuscated
email addresses, names and street addresses.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.pii_examples import invent_example
from tidemark.llm.pii_features import (
    BREAK,
    MAX_ENTITY_TOKENS,
    DEFAULT_CUES,
    regions,
    segment_features,
    token_texts,
    tokenize,
)
from tidemark.llm.rows import (
    make_row_udf,
    sample_documents,
    text_or_empty,
    utf8_bytes,
    with_fields,
)
from tidemark.llm.segment_crf import Example, SegmentCRF
from tidemark.llm.spans import SPANS_SCHEMA, Pattern, add_spans, find_pattern_spans
from tidemark.operators.panel import distribute
from tidemark.workspace import write_table

_TOKEN_BATCH_SIZE = 2048
_MAX_TRAINING_TOKENS = 64
_TRAINING_SHARDS = 4
_LABELLED_REGIONS_SCHEMA = (
    f"array<struct<tokens: array<string>, entities: {SPANS_SCHEMA}>>"
)
_IPV4_OCTET_REGEX = r"^0*(1?\d?\d|2[0-4]\d|25[0-5])$"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.rlike(_IPV4_OCTET_REGEX))


def _is_card_number(match: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, digit).otherwise(doubled).cast("int")

    terms = F.transform(
        F.split(F.reverse(_extract_digits(match)), ""), compute_luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.length(_extract_digits(match)).between(14, 19) & passes_luhn


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# in time and avoid stack overflows on very long runs of letters or digits.
KNOWN_FORMS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    Pattern("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    Pattern("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        needs="+",
    ),
)


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF and its entity types, where label ``i`` maps to ``kinds[i - 1]``."""

    crf: SegmentCRF
    kinds: Sequence[str]

    def _candidates(self, tokens: list[str]) -> Iterator[tuple]:
        for batch_start in range(0, len(tokens), _TOKEN_BATCH_SIZE):
            offset = max(batch_start - MAX_ENTITY_TOKENS - 2, 0)
            features = segment_features(
                tokens[offset : batch_start + _TOKEN_BATCH_SIZE + 1]
            )
            for (start, end, label), score in self.crf.candidates(*features):
                if batch_start < offset + end <= batch_start + _TOKEN_BATCH_SIZE:
                    yield (offset + start, offset + end, label), score

    def tag(self, text: bytes) -> list[tuple[str, int, int]]:
        """Score every token in the text and return the spans of the highest-scoring labelling."""
        decoded_text = text.decode(errors="replace")
        segments = self.crf.decode(self._candidates(token_texts(decoded_text)))
        tokens = tokenize(decoded_text) if segments else []
        return [
            (self.kinds[label - 1], tokens[start].start(), tokens[end - 1].end())
            for start, end, label in segments
        ]


def bootstrap_training_examples(
    docs: DataFrame, n_docs: int = 2000, n_invented: int = 5000
) -> DataFrame:
    """Build training rows of ``text`` and ``spans`` when no labelled data is available.

    Synthetic sentences cover the PII formats. About ``n_docs`` documents, weakly labelled with
    ``KNOWN_FORMS``, supply corpus-specific negative examples of numbers and capitalized words.
    """
    generate_udf = make_row_udf(invent_example, f"text string, spans {SPANS_SCHEMA}")
    synthetic_df = with_fields(
        docs.sparkSession.range(n_invented), generate_udf("id")
    ).drop("id")
    spans = find_pattern_spans(text_or_empty(), KNOWN_FORMS).alias("spans")
    return synthetic_df.unionByName(
        sample_documents(docs, n_docs).select("text", spans)
    )


def _are_valid_segments(
    tokens: list[str], entities: list[tuple[str, int, int]]
) -> bool:
    bounds = [0, *(bound for _, *entity_bounds in entities for bound in entity_bounds)]
    return bounds == sorted(bounds) and all(
        0 < end - start <= MAX_ENTITY_TOKENS and BREAK not in tokens[start:end]
        for _, start, end in entities
    )


def _split_training_regions(text: str, cues: re.Pattern) -> Iterator[list[re.Match]]:
    for region in regions(text, cues):
        for start in range(0, len(region), _MAX_TRAINING_TOKENS):
            yield region[start : start + _MAX_TRAINING_TOKENS]


def _labelled_regions(
    cues: re.Pattern, text: bytes, spans: Sequence[dict]
) -> list[tuple]:
    """Return training regions with spans as token offsets, skipping any with invalid segments."""
    span_starts = [span["start"] for span in spans]
    examples = []
    running_max_ends = list(accumulate((span["end"] for span in spans), max))
    for region in _split_training_regions(text.decode(errors="replace"), cues):
        tokens = [token[0] for token in region]
        start_to_token = {token.start(): i for i, token in enumerate(region)}
        end_to_token = {token.end(): i + 1 for i, token in enumerate(region)}
        low, high = bisect_right(running_max_ends, region[0].start()), bisect_left(
            span_starts, region[-1].end()
        )
        entities = [
            (
                span["kind"],
                start_to_token.get(span["start"], -1),
                end_to_token.get(span["end"], -1),
            )
            for span in spans[low:high]
        ]
        if _are_valid_segments(tokens, entities):
            examples.append((tokens, entities))
    return examples


def _fit_shard(kinds: list[str], shard: pa.Table) -> pa.Table:
    examples = [
        Example(
            *segment_features(row["tokens"]),
            [
                (e["start"], e["end"], kinds.index(e["kind"]) + 1)
                for e in row["entities"]
            ],
        )
        for row in shard.sort_by("draw").to_pylist()
    ]
    crf = SegmentCRF.fit(examples, len(kinds))
    model_params = {"weights": [crf.weights.tobytes()], "steps": [crf.steps.tobytes()]}
    return pa.table({"shard": shard["shard"][:1], **model_params})


def fit_tagger(
    examples: DataFrame, max_regions: int = 20_000, cues: re.Pattern = DEFAULT_CUES
) -> Tagger:
    """Train on at most ``max_regions`` short regions of ``text`` and their sorted ``spans``.

    One model is fitted per shard, and the weights are averaged (Mann et al. 2009). Regions whose
    spans overlap or do not align with token boundaries are skipped. If there are no spans to train
    on, the returned tagger detects nothing.

    Training regions surround the matches of ``cues``; inference always covers the full text. To
    learn entity types that have no cue, such as usernames, pass ``pii_features.MATCH_ALL_CUES``.
    """
    regions_col = make_row_udf(
        partial(_labelled_regions, cues), _LABELLED_REGIONS_SCHEMA
    )(utf8_bytes(), "spans")
    regions_df = examples.select(regions_col.alias("regions")).select(
        F.inline("regions")
    )
    hashed_df = regions_df.withColumn("draw", F.xxhash64("tokens", "entities"))
    sampled_df = write_table(hashed_df.orderBy("draw").limit(max_regions))
    kinds_df = sampled_df.select(F.explode("entities.kind").alias("kind"))
    if not (kinds := sorted(kinds_df.agg(F.collect_set("kind")).first()[0])):
        return Tagger(SegmentCRF.fit([], 0), kinds)

    def fit_shard(shard: pa.Table) -> pa.Table:
        return _fit_shard(kinds, shard)

    sharded_df = sampled_df.withColumn("shard", F.pmod("draw", F.lit(_TRAINING_SHARDS)))
    shards = distribute(sharded_df, "shard").groupBy("shard")
    models = sorted(
        shards.applyInArrow(
            fit_shard, "shard bigint, weights binary, steps binary"
        ).collect()
    )
    weights = np.mean(
        [np.frombuffer(model.weights, np.float32) for model in models], axis=0
    )
    transitions = np.mean([np.frombuffer(model.steps) for model in models], axis=0)
    crf = SegmentCRF(
        weights.reshape(-1, len(kinds)), transitions.reshape(-1, len(kinds) + 1)
    )
    return Tagger(crf, kinds)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``pattern_spans`` (``KNOWN_FORMS`` matches) and ``spans`` (all PII, sorted by start).

    Tagger spans are included unless a pattern span contains them. Texts are processed in full in a
    single scan with no shuffle. Use ``spans.redact`` to mask the detected spans.

    Null and empty texts have no spans. Spans with the same start follow ``KNOWN_FORMS`` order.
    Rows are processed independently, so ids may be null or duplicated.
    Empty input returns no rows. Input columns are preserved unless an output has the same name.
    """
    tagged_df = docs.withColumn(
        "spans", make_row_udf(tagger.tag, SPANS_SCHEMA)(utf8_bytes())
    )
    matched_df = tagged_df.withColumn(
        "pattern_spans", find_pattern_spans(text_or_empty(), KNOWN_FORMS)
    )
    return matched_df.withColumn(
        "spans", add_spans(F.col("pattern_spans"), F.col("spans"))
    )

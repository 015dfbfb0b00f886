"""Test training the tagger on custom labels for an entity type with no digits or capitals."""

from tests.llm.corpus import make_corpus, generate_text, collect_spans_by_id, table
from tidemark.llm.pii import find_personal_data, fit_tagger
from tidemark.llm.pii_features import MATCH_ALL_CUES
from tidemark.llm.spans import SPANS_SCHEMA


def make_post(seed, n_words):
    """Return a text containing one synthetic username, along with its labelled span."""
    prefix = f"{generate_text(seed, n_words)} posted by "
    username = generate_text(seed, 1, "north")
    text = f"{prefix}{username} {generate_text(seed + 5000, 9)}"
    return text, [("user", len(prefix), len(prefix) + len(username))]


def test_match_all_cues_trains_and_scores_on_every_token_of_long_texts(spark):
    training_rows = [make_post(seed, 70 + seed % 20) for seed in range(400)]
    tagger = fit_tagger(
        table(spark, training_rows, f"text string, spans {SPANS_SCHEMA}"),
        cues=MATCH_ALL_CUES,
    )
    texts, expected = zip(*(make_post(1000 + n, n) for n in (1, 62, 2045, 2046, 4100)))
    result_df = find_personal_data(
        make_corpus(spark, [*texts, generate_text(1, 300), " ", None]), tagger
    )
    assert collect_spans_by_id(result_df, "spans") == [*expected, [], [], []]

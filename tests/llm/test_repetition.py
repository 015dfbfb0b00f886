from tests.llm.corpus import collect_by_id, make_corpus, generate_text
from tidemark.llm.repetition import RepetitionRules, judge_repetition


def test_repetition_metrics_match_hand_computed_values(spark):
    text = "é bb ccc d e\n#1 <x>\n \n \né bb ccc d e"
    row = judge_repetition(make_corpus(spark, [text])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_repeat_words) == (
        12,
        21,
        3,
        10,
    )
    assert (row.n_lines, row.n_dup_lines, row.dup_line_chars) == (3, 1, 8)
    assert row.dup_ngram_chars == {5: 8, 6: 0, 7: 0, 8: 0, 9: 0, 10: 0}


def test_each_rule_rejects_violating_documents(spark):
    def make_unique_words(n, prefix="w"):
        return " ".join(f"{prefix}{i:03d}" for i in range(n))

    texts = [
        make_unique_words(50),
        make_unique_words(49),
        make_unique_words(4) + f" {make_unique_words(4)}" * 20,
        f"{make_unique_words(11, 'a')} {make_unique_words(78)} {make_unique_words(11, 'a')}",
        f"{make_unique_words(10, 'a')} {make_unique_words(80)} {make_unique_words(10, 'a')}",
        "\n".join(["x" * 200, make_unique_words(60), "x" * 200]),
        f"{generate_text(1, 50_000)} {generate_text(1, 9000)}",
    ]
    result_df = judge_repetition(make_corpus(spark, texts))
    failed_rules = collect_by_id(result_df, "failed_rules")
    assert failed_rules[:2] == [[], ["too_short"]] and "repeat_words" in failed_rules[2]
    assert failed_rules[3:6] == [["dup_10gram_chars"], [], ["dup_line_chars"]]
    assert collect_by_id(result_df, "base_failed") == [
        False,
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert collect_by_id(result_df, "kept") == [
        True,
        False,
        False,
        False,
        True,
        False,
        False,
    ]
    lenient_rules = RepetitionRules(1, 100, 1.0, {})
    assert all(
        collect_by_id(
            judge_repetition(make_corpus(spark, texts), lenient_rules), "kept"
        )
    )

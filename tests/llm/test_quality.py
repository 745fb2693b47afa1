import re
from collections import Counter

from pyspark.sql.functions import length, raise_error, when

from hearthline.llm.quality import RULES, RuleCascade, RuleProfile, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    get_executed_plan,
    prose,
    uses_python_udf,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = prose(1, 300)
# Synthetic low-quality texts, keyed by the single rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": prose(2, 49),
    "repeated_phrases": " ".join(split_words(prose(3, 40)) * 2),
    "repeated_lines": "\nmenu\nhome\n".join(
        " ".join(split_words(prose(n, 20))) for n in range(9)
    ),
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "word_length": " ".join("".join(split_words(prose(n, 9))) for n in range(60)),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(str(1000 + 7 * n) for n in range(80)),
}


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len({*lines}),
        len(repeated_positions),
    )


def test_metrics_match_reference_counts(frame):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n \n \nx\nx \nx\r\nx",
    ]
    actual = (
        apply_quality_rules(frame(SCHEMA, list(enumerate(texts))), report=COUNT_COLUMNS)
        .orderBy("doc_id")
        .select(COUNT_COLUMNS)
    )
    assert actual.collect() == list(map(plain_counts, texts))


def test_rules_reject_low_quality_texts_and_keep_clean_texts(frame):
    rows = [
        *((None, text) for text in LOW_QUALITY_TEXTS.values()),
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (2, prose(4, 50)),
        (3, None),
    ]
    documents = frame(SCHEMA, rows).selectExpr(
        "*", "'mine' AS n_words", "'old' AS kept", "7 AS _work_words"
    )
    result = apply_quality_rules(documents)
    expected = [
        *((name, False) for name in LOW_QUALITY_TEXTS),
        *[(None, True)] * 3,
        ("too_short", False),
    ]
    assert result.select("rejected_by", "kept").collect() == expected
    assert result.columns == [
        "doc_id",
        "text",
        "n_words",
        "_work_words",
        "rejected_by",
        "kept",
    ]
    assert not uses_python_udf(result) and "Exchange" not in get_executed_plan(result)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    cascade = RuleCascade(
        {
            "slow": lambda parsed: None,
            "twin": lambda text: None,
            "quick": lambda text: None,
        },
        {"parsed": lambda text: None},
    )
    profile = RuleProfile(
        {frozenset({"quick", "twin"}): 10, frozenset({"slow"}): 30},
        {"parsed": 100, "slow": 1, "twin": 3, "quick": 2},
    )
    assert list(cascade.ordered(profile).rules) == ["quick", "slow", "twin"]
    assert list(cascade.ordered(profile, free=["parsed"]).rules) == [
        "slow",
        "quick",
        "twin",
    ]


def test_profile_counts_rejections_and_times_each_expression(frame):
    profile = RuleCascade().profile(
        frame(SCHEMA, [(n, prose(n, 20 if n % 4 else 40_000)) for n in range(20)])
    )
    assert (
        sum(
            n
            for failed_rules, n in profile.outcomes.items()
            if "too_short" in failed_rules
        )
        == 15
    )
    assert profile.nanoseconds["n_repeat_words"] > profile.nanoseconds["too_short"] > 0


def test_cascade_short_circuits_after_rejection(spark):
    cascade = RuleCascade(
        {"empty": lambda text: text == "", "late": lambda fragile: fragile > 1},
        {
            "fragile": lambda text: when(text == "", raise_error("computed")).otherwise(
                length(text)
            )
        },
    )
    result = cascade.apply(spark.range(3).selectExpr("repeat('x', int(id)) AS text"))
    assert [row.rejected_by for row in result.collect()] == ["empty", None, "late"]
    assert result.filter("kept").count() == 1


def test_rule_order_does_not_affect_which_rows_pass(frame):
    documents = frame(
        SCHEMA,
        list(enumerate([*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values(), CLEAN_TEXT])),
    )
    forward, backward = (
        RuleCascade(dict(rules)).apply(documents)
        for rules in (RULES.items(), reversed(RULES.items()))
    )
    assert forward.select("kept").collect() == backward.select("kept").collect()


def test_empty_input(frame):
    assert apply_quality_rules(frame(SCHEMA, [])).collect() == []

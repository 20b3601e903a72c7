"""The rule ledger on small documents made up for the tests."""

from __future__ import annotations

import random

from aerowx.llm import quality_rules as rules

COLUMNS = "doc_id long, text string, n_words string, failed string"
CLEAN = "the old mill by the river ground flour for every village in this valley"


def judged(spark, texts):
    rows = [(i, text, "x", "x") for i, text in enumerate(texts)]
    return rules.ledger(spark.createDataFrame(rows, COLUMNS)).orderBy("doc_id")


def names(failed: int) -> set[str]:
    return {rule for bit, rule in enumerate(rules.RULES) if failed >> bit & 1}


def test_repeated_words_match_a_plain_count(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(300)]
    for text, row in zip(texts, judged(spark, texts).collect(), strict=True):
        words = text.split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(inside))


def test_ablations_read_off_the_ledger(spark):
    texts = [CLEAN, CLEAN, "short", "SHORT###", CLEAN.upper()]
    ledger = judged(spark, texts)
    found = {(r.policy, r.rule): (r.failed, r.dropped_by_it_alone, r.kept) for r in rules.ablations(ledger).collect()}
    assert found[1, "few_words"] == (2, 2, 3)
    assert found[2, "few_words"] == (2, 1, 2)
    assert found[2, "shouting"] == (2, 1, 2)
    assert found[2, "repeated_lines"] == (0, 0, 2)
    assert rules.ablations(ledger.where("false")).count() == 0

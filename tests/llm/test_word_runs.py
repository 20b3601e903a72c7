"""Periodic runs against a plain search of every period; all texts are made up for the tests."""

from __future__ import annotations

import random

from aerowx.llm.word_runs import periodic_runs

COLUMNS = "doc_id long, text string, runs int, collapsed int, _other string"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                end = i + q
                if end - start >= max(6, 4 * q) and not any(s <= start and s + n >= end and q % p == 0 for s, n, p in found):
                    found.append((start, end - start, q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def searched(spark, texts):
    rows = [(i, text, 1, 1, "x") for i, text in enumerate(texts)]
    found = periodic_runs(spark.createDataFrame(rows, COLUMNS)).orderBy("doc_id").collect()
    return [([tuple(run) for run in r.runs], r.collapsed) for r in found]


def test_random_texts_with_repeats(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(600):
        words = []
        for _ in range(rng.randrange(5)):
            unit = [rng.choice("abcd"[: rng.randrange(1, 5)]) for _ in range(rng.randrange(1, 9))]
            words += (unit * rng.randrange(1, 7))[: rng.randrange(1, 60)]
        texts.append(words)
    for words, (runs, collapsed) in zip(texts, searched(spark, map(" ".join, texts)), strict=True):
        assert runs == plain_runs(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_texts(spark):
    texts = [None, "", " \t\x0b ", "la la la la la", "  la la\nla la\rla la ", "x " * 300_000, "é\x1cf " * 4]
    runs, collapsed = zip(*searched(spark, texts))
    assert runs == ([], [], [], [], [(0, 6, 1)], [(0, 300_000, 1)], [])
    assert collapsed[:6] == ("", "", "", "la la la la la", "la", "x")
    assert periodic_runs(spark.createDataFrame([], COLUMNS)).count() == 0

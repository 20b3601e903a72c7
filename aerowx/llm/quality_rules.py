"""Heuristic quality rules, kept as a ledger of failures that policies read.

Every rule is checked once for each document.  The ledger stores what was
measured and one bit for each rule that failed, so that a policy, which is a set
of rules, is applied by comparing bits, and policies can change or be compared
without reading a text again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.llm.shingles import bind, shingle_hashes

#: Characters that separate words: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
#: Words of a window that counts as repeated when it stands in a text twice.
WINDOW = 5

#: Each rule's condition for failing.  A rule's place is its bit: add new rules at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "shouting": "10 * n_capitals > 3 * word_chars",
}
#: Rules whose failure drops a document, by the version of the policy.
POLICIES = {
    1: ("few_words", "repeated_passages"),
    2: ("few_words", "repeated_passages", "many_symbols", "repeated_lines", "word_length", "shouting"),
}
LATEST = max(POLICIES)


def _repeat_words(windows: Column) -> Column:
    """Words that lie in a window found at least twice, from the windows' hashes in order."""
    hash_at = lambda places, k: F.get(places, k)["hash"]
    places = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeated = bind(
        places,
        lambda all_: F.filter(
            all_, lambda p, k: p["hash"].eqNullSafe(hash_at(all_, k - 1)) | p["hash"].eqNullSafe(hash_at(all_, k + 1))
        ),
    )
    starts = F.sort_array(F.transform(repeated, lambda p: p["at"]))
    # A window adds its words up to where the next one starts.
    added = bind(starts, lambda s: F.transform(s, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - at, F.lit(WINDOW)))))
    return F.aggregate(added, F.lit(0), lambda total, n: total + n)


def measure(documents: DataFrame) -> DataFrame:
    """``documents`` with what the rules look at; columns of these names are replaced.

    ``word_chars`` are characters in words, ``n_symbols`` are the characters
    ``#*$%&|<>``, ``n_dup_lines`` are lines with a word that equal an earlier line
    of the text, and ``n_repeat_words`` are words in five-word windows found
    twice or more.  A null text has nothing of all this.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+"))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    windows = shingle_hashes(F.transform("_words", lambda w: F.xxhash64(w)), WINDOW)
    repeat_words = bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _repeat_words(w)).otherwise(0))
    measured = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeat_words,
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return (
        documents.withColumns({"_words": words, "_lines": lines})
        .withColumns({name: value.cast("long") for name, value in measured.items()})
        .drop("_words", "_lines")
    )


def _bits(rules) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def ledger(documents: DataFrame) -> DataFrame:
    """Measurements of every document, and ``failed`` with a bit for each rule that it fails.

    Empty and null texts fail for their few words.  Repeated rows stay.
    """
    failures = [F.when(F.expr(fails), F.lit(_bits([rule]))).otherwise(0) for rule, fails in RULES.items()]
    return measure(documents).withColumn("failed", reduce(Column.bitwiseOR, failures).cast("long"))


def fails(rules) -> Column:
    """Whether a document of the ledger fails any of the rules."""
    return F.col("failed").bitwiseAND(F.lit(_bits(rules))) != 0


def ablations(judged: DataFrame, policies: dict[int, tuple[str, ...]] = POLICIES) -> DataFrame:
    """What each rule does within each policy: documents it fails, and those that no other rule drops.

    The ledger shrinks to one row for each set of failed rules that occurs, and
    everything else is read off these sets.  An empty ledger gives no rows.
    """
    sets = judged.groupBy("failed").agg(F.count(F.lit(1)).alias("documents"))
    rules = F.array(*(
        F.struct(F.lit(version).alias("policy"), F.lit(rule).alias("rule"), F.lit(_bits([rule])).alias("bit"), F.lit(_bits(policy)).alias("bits"))
        for version, policy in policies.items() for rule in policy
    ))
    dropped = F.col("failed").bitwiseAND(F.col("bits"))
    count = lambda where: F.coalesce(F.sum(F.when(where, F.col("documents"))), F.lit(0))
    return sets.select("*", F.inline(rules)).groupBy("policy", "rule").agg(
        count(dropped.bitwiseAND(F.col("bit")) != 0).alias("failed"),
        count(dropped == F.col("bit")).alias("dropped_by_it_alone"),
        count(dropped == 0).alias("kept"),
    )

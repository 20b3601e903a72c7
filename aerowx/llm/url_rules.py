"""URL filtering by pattern rules that are indexed by one literal word each.

Running every rule's regular expression on every URL does not scale.  A rule
can only match a URL that holds all of its literal words, so it is filed under
the one that is rarest among the URLs at hand.  A URL's words then fetch the
few rules worth trying.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Rule tables up to this many rows are copied to every task.
SMALL_TABLE = 100_000
NOT_WORD = "[^a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """A regular expression over ``host + path``, and the whole words it needs.

    Rules with a ``name`` decide before those without; the longest name wins.
    """

    pattern: str
    verdict: str
    name: str | None = None
    words: tuple[str, ...] = ()


def _words(text: str) -> tuple[str, ...]:
    return tuple(dict.fromkeys(w for w in re.split(NOT_WORD, text.lower()) if w))


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """Fits a host and its subdomains where the URL's path starts with ``path``."""
    # The last word of the path may go on in the URL, so it is no whole word there.
    whole = path if re.search(r"[^A-Za-z0-9]$", path) else re.sub(r"[A-Za-z0-9]+$", "", path)
    return Rule(rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", verdict, host + path, _words(f"{host}/{whole}"))


def phrase_rule(phrase: str, verdict: str = BLOCK) -> Rule:
    """Fits URLs that hold the words of a phrase in a row, whatever their case and what stands between them."""
    words = _words(phrase)
    return Rule(rf"(?i)(?:^|[^a-z0-9]){NOT_WORD.join(words)}(?:[^a-z0-9]|$)", verdict, None, words)


#: Phrases of unwanted sites.
UNWANTED = [
    "ads track", "ad server", "adult", "casino", "cheap pills", "free bets", "payday loans", "phishing", "porn", "spam",
    "viagra", "xxx",
]


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    found = lambda n: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", n)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(found(1), letters, letters.lower()), found(2)


def _table(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    rows = [
        F.struct(
            F.lit(n).alias("number"), F.lit(r.pattern).alias("pattern"), F.lit(r.verdict).alias("verdict"),
            F.lit(r.name).cast("string").alias("rule"), F.array(*map(F.lit, r.words or ("",))).alias("words"),
        )
        for n, r in enumerate(rules)
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge(pages: DataFrame, rules: list[Rule], url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest named rule that fits decides and is returned in ``rule``; where
    none fits, a URL that an unnamed rule blocks is blocked and any other
    allowed.  Null URLs and texts that are no URLs have an empty host and path
    and are judged alike.  Repeated rows stay; columns of these four names are
    replaced.
    """
    host, path = parts(F.col(url_column))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*kept, host.alias("host"), path.alias("path"))
    if not rules:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(ALLOW)})
    table = _table(pages.sparkSession, rules)
    near = F.broadcast if len(rules) <= SMALL_TABLE else lambda df: df

    address = F.concat("host", "path")
    # Every URL has the empty word, under which rules without a whole word are filed.
    words = F.array_union(F.array(F.lit("")), F.split(F.lower("address"), NOT_WORD))
    urls = split.select(address.alias("address")).distinct().select("address", F.explode(words).alias("word"))

    wanted = table.select("number", F.explode("words").alias("word"))
    seen = urls.join(near(wanted.select("word").distinct()), "word").groupBy("word").count()
    index = (
        wanted.join(seen, "word", "left")
        .groupBy("number")
        .agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word"))
        .join(table.drop("words"), "number")
    )
    best = F.struct(F.length("rule"), "rule", F.col("verdict") == BLOCK, "verdict")
    judged = (
        urls.join(near(index), "word")
        .where(F.expr("address rlike pattern"))
        .groupBy("address")
        .agg(F.max_by(F.struct("rule", "verdict"), best).alias("found"))
    )
    return (
        split.withColumn("address", address)
        .join(judged, "address", "left")
        .select(*kept, "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(ALLOW)).alias("verdict"))
    )

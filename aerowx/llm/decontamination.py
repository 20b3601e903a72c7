"""Documents that hold benchmark items, word for word or with other numbers.

Benchmark questions come back with their numbers, names and units changed.
Texts are therefore compared as templates: each of these becomes a typed
placeholder, and windows of template words are joined by their hashes.  An item
counts as found if the document has most of its windows and fills its slots
consistently, the same value of the item always by the same value of its own.
Where a document as a whole is not consistent, each occurrence is looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.shingles import bind, shingle_hashes
from aerowx.session import ensure_checkpoint_dir

WINDOW_WORDS = 5
#: Share of an item's windows that a document must have.
LEAST_SHARE = 0.8
#: Benchmarks of up to this many windows (16 MB or so) are copied to every task.
SMALL_TABLE = 500_000

NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"
UNITS = [
    "%", "°C", "°F", "cm", "cents", "cups", "days", "degrees", "dollars", "euros", "feet", "g", "gallons", "grams", "hours",
    "inches", "kg", "kilograms", "kilometers", "km", "l", "lb", "liters", "m", "meters", "miles", "minutes", "ml", "mm", "months",
    "mph", "ounces", "percent", "pounds", "seconds", "weeks", "yards", "years",
]


def template_words(text: Column, starts: bool = False) -> Column:
    """A text's lower-cased words; numbers, names and units start with their placeholder.

    A name is a capitalised word inside a sentence, with ``starts`` also one that
    begins a sentence; a unit follows a number.
    """
    before = r"(?<![\p{L}\p{M}\p{N}_])" if starts else r"(?<=[\p{Ll}\p{N},;] )"
    named = F.regexp_replace(F.coalesce(text, F.lit("")), rf"{before}(?=\p{{Lu}}\p{{Ll}})", NAME)
    units = "|".join(sorted(UNITS, key=len, reverse=True))
    numbers = F.regexp_replace(named, r"(?<=[0-9])[.,:](?=[0-9])", "_")
    numbers = F.regexp_replace(numbers, rf"(?<=[0-9]) ?(?=(?:{units})(?![\p{{L}}\p{{N}}]))", f" {UNIT}")
    numbers = F.regexp_replace(numbers, r"(?<![\p{L}\p{N}_])(?=[0-9])", NUMBER)
    marked = F.when(F.coalesce(text, F.lit("")).rlike("[0-9]"), numbers).otherwise(named)
    return F.filter(F.split(F.lower(marked), rf"[^\p{{L}}\p{{N}}_%°{NAME}-{UNIT}]+"), lambda w: w != "")


def _is_slot(word: Column) -> Column:
    return word < F.lit("\u0004")


def windows(text: Column, words: int = WINDOW_WORDS, starts: bool = False) -> Column:
    """A text's template windows: array of (hash, at, slots), ``slots`` null where there are none."""

    def of(each: Column) -> Column:
        hashes = shingle_hashes(
            F.transform(each, lambda w: F.xxhash64(F.when(_is_slot(w), F.substring(w, 1, 1)).otherwise(w))), words
        )
        filled = F.transform(
            hashes,
            lambda h, i: F.struct(h.alias("hash"), i.alias("at"), F.filter(F.slice(each, i + 1, words), _is_slot).alias("slots")),
        )
        none = F.lit(None).cast("array<string>").alias("slots")
        plain = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"), none))
        return F.when(F.exists(each, _is_slot), filled).otherwise(plain)

    return bind(template_words(text, starts), of)


def _all_windows(text: Column, words: int) -> Column:
    """The windows of both templates, without and with names that begin a sentence; equal ones once."""

    def both(plain: Column) -> Column:
        return F.concat(plain, F.filter(windows(text, words, True), lambda w: w["hash"] != F.get(plain, w["at"])["hash"]))

    return bind(windows(text, words), both)


def _consistent(filled: Column) -> Column:
    """Whether each item value of the distinct (item_slots, slots) has one value of the document."""
    return F.size(F.array_distinct(F.transform(filled, lambda p: p["item_slots"]))) == F.size(filled)


def _occurrences(found: DataFrame, keys: list[str], least_share: float) -> DataFrame:
    """(keys, found) for the items of which a document has a consistent occurrence.

    ``found`` has the matching windows with their places ``at`` and ``item_at``.
    The windows of an occurrence are shifted alike, or nearly so where words were
    added or left out.  So the windows of each shift are checked, and those of
    each range of shifts; there, a window that matches several times counts at
    the shift that most windows have.
    """
    reach = F.greatest(F.lit(1), F.floor((1 - least_share) * F.col("size")))
    shift = F.col("at") - F.col("item_at")
    near = F.floor(shift / reach)
    parts = F.array(*(F.struct(F.lit(kind).alias("kind"), n.cast("long").alias("n")) for kind, n in ((0, shift), (1, near), (1, near + 1))))
    match = F.struct("hash", F.arrays_zip("item_slots", "slots").alias("filled"))
    return (
        found.withColumn("shift", shift)
        .withColumn("alike", F.count("*").over(Window.partitionBy(*keys, "shift")))
        .withColumn("part", F.explode(parts))
        .groupBy(*keys, "part", "item_at")
        .agg(F.max_by(match, F.struct("alike", "shift")).alias("match"))
        .groupBy(*keys, "part")
        .agg(F.count_distinct("match.hash").alias("found"), F.array_distinct(F.flatten(F.collect_set("match.filled"))).alias("filled"))
        .where((F.col("found") >= least_share * F.col("size")) & _consistent(F.col("filled")))
        .groupBy(*keys)
        .agg(F.max("found").alias("found"))
    )


def _short_items(documents: DataFrame, benchmark: DataFrame, words: int) -> DataFrame | None:
    """(doc_id, item_id) for items too short for a window that stand word for word in a document.

    Two or three words with free slots would match anywhere, so values count here.
    None if there are no such items.
    """

    def plain(text: Column) -> Column:
        return F.transform(template_words(text), lambda w: F.xxhash64(F.translate(w, NAME + NUMBER + UNIT, "")))

    items = benchmark.select("item_id", plain(F.col("text")).alias("each")).where(F.size("each").between(2, words - 1)).distinct()
    sizes = [r["size"] for r in items.select(F.size("each").alias("size")).distinct().collect()]  # at most one for each size below a window
    if not sizes:
        return None
    items = items.select("item_id", F.size("each").alias("size"), shingle_hashes(F.col("each"), words)[0].alias("hash"))

    def runs(each: Column) -> Column:
        # Hashed like the items: runs of ``size`` words that end where a text of their own would.
        run = lambda size: F.transform(
            F.sequence(F.lit(1), F.size(each) - (size - 1)), lambda at: F.struct(F.lit(size).alias("size"), shingle_hashes(F.slice(each, at, size), words)[0].alias("hash"))
        )
        none = F.array().cast("array<struct<size:int,hash:bigint>>")
        return F.array_distinct(F.concat(*(F.when(F.size(each) >= size, run(size)).otherwise(none) for size in sizes)))

    found = documents.select("doc_id", F.inline(bind(plain(F.col("text")), runs)))
    return found.join(items, ["size", "hash"]).select("doc_id", "item_id").distinct()


def contaminated(
    documents: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE, words: int = WINDOW_WORDS
) -> DataFrame:
    """(doc_id, item_id, share, verbatim) for every benchmark item that a document holds.

    ``share`` is the part of the item's distinct windows found in the document;
    ``verbatim`` says that enough of them have the item's own values.  Items and
    documents are rows of (doc_id, text) and (item_id, text); repeated rows
    count once, other columns are ignored, and null or empty texts hold nothing.
    A word that begins a sentence may be a name or not, so each item is looked for
    both ways.  An item shorter than a window is found where it stands word for word;
    one of a single word only makes up a whole document.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    templates = [benchmark.select("item_id", F.lit(s).alias("starts"), F.inline(windows(F.col("text"), words, s))) for s in (False, True)]
    items = templates[0].unionByName(templates[1]).distinct()
    sizes = items.groupBy("item_id", "starts").agg(F.count_distinct("hash").alias("size"))
    items = items.withColumnsRenamed({"slots": "item_slots", "at": "item_at"}).join(sizes, ["item_id", "starts"])
    if items.count() <= SMALL_TABLE:
        items = F.broadcast(items)
    keys = ["doc_id", "item_id", "starts", "size"]

    def matches(texts: DataFrame) -> DataFrame:
        return texts.select("doc_id", F.inline(_all_windows(F.col("text"), words))).join(items, "hash")

    none = F.array().cast("array<string>")
    same = F.coalesce("slots", none) == F.coalesce("item_slots", none)
    grouped = (
        matches(documents)
        .groupBy(*keys)
        .agg(
            F.count_distinct("hash").alias("found"),
            F.count_distinct(F.when(same, F.col("hash"))).alias("verbatim"),
            F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("filled"),
        )
        .where(F.col("found") >= least_share * F.col("size"))
        .select(*keys, "found", (F.col("verbatim") >= least_share * F.col("size")).alias("verbatim"), _consistent(F.col("filled")).alias("consistent"))
        .checkpoint()
    )
    settled = F.coalesce(F.col("consistent"), F.lit(False)) | F.col("verbatim")
    open_pairs = grouped.where(~settled).select(*keys)
    again = matches(documents.join(open_pairs.select("doc_id").distinct(), "doc_id", "left_semi")).join(open_pairs, keys, "left_semi")
    pairs = grouped.where(settled).select(*keys, "found", "verbatim").unionByName(
        _occurrences(again, keys, least_share).withColumn("verbatim", F.lit(False))
    )
    short = _short_items(documents, benchmark, words)
    if short is not None:
        whole = {"starts": F.lit(False), "size": F.lit(1).cast("long"), "found": F.lit(1).cast("long"), "verbatim": F.lit(True)}
        pairs = pairs.unionByName(short.withColumns(whole))
    return (
        pairs.groupBy("doc_id", "item_id")
        .agg(F.max(F.col("found") / F.col("size")).alias("share"), F.max("verbatim").alias("verbatim"))
    )

"""Removal of lines that repeat across documents, exactly or nearly.

Lines are normalised (case and punctuation go) and sketched: an exact hash, the
parity of the words in each of 64 hash buckets, and the words themselves at one
character each.  Similar lines share many runs of three words, so lines of which
too few runs stand in any other line drop out first, by hashes of these runs alone.
Of the remaining lines, those that share rare pairs of adjacent words are compared.  An edit changes at most two such pairs, so the rarest pairs
of a line, ``SHARED`` more than the allowed edits can change, include as many that
every similar line lists too: none is missed.  Of each connected group only the
first occurrence stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.llm.components import connected_components
from aerowx.session import ensure_checkpoint_dir, work_dir

#: Lines of fewer words are common by nature and stay, unless they have this many letters for each word asked for.
LEAST_WORDS = 5
LETTERS_A_WORD = 8
#: Characters of scripts without spaces (Thai to Tibetan, Burmese, Khmer, kana, Han); each counts as half a word.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
WIDE_MARKS = re.compile("[\u3000-\u3004\u3006-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
LEAST_SIMILARITY = 0.8
#: Pairs of adjacent words tell lines apart; below this similarity too few survive and single words are used.
LEAST_FOR_PAIRS = 0.8
#: About so many lines are read to learn which pairs of words are common, in a table of 2 ** TABLE_BITS counts.
#: What they hold sets the order in which pairs are tried, never the result.
SAMPLED_LINES = 32_000
TABLE_BITS = 22
#: Words are written as so many characters, from 0x800 on.
CHARACTERS = 0xD000
#: Rare runs of words that similar lines must share, if they have so many; by chance, lines seldom share more than one.
SHARED = 3
#: Lines with one rare run, up to which all their pairs are looked at together.
CROWDED = 128
#: Numbers of 64 parities that tell apart long lines of crowded runs, for which the parities of 64 buckets say little.
WIDE = 8
#: A rare run of a line, as it travels between tasks: packed, since there are many.
ENTRY = np.dtype([("run", "<u4"), ("size", "<u4"), ("copies", "<u4"), ("key", "<i8"), ("print", "<u8")])
#: Entries that meet in one task, and entries that are packed together.
BUCKET_ENTRIES, PACKED = 250_000, 500_000
#: Words in the runs that show whether a line can have a similar one at all.
SIFTED = 3
#: Lines and words whose runs are packed together, runs that meet in one task, and bits that tell those apart.
CHUNK_LINES, CHUNK_WORDS, BUCKET_RUNS, RUN_BITS = 0xFFFF, 1 << 21, 1 << 21, 28
#: Stands for the line of a run that several lines of a chunk have.
SEVERAL = 0xFFFF
#: What a line still lacks to stay: runs that stand in other chunks.
LACKING = np.dtype([("key", "<i8"), ("runs", "<i4")])
#: Everything ASCII but letters, digits and line breaks becomes a space.
SPACED = bytes(c if c > 127 or c == 10 or chr(c).isalnum() else 32 for c in range(256))


def _is_long(words: list[bytes], least_words: int, unspaced: bool) -> bool:
    count = len(words)
    if unspaced:
        count -= sum(len(w) < 5 and UNSPACED.fullmatch(w.decode()) is not None for w in words if w[0] >= 0xE0) / 2
    return count >= least_words or len(b"".join(words).decode()) >= LETTERS_A_WORD * least_words


def line_sketches(text: str, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int, str]]:
    """(line number, exact hash, word parities, word characters) of every line that is long enough."""
    unspaced = not text.isascii() and UNSPACED.search(text) is not None
    if unspaced:
        text = UNSPACED.sub(r" \g<0> ", WIDE_MARKS.sub(" ", text))
    split = [line.split() for line in text.lower().encode("utf-8", "replace").translate(SPACED).split(b"\n")]
    kept = [n for n, words in enumerate(split) if words and _is_long(words, least_words, unspaced)]
    if not kept:
        return []
    words = [w for n in kept for w in split[n]]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    sizes = np.array([len(split[n]) for n in kept])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    prints = np.bitwise_xor.reduceat(np.uint64(1) << (hashes & np.uint64(63)), starts)
    letters = (hashes % np.uint64(CHARACTERS) + np.uint64(0x800)).astype("<u2").tobytes().decode("utf-16-le")
    keys = [xxhash.xxh64_intdigest(b" ".join(split[n])) for n in kept]
    return [
        (n, key, print_, letters[a:b])
        for n, key, print_, a, b in zip(kept, np.array(keys, np.uint64).view(np.int64).tolist(), prints.view(np.int64).tolist(), starts, ends)
    ]


def _sketched(documents: DataFrame, least_words: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                rows = [(i, *line) for i, text in zip(part["doc_id"], part["text"]) if text for line in line_sketches(text, least_words)]
                yield pd.DataFrame(rows, columns=["doc_id", "line", "key", "print", "words"])

    schema = "doc_id long, line int, key long, print long, words string"
    return documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInPandas(sketch, schema)


def _runs(words: pd.Series, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` (1 to 3) words, the line that each stands in, and the lines' sizes."""
    sizes = words.str.len().to_numpy(np.int64)
    codes = np.frombuffer("".join(words).encode("utf-16-le"), "<u2").astype(np.uint64)
    line = np.repeat(np.arange(len(words)), sizes)
    if length > 1:
        inside = line[length - 1 :] == line[: 1 - length]
        runs = codes[: 1 - length]
        for n in range(1, length):
            runs = runs << np.uint64(16) | codes[n : len(codes) - length + 1 + n]
        codes, line = runs[inside], line[length - 1 :][inside]
    codes = (codes ^ codes >> np.uint64(15)) * np.uint64(0x9E3779B97F4A7C15)
    return codes ^ codes >> np.uint64(32), line, sizes


def _common_runs(lines: DataFrame, length: int, count_lines: int) -> np.ndarray:
    """How often runs of words occur in a sample of the lines, by the top bits of their hashes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places, counts = np.unique(_runs(batch["words"], length)[0] >> np.uint64(64 - TABLE_BITS), return_counts=True)
            yield pd.DataFrame({"place": places.astype(np.int32), "seen": counts})

    sample = lines.where(F.pmod("key", F.lit(1 + count_lines // SAMPLED_LINES)) == 0).select("words").mapInPandas(count, "place int, seen long")
    found = sample.groupBy("place").agg(F.least(F.sum("seen"), F.lit(255)).cast("int").alias("seen")).where("seen > 1").toPandas()
    table = np.zeros(1 << TABLE_BITS, np.uint8)
    table[found["place"].to_numpy(np.int64)] = found["seen"].to_numpy(np.uint8)
    return table


def _edits(size: np.ndarray, least_similarity: float) -> np.ndarray:
    """Words that may differ in a line of this size."""
    return ((1 - least_similarity) * size + 1e-9).astype(np.int64)


def _least_shared(sizes: np.ndarray, least_similarity: float) -> np.ndarray:
    """Runs of ``SIFTED`` words that a line of each size shares with any similar one, at least."""
    # The longer line of a pair counts; one that is longer by more words than this shares more again.
    longer = sizes + np.arange(2 * SIFTED)[:, None]
    return (longer - SIFTED + 1 - SIFTED * _edits(longer, least_similarity)).min(axis=0)


def _packed_runs(lines: pd.DataFrame, chunk: int, buckets: int, least_similarity: float) -> pd.DataFrame:
    """The runs of a chunk of lines by bucket, each once, in as few bytes as possible, and what each line lacks."""
    lines = lines.drop_duplicates("key")
    hashes, line, sizes = _runs(lines["words"], SIFTED)
    bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
    runs = np.sort(bucket << np.uint64(16 + RUN_BITS) | (hashes & np.uint64((1 << RUN_BITS) - 1)) << np.uint64(16) | line.astype(np.uint64))
    named = runs >> np.uint64(16)
    first = np.flatnonzero(np.r_[True, named[1:] != named[:-1]][: len(named)])
    met = np.diff(np.append(first, len(runs))) > 1
    here = np.repeat(met, np.diff(np.append(first, len(runs))))
    lacking = np.empty(len(lines), LACKING)
    lacking["key"] = lines["key"]
    lacking["runs"] = _least_shared(sizes, least_similarity) - np.bincount((runs[here] & np.uint64(0xFFFF)).astype(np.int64), minlength=len(lines))

    named, line = named[first], np.where(met, SEVERAL, runs[first] & np.uint64(0xFFFF)).astype("<u2")
    edges = np.searchsorted(named >> np.uint64(RUN_BITS), np.arange(buckets + 1, dtype=np.uint64))
    places = (named & np.uint64((1 << RUN_BITS) - 1)).astype("<u4")
    rows = [(n, chunk, _steps(places[a:b]), line[a:b].tobytes(), None) for n, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    return pd.DataFrame([*rows, (chunk % buckets, chunk, None, None, lacking.tobytes())], columns=["bucket", "chunk", "runs", "lines", "lacking"])


def _steps(ascending: np.ndarray) -> bytes:
    """Numbers as the steps between them, equal bytes of all steps together, which compresses well."""
    return np.diff(ascending, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_steps(steps: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(4, -1).T).view("<u4").ravel().cumsum(dtype=np.uint64)


def _runs_met(packed: pd.DataFrame) -> pd.DataFrame:
    """For each chunk, the lines of its runs that stand in another chunk too, one entry for each run."""
    lacking, packed = packed[packed["runs"].isna()], packed[packed["runs"].notna()]
    found = []
    if len(packed):
        runs = [_from_steps(steps) for steps in packed["runs"]]
        edges = np.cumsum([0, *map(len, runs)])
        ordered = np.sort(np.concatenate(runs) << np.uint64(32) | np.arange(edges[-1], dtype=np.uint64))
        again = ordered[1:] >> np.uint64(32) == ordered[:-1] >> np.uint64(32)
        met = np.zeros(edges[-1], bool)
        met[(ordered[np.r_[again, False] | np.r_[False, again]] & np.uint64(0xFFFFFFFF)).astype(np.int64)] = True
        for chunk, lines, a, b in zip(packed["chunk"], packed["lines"], edges, edges[1:]):
            lines = np.frombuffer(lines, "<u2")
            found.append((chunk, lines[met[a:b] & (lines != SEVERAL)].tobytes(), None))
    return pd.concat([pd.DataFrame(found, columns=["chunk", "lines", "lacking"]), lacking[["chunk", "lines", "lacking"]]])


def _lines_left(chunk: pd.DataFrame) -> pd.DataFrame:
    lacking = np.frombuffer(b"".join(chunk["lacking"].dropna()), LACKING)
    met = np.bincount(np.frombuffer(b"".join(chunk["lines"].dropna()), "<u2"), minlength=len(lacking))
    return pd.DataFrame({"key": lacking["key"][met >= lacking["runs"]]})


def _sifted(lines: DataFrame, least_similarity: float) -> DataFrame:
    """The different lines that share enough runs of words with others to have a similar one, and all that do.

    ``lines`` has (key, print, words, copies); ``copies`` are added up.
    """
    spark = lines.sparkSession
    if least_similarity >= LEAST_FOR_PAIRS:
        buckets = 1 + (lines.agg(F.sum(F.length("words"))).first()[0] or 0) // BUCKET_RUNS

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            chunk, held, count, words = TaskContext.get().partitionId() << 32, [], 0, 0
            for batch in batches:
                size = int(batch["words"].str.len().sum())
                if held and (count + len(batch) > CHUNK_LINES or words + size > CHUNK_WORDS):
                    yield _packed_runs(pd.concat(held), chunk, buckets, least_similarity)
                    chunk, held, count, words = chunk + 1, [], 0, 0
                held, count, words = [*held, batch], count + len(batch), words + size
            if held:
                yield _packed_runs(pd.concat(held), chunk, buckets, least_similarity)

        packed = lines.select("key", "words").mapInPandas(pack, "bucket long, chunk long, runs binary, lines binary, lacking binary")
        met = packed.groupBy("bucket").applyInPandas(_runs_met, "chunk long, lines binary, lacking binary")
        left = met.groupBy("chunk").applyInPandas(_lines_left, "key long").distinct()
        lines = lines.join(left, "key", "left_semi")
    path = work_dir(spark, "sifted")
    lines.groupBy("key").agg(F.first("print").alias("print"), F.first("words").alias("words"), F.sum("copies").alias("copies")).write.parquet(path)
    return spark.read.parquet(path)


def _rare_entries(part: pd.DataFrame, length: int, common: np.ndarray, least_similarity: float) -> np.ndarray:
    """Entries of the rarest runs of words of each line, by number, with a 64-bit name for each run.

    Any order of the runs that is the same for all lines would do; by rarity, few
    unlike lines meet.  A run that a line repeats counts each time.
    """
    hashes, line, sizes = _runs(part["words"], length)
    # Line, count in the sample and hash in one number, in this order.
    ranks = common[hashes >> np.uint64(64 - TABLE_BITS)].astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24)
    ranks = np.sort(line.astype(np.uint64) << np.uint64(48) | ranks)
    line = (ranks >> np.uint64(48)).astype(np.int64)
    places = np.arange(len(line))
    # A similar line may be longer by a word and so allow an edit more.
    needed = length * _edits(sizes + 1, least_similarity) + SHARED
    kept = places - np.searchsorted(line, np.arange(len(part)))[line] < needed[line]
    repeated = places - np.maximum.accumulate(np.where(np.r_[True, ranks[1:] != ranks[:-1]][: len(ranks)], places, 0))
    names = ((ranks & np.uint64((1 << 48) - 1)) + repeated.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    names, line = (names ^ names >> np.uint64(32))[kept], line[kept]
    entries = np.empty(len(names), [("name", "<u8"), ("entry", ENTRY)])
    entries["name"], entries["entry"]["run"] = names, names >> np.uint64(32)
    entries["entry"]["size"], entries["entry"]["copies"] = sizes[line], np.minimum(part["copies"].to_numpy(), 0xFFFFFFFF)[line]
    entries["entry"]["key"], entries["entry"]["print"] = part["key"].to_numpy()[line], part["print"].to_numpy().view(np.uint64)[line]
    return entries


def _likely(a: np.ndarray, b: np.ndarray, shared: int, length: int, least_similarity: float) -> pd.DataFrame:
    """The pairs of entries whose lines can be alike, by their sizes and parities, and how many runs they need to share."""
    longer, shorter = np.maximum(a["size"], b["size"]).astype(np.int64), np.minimum(a["size"], b["size"]).astype(np.int64)
    edits = _edits(longer, least_similarity)
    # An exchanged word changes two parities at most, an added one changes one.
    close = (longer - shorter <= edits) & (np.bitwise_count(a["print"] ^ b["print"]) <= 2 * edits - (longer - shorter))
    close &= a["key"] != b["key"]
    needed = np.clip(longer - length + 1 - length * edits, 1, SHARED)
    low, high = np.minimum(a["key"], b["key"]), np.maximum(a["key"], b["key"])
    return pd.DataFrame({"key": low, "other": high, "needed": needed, "shared": shared})[close]


def _pairs_in(bucket: int, entries: np.ndarray, length: int, least_similarity: float) -> pd.DataFrame:
    """What the lines of a bucket that share a run yield.

    Pairs of lines that may be alike, with the number of runs they share here
    and the number they need.  Where very many lines share a run, only each
    line's pairs with its neighbour in the order of the parities and with the
    line of most copies, which already connect large groups of variants; the
    lines follow, so that others can be compared later.
    """
    entries = entries[np.lexsort((entries["key"], entries["run"]))]
    changes = lambda *fields: np.r_[True, np.any([entries[f][1:] != entries[f][:-1] for f in fields], axis=0)]
    first = np.flatnonzero(changes("run", "key"))
    entries = entries[first]
    lines = np.diff(np.append(np.flatnonzero(changes("run")), len(entries)))
    lines = np.repeat(lines, lines)

    crowd = entries[lines > CROWDED]
    rows = pd.DataFrame({
        "run": (bucket << 32) + crowd["run"].astype(np.int64), "key": crowd["key"], "print": crowd["print"].view(np.int64), "size": crowd["size"],
    })
    leaders = crowd[np.lexsort((crowd["key"], -crowd["copies"].astype(np.int64), crowd["run"]))]
    leaders = leaders[np.searchsorted(leaders["run"], crowd["run"])]
    ordered = crowd[np.lexsort((crowd["key"], crowd["print"], crowd["run"]))]
    same = np.flatnonzero(ordered["run"][1:] == ordered["run"][:-1])
    found = [
        _likely(a, b, SHARED, length, least_similarity).drop_duplicates()
        for a, b in ((crowd, leaders), (ordered[same], ordered[same + 1]))
    ]

    few = lines <= CROWDED
    entries, lines = entries[few], lines[few]
    for lag in range(1, CROWDED):
        entries, lines = entries[lines > lag], lines[lines > lag]
        one = np.flatnonzero(entries["run"][lag:] == entries["run"][:-lag])
        if not len(one):
            break
        found.append(_likely(entries[one], entries[one + lag], 1, length, least_similarity))
    pairs = pd.concat(found).groupby(["key", "other", "needed"], as_index=False)["shared"].sum()
    return pd.concat([pairs.astype("Int64"), rows.astype("Int64")])


MET = "run long, key long, print long, size int, other long, shared int, needed int"


def _met(lines: DataFrame, least_similarity: float) -> DataFrame:
    """Pairs of lines that share a rare run, and the lines of runs that very many share (``MET``)."""
    length = 2 if least_similarity >= LEAST_FOR_PAIRS else 1
    words, count = lines.agg(F.sum(F.length("words")), F.count("*")).first()
    common = _common_runs(lines, length, count)
    buckets = 1 + int(((1 - least_similarity) * length * (words or 0) + SHARED * count) / BUCKET_ENTRIES)

    def dealt(held: list[np.ndarray]) -> pd.DataFrame:
        entries = np.concatenate(held)
        bucket = (entries["name"] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        packed = np.ascontiguousarray(entries["entry"])[order]
        rows = [(n, packed[a:b].tobytes()) for n, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        return pd.DataFrame(rows, columns=["bucket", "entries"])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in batches:
            held.append(_rare_entries(batch, length, common, least_similarity))
            if sum(map(len, held)) >= PACKED:
                yield dealt(held)
                held = []
        if held:
            yield dealt(held)

    def meet(packed: pd.DataFrame) -> pd.DataFrame:
        entries = np.frombuffer(b"".join(packed["entries"]), ENTRY)
        columns = [column.split()[0] for column in MET.split(", ")]
        return _pairs_in(int(packed["bucket"].iloc[0]), entries, length, least_similarity).reindex(columns=columns).astype("Int64")

    packed = lines.select("key", "print", "words", "copies").mapInPandas(deal, "bucket long, entries binary")
    return packed.groupBy("bucket").applyInPandas(meet, MET)


def _alike(pairs: DataFrame, lines: DataFrame, least_similarity: float) -> DataFrame:
    """The pairs (key, other) whose words have the edit similarity."""
    spark = lines.sparkSession
    path = work_dir(spark, "pairs")
    pairs.distinct().write.parquet(path)
    pairs = spark.read.parquet(path)
    words = lines.select("key", "words")
    apart = f"levenshtein(words, other_words, int({1 - least_similarity} * greatest(length(words), length(other_words)) + 1e-9))"
    return (
        pairs.join(words, "key")
        .join(words.select(F.col("key").alias("other"), F.col("words").alias("other_words")), "other")
        .where(F.expr(apart) >= 0)
        .select("key", "other")
    )


def _wide_parities(lines: DataFrame) -> DataFrame:
    """(key, wide_0, ...): the parity of a line's words in each of 64 * ``WIDE`` buckets."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, line, _ = _runs(batch["words"], 1)
            places = line * (64 * WIDE) + (codes % np.uint64(64 * WIDE)).astype(np.int64)
            odd = np.bincount(places, minlength=len(batch) * 64 * WIDE) % 2
            wide = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, WIDE)
            yield pd.DataFrame({"key": batch["key"].to_numpy(), **{f"wide_{n}": wide[:, n] for n in range(WIDE)}})

    return lines.select("key", "words").mapInPandas(sketch, ", ".join(["key long", *(f"wide_{n} long" for n in range(WIDE))]))


def _grouped(links: DataFrame) -> DataFrame:
    """(node, component) of the links, read back with its size known, so that a small table is copied."""
    path = work_dir(links.sparkSession, "groups")
    connected_components(links).write.parquet(path)
    return links.sparkSession.read.parquet(path)


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose lines are not in one group yet."""
    ends = pairs
    for end in ("key", "other"):
        named = groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
        ends = ends.join(named, end, "left")
    return ends.where(F.coalesce("key_group", "key") != F.coalesce("other_group", "other")).select("key", "other")


def similar_lines(lines: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Links (key, other) that connect all different lines that are alike.

    ``lines`` has (key, print, words), repeats included.  Each line is first
    compared with two of its likely partners: the one with the smallest key, on
    which a group of variants agrees, and the one that shares most with it.  The
    other pairs are only looked at where these links leave their lines apart, and
    those of lines that share a run with very many others come last.  So a group
    does not compare all its pairs.
    """
    spark = lines.sparkSession
    # Copies of a line share all its runs until they are one, so the second time fewer lines are left.
    lines = _sifted(_sifted(lines.withColumn("copies", F.lit(1).cast("long")), least_similarity), least_similarity)
    path = work_dir(spark, "met")
    _met(lines, least_similarity).write.parquet(path)
    met = spark.read.parquet(path)
    path = work_dir(spark, "likely")
    (
        met.where("other is not null").groupBy("key", "other")
        .agg(F.sum("shared").alias("shared"), F.max("needed").alias("needed")).where("shared >= needed").select("key", "other", "shared")
        .write.parquet(path)
    )
    likely = spark.read.parquet(path)
    both = likely.unionByName(likely.select(F.col("other").alias("key"), F.col("key").alias("other"), "shared"))
    partners = both.groupBy("key").agg(F.min("other").alias("least"), F.max(F.struct("shared", "other"))["other"].alias("closest"))
    partners = partners.select("key", F.explode(F.array("least", "closest")).alias("other"))
    linked = _alike(partners.select(F.least("key", "other").alias("key"), F.greatest("key", "other").alias("other")), lines, least_similarity).checkpoint()
    linked = linked.unionByName(_alike(_apart(likely, _grouped(linked)), lines, least_similarity))
    crowded = met.where("other is null")
    if crowded.isEmpty():
        return linked

    def close(a: str, b: str) -> Column:
        longer, shorter = F.greatest(f"{a}.size", f"{b}.size"), F.least(f"{a}.size", f"{b}.size")
        edits = F.floor((1 - least_similarity) * longer + 1e-9)
        differ = lambda column: F.bit_count(F.col(f"{a}.{column}").bitwiseXOR(F.col(f"{b}.{column}")))
        allowed = 2 * edits - (longer - shorter)
        return (longer - shorter <= edits) & (differ("print") <= allowed) & (sum((differ(c) for c in wide[1:]), differ(wide[0])) <= allowed)

    linked = linked.checkpoint()
    wide = [f"wide_{n}" for n in range(WIDE)]
    path = work_dir(spark, "crowded")
    (
        crowded.select("run", "key", "print", "size")
        .join(_grouped(linked), F.col("key") == F.col("node"), "left")
        .join(_wide_parities(lines.join(crowded.select("key").distinct(), "key", "left_semi")), "key")
        .select("run", "key", "print", "size", F.coalesce("component", "key").alias("group"), *wide)
        .write.parquet(path)
    )
    dealt = spark.read.parquet(path)
    pairs = (
        dealt.alias("a")
        .join(dealt.alias("b"), (F.col("a.run") == F.col("b.run")) & (F.col("a.group") < F.col("b.group")) & close("a", "b"))
        .select(F.least("a.key", "b.key").alias("key"), F.greatest("a.key", "b.key").alias("other"))
    )
    return linked.unionByName(_alike(pairs, lines, least_similarity))


def drop_repeated_lines(
    documents: DataFrame, least_words: int = LEAST_WORDS, least_similarity: float = LEAST_SIMILARITY
) -> DataFrame:
    """Cut repeated lines out of ``text``; add ``removed_lines``, their numbers from 0, in order.

    Of each group of similar lines the occurrence with the lowest doc_id and
    line number stays.  Lines of fewer than ``least_words`` words stay if they
    are short in letters too, and so do documents that lose every line.  Null and empty texts are unchanged, as
    are documents without an id.  Rows that share an id are one document.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    path = work_dir(spark, "lines")
    _sketched(documents, least_words).write.option("compression", "zstd").parquet(path)
    lines = spark.read.parquet(path)

    groups = connected_components(similar_lines(lines, least_similarity))
    place = F.struct("doc_id", "line")
    firsts = lines.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    named = firsts.join(groups, firsts["key"] == groups["node"], "left").select(
        "key", "first", "copies", F.coalesce("component", "key").alias("group")
    )
    kept = named.groupBy("group").agg(F.min("first").alias("kept"), F.sum("copies").alias("copies")).where("copies > 1")
    repeated = named.select("key", "group").join(kept.select("group", "kept"), "group")
    removed = (
        lines.select("doc_id", "line", "key")
        .join(repeated, "key")
        .where(place != F.col("kept"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))
    )
    columns = [c for c in documents.columns if c != "removed_lines"]
    stay = F.filter(F.split("text", "\n"), lambda line, n: ~F.array_contains("removed_lines", n))
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(stay, "\n"))
    return (
        documents.select(*columns)
        .join(removed, "doc_id", "left")
        .withColumn("text", text)
        .select(*columns, F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))
    )

"""Periodic runs: stretches of text in which the same words come round again and again.

A run is a stretch whose words equal the words one period later, at least
``REPEATS`` periods long, that no neighbouring word extends.  Each of its words
therefore occurs that often in it, so a segment of a text splits at every word
that it holds less often, and its parts split again until nothing changes.  What
survives is scanned for equal words at a distance: for periods of 1, of 2 and 3,
of 4 to 7 and so on, every group of words looks up where it occurs next, and
neighbours that find themselves again at one distance form a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run is at least this many periods long, and at least this many words.
REPEATS = 4
SHORTEST = 6
#: Texts are searched together up to this many bytes, so that memory is bounded by the longest text.
BYTES = 2_000_000
#: Splitting ends when it takes fewer than one word in so many; the scan finds the same runs either way.
LITTLE = 256

RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _numbered(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Small numbers that are equal where the keys are, and the distance to the next equal key (0: none)."""
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    names, following = np.empty(len(key), np.int64), np.zeros(len(key), np.int64)
    names[order] = np.cumsum(np.concatenate(([0], ~same)))[: len(key)]
    following[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return names, following


def _segments(places: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Numbers of the stretches of adjacent places that were in one segment."""
    new = (np.diff(places) != 1) | (np.diff(segment) != 0)
    return np.cumsum(np.concatenate(([0], new)))[: len(places)]


def split_at_rare(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words that can be in a run, and the segment that each one is in."""
    done, places, segment = [], np.arange(len(words)), text
    width = int(words.max(initial=0)) + 1
    while len(places):
        segment = _segments(places, segment)
        names, _ = _numbered(segment * width + words[places])
        common = np.bincount(names)[names] >= REPEATS
        touched = np.bincount(segment, ~common) > 0  # by segment: whether it splits
        stable = ~touched[segment] | ((~common).sum() * LITTLE < len(places))
        done.append(places[stable & common])
        places, segment = places[~stable & common], segment[~stable & common]
    places = np.sort(np.concatenate([np.zeros(0, np.int64), *done]))
    segment = _segments(places, text[places])
    long = np.bincount(segment, minlength=1)[segment] >= SHORTEST
    return places[long], segment[long]


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, ordered, from numbered words and the text each is in."""
    places, segment = split_at_rare(words, text)
    found = [np.zeros((3, 0), np.int64)]
    period, (names, _) = 1, _numbered(segment * (int(words.max(initial=0)) + 1) + words[places])
    while len(places):
        # Names of groups of 2 * period words, for each place where one fits before its segment ends.
        last = np.searchsorted(segment, segment, "right") - 1
        fits = np.flatnonzero(np.arange(len(places)) + 2 * period - 1 <= last)
        grouped, following = _numbered(names[fits] * (len(places) + 1) + names[fits + period])
        apart = np.where(following > 0, fits[np.minimum(np.arange(len(fits)) + following, len(fits) - 1)] - fits, 0)
        near = np.flatnonzero((apart >= period) & (apart < 2 * period))
        new = np.concatenate(([True], (np.diff(fits[near]) != 1) | (np.diff(apart[near]) != 0)))[: len(near)]
        first = np.flatnonzero(new)
        steps = np.diff(np.append(first, len(near)))
        start, lag = fits[near[first]], apart[near[first]]
        length = steps - 1 + lag + 2 * period
        enough = length >= np.maximum(SHORTEST, REPEATS * lag)
        found.append(np.stack((places[start], length, lag))[:, enough])
        # Longer periods need segments that hold REPEATS of them.
        period *= 2
        held = np.full(len(places), -1)
        held[fits] = grouped
        long = np.bincount(segment)[segment] >= REPEATS * period
        places, segment, names = places[long], segment[long], held[long]
    start, length, lag = np.concatenate(found, axis=1)
    order = np.lexsort((lag, start))
    return start[order], length[order], lag[order]


def _search(texts: pa.Array) -> pa.Array:
    """Runs of each text, and its words without those that a run repeats."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    text, words = pc.list_parent_indices(split), split.flatten()
    real = pc.not_equal(words, "")
    words, text = words.filter(real), text.filter(real).to_numpy().astype(np.int64)
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    start, length, lag = find_runs(words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64), text)

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + lag, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    before = np.concatenate(([0], np.cumsum(kept)))
    lists = lambda edges, values: pa.ListArray.from_arrays(pa.array(edges, pa.int32()), values)
    fields = {"start": start - ends[text[start]], "length": length, "period": lag}
    runs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in fields.values()], list(fields))
    return pa.StructArray.from_arrays(
        [lists(np.searchsorted(start, ends), runs), pc.binary_join(lists(before[ends], words.filter(pa.array(kept))), " ")],
        ["runs", "collapsed"],
    )


def _runs_of(texts: pa.Array) -> pa.Array:
    reach = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // BYTES
    edges = np.concatenate(([0], np.flatnonzero(np.diff(reach)) + 1, [len(texts)]))
    parts = [_search(texts.slice(a, b - a)) for a, b in zip(edges, edges[1:]) if b > a]
    return pa.concat_arrays(parts) if parts else _search(texts)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed``; columns of these names are replaced.

    ``runs`` lists each run's first word (from 0), length and smallest period,
    in words, by start and period.  ``collapsed`` is the text's words joined by
    one space, without those that a run holds after its first period.  Words are
    parted by ASCII white space.  A null or empty text has no runs and collapses
    to an empty string; repeated rows stay.
    """
    found = documents.withColumn("_found", F.arrow_udf(_runs_of, RESULT)("text"))
    return found.withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found")

"""Periodic runs of words: find every one exactly and keep only its first period.

A run is a stretch of words that repeats with some period and cannot be made
longer.  The longest Lyndon word that starts at one of its words has the length
of the period, under the alphabet's order or under the opposite one.  The first
phase of Baier's suffix sorter finds these lengths for all positions: it groups
suffixes by a common beginning, and the beginnings it ends with are the Lyndon
words.  Each of them is then extended to both sides for as long as the words one
period apart agree, which gives the runs.

The words of a run of three periods or more all lie in short windows that occur
twice.  Rolling hashes find those windows first, so the rest of a text, mostly
all of it, is never sorted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.llm.text import SpanHashes, byte_set, joined, per_document, repeated, scramble, spans, utf8

WHITE_SPACE = byte_set(b" \t\n\v\f\r")
#: Fewest words of a run, and fewest periods.
MIN_WORDS = 24
MIN_PERIODS = 3
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(letters: list[int]) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position.

    Suffixes lie in groups with a common beginning, greatest beginning first.
    When a group is taken, each member looks for the nearest suffix before it
    in a lower group: that suffix's beginning ends where the member starts, so
    it grows by the group's beginning, once for every member that finds it.
    Suffixes of one group that grew alike form a new group just above the old.
    """
    members: dict[int, list[int]] = {}
    for at, letter in enumerate(letters):
        members.setdefault(letter, []).append(at)
    order = sorted(members)
    groups = [members[letter] for letter in order]
    sizes = [1] * len(groups)
    below = list(range(-1, len(groups) - 1))
    above = list(range(1, len(groups) + 1))
    above[-1] = -1
    of = [0] * len(letters)
    for group, held in enumerate(groups):
        for at in held:
            of[at] = group
    taken = [False] * len(letters) + [False]  # the last entry stands for "before the first word"
    lower = [-1] * len(letters)

    group = len(groups) - 1
    while group >= 0:
        held = [at for at in groups[group] if of[at] == group]
        groups[group] = held
        for at in held:
            taken[at] = True
        found: list[int] = []
        times: list[int] = []
        for at in held:
            near = at - 1
            while taken[near]:
                near = lower[near]
            lower[at] = near
            if near >= 0:
                if found and found[-1] == near:
                    times[-1] += 1
                else:
                    found.append(near)
                    times.append(1)
        grown: dict[int, dict[int, list[int]]] = {}
        for at, n in zip(found, times):
            grown.setdefault(of[at], {}).setdefault(n, []).append(at)
        for old, by_times in grown.items():
            under = old
            for n in sorted(by_times):
                new, over = len(groups), above[under]
                groups.append(by_times[n])
                sizes.append(sizes[old] + n * sizes[group])
                below.append(under)
                above.append(over)
                above[under] = new
                below[over] = new
                for at in by_times[n]:
                    of[at] = new
                under = new
        group = below[group]
    return np.array(sizes, np.int64)[of]


def _agree(letters: np.ndarray, near: int, far: int, step: int) -> int:
    """For how many steps the letters from ``near`` and ``far`` on agree, forwards or backwards."""
    total, size = 0, 32
    room = len(letters) - far if step > 0 else near + 1
    while total < room:
        size = min(size * 2, room - total)
        a, b = near + step * total, far + step * total
        if step > 0:
            differ = letters[a:a + size] != letters[b:b + size]
        else:
            differ = letters[a - size + 1:a + 1][::-1] != letters[b - size + 1:b + 1][::-1]
        first = int(differ.argmax())
        if differ[first]:
            return total + first
        total += size
    return total


def runs_of(letters: list[int], min_length: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """Every run as (start, length, period), by start and period."""
    found, row = set(), np.array(letters, np.int64)
    highest = max(letters, default=0)
    for one_order in (letters, [highest - x for x in letters]):
        period = lyndon_lengths(one_order)
        at = np.arange(len(row))
        # A run of three periods goes on for a whole period behind the first Lyndon word in it.
        for part in (0, 1, 2):
            beside = at + period[at] * part // 2
            at = at[beside + period[at] < len(row)]
            beside = at + period[at] * part // 2
            at = at[row[beside] == row[beside + period[at]]]
        last_period = reached = 0
        for start, p in sorted(zip(at.tolist(), period[at].tolist()), key=lambda x: (x[1], x[0])):
            if p == last_period and start < reached:
                continue  # a later Lyndon word of the stretch just extended
            ahead = _agree(row, start, start + p, 1)
            last_period, reached = p, start + ahead
            back = _agree(row, start - 1, start + p - 1, -1) if start else 0
            if ahead + back + p >= max(min_length, min_periods * p):
                found.add((start - back, ahead + back + p, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeating_stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray,
                         min_length: int, min_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of words, within their texts, that hold every run: unions of windows that a text has twice."""
    n = min_length // min_periods
    words = SpanHashes(data).of(starts, ends)
    doc = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    count = max(0, len(words) - n + 1)
    rolled = np.zeros(count, np.uint64)
    for i in range(n):
        rolled = rolled * np.uint64(0xC2B2AE3D27D4EB4F) + words[i:i + count]
    whole = np.flatnonzero(doc[:count] == doc[len(doc) - count:])
    twice = whole[repeated(scramble(rolled[whole]) ^ scramble(doc[whole] + np.uint64(1)))]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[twice] += 1
    edges[twice + n] -= 1
    from_, to, _ = spans(np.cumsum(edges[:-1]) > 0, first)
    long = to - from_ >= min_length
    return from_[long], to[long]


def collapse(texts: pa.Array, min_length: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> dict[str, pa.Array]:
    """The runs of each text, and its words, one space apart, without what runs repeat."""
    data, offsets = utf8(texts)
    starts, ends, first = spans(~WHITE_SPACE[data], offsets)
    runs: list[list[dict]] = [[] for _ in range(len(texts))]
    edges = np.zeros(len(starts) + 1, np.int64)
    for a, b in zip(*_repeating_stretches(data, starts, ends, first, min_length, min_periods)):
        text = data[starts[a]:ends[b - 1]].tobytes()
        numbers: dict[bytes, int] = {}
        shift = starts[a]
        letters = [numbers.setdefault(text[s:e], len(numbers))
                   for s, e in zip((starts[a:b] - shift).tolist(), (ends[a:b] - shift).tolist())]
        doc = int(np.searchsorted(first, a, side="right")) - 1
        for start, length, period in runs_of(letters, min_length, min_periods):
            runs[doc].append({"start": int(a - first[doc]) + start, "length": length, "period": period})
            edges[a + start + period] += 1
            edges[a + start + length] -= 1
    kept = np.cumsum(edges[:-1]) == 0
    words, places = joined(data, starts[kept], ends[kept])
    n_kept = np.concatenate([[0], np.cumsum(kept)])[first]
    bounds, words = places[n_kept], words.tobytes()
    return {"runs": pa.array(runs, pa.list_(RUN)),
            "text": pa.array([words[a:max(a, b - 1)].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.string())}


def collapse_runs(documents: DataFrame, min_length: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``runs`` (word number, length and period in words) and ``text`` without repeated periods, by ``doc_id``.

    Words are parted by ASCII white space and joined again by single spaces.  A
    word goes if any run contains it after that run's first period.  A run has
    at least ``min_length`` words and ``min_periods`` periods, three or more.
    A null or empty text has no runs and an empty ``text``; repeated rows get
    equal results; an empty table gives an empty result.
    """
    if min_periods < 3 or min_length < min_periods:
        raise ValueError("runs are found from three periods on, of one word each at least")
    return per_document(documents, lambda texts: collapse(texts, min_length, min_periods),
                        "runs array<struct<start:long,length:long,period:long>>, text string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of runs, the run of most periods, and SHA-256 digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then that of the shortest period.
    """
    more = lambda a, b: F.when(a["length"] * b["period"] != b["length"] * a["period"],
                               F.sign(b["length"] * a["period"] - a["length"] * b["period"])).when(
        a["start"] != b["start"], F.sign(a["start"] - b["start"])).otherwise(F.sign(a["period"] - b["period"])).cast("int")
    line = lambda run: F.concat(F.concat_ws(",", *(run[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    best = F.col("best")
    return collapse_runs(documents).withColumn("best", F.get(F.array_sort("runs", more), F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
        sha(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"), sha(F.col("text")).alias("collapsed_sha256"))

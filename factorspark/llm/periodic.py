"""Find stretches of a text that repeat with a fixed period, and collapse them.

Words that equal the word ``lag`` places before them lie on a diagonal of the
text's comparison with itself.  Each place looks back to the nearest earlier
occurrence of the words that start there.  As long as the next place looks back
equally far, the match on that lag grows by a word; where it doesn't, the
diagonal ends and, if it is long enough, gives a run at once.

Looking back by single words would start a diagonal for every pair of equal
words.  A place looks back by as many words as a period may have, instead:
first by ``BASE``, then by twice as many, and so on.  Within a run whose period is
no longer than that, the nearest occurrence is exactly one period back (by the
theorem of Fine and Wilf), so every run is found, each at one length and with its
smallest period, and the work grows with n log n even in a text that repeats one
word.  Only places that found something go on to the next length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorspark.llm.words import mix, pieces, row_of, split_words
from factorspark.llm.workers import map_batches

#: Periods that a run holds at least.
PERIODS = 4
#: Words that a run has at least.
LEAST_WORDS = 6
#: Words that the first look back compares; it serves all periods up to as many.
BASE = 4

RUNS = "array<struct<start:int,length:int,period:int>>"
_RUNS = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())]))


def looks_back(blocks: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How far before each place the same block starts, at the nearest; 0 if nowhere."""
    order = np.argsort(blocks, kind="stable")
    same = blocks[order[1:]] == blocks[order[:-1]]
    lag = np.zeros(len(places), dtype=np.int64)
    lag[order[1:][same]] = (places[order[1:]] - places[order[:-1]])[same]
    return lag


def find_runs(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every maximal run of ``tokens``, by start and period."""
    size, found = BASE, []
    blocks = tokens
    for half in (1, 2):
        blocks = mix(blocks[: max(0, len(blocks) - half)] * np.uint64(0xD6E8FEB86659FD93) + blocks[half:])
    places = np.arange(len(blocks))
    while len(places):
        lag = looks_back(blocks[places], places)
        # Places whose block occurs later only can still be looked back to.
        seen = lag > 0
        at, back = places[seen], lag[seen]
        ends = np.flatnonzero(np.append((at[1:] != at[:-1] + 1) | (back[1:] != back[:-1]), True)) if len(at) else at
        begins = np.concatenate([[0], ends[:-1] + 1]) if len(at) else at
        period = back[begins]
        start, length = at[begins] - period, at[ends] - at[begins] + size + period
        fits = (period <= size) & ((period > size // 2) | (size == BASE)) & (length >= np.maximum(LEAST_WORDS, PERIODS * period))
        found.append((start[fits], length[fits], period[fits]))
        # A block of twice the size recurs only where both of its halves do.
        again = np.zeros(len(blocks), dtype=bool)
        again[at] = again[at - back] = True
        longer = max(0, len(blocks) - size)
        places = np.flatnonzero(again[:longer] & again[size : size + longer])
        blocks = mix(blocks[:longer] * np.uint64(0xD6E8FEB86659FD93) + blocks[size : size + longer])
        size *= 2
    start, length, period = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def collapse_piece(piece: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(piece.column("text"))
    offsets, rows = words.offsets, row_of(words.counts)
    # Words of different texts never look alike.
    start, length, period = find_runs(words.hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    change = np.zeros(len(rows) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    run_rows = rows[start]
    lists = np.searchsorted(run_rows, np.arange(piece.num_rows + 1)).astype(np.int32)
    fields = [pa.array(x.astype(np.int32)) for x in (start - offsets[run_rows], length, period)]
    texts = []
    for a, b in zip(offsets, offsets[1:]):
        own = np.flatnonzero(kept[a:b]) + a
        # Kept words that follow each other are copied in one go.
        cuts = np.flatnonzero(np.diff(own) > 1) + 1
        texts.append(own if not len(own) else [(part[0], part[-1]) for part in np.split(own, cuts)])
    return pa.record_batch({
        "doc_id": piece.column("doc_id"), "n_words": pa.array(words.counts.astype(np.int64)),
        "runs": pa.ListArray.from_arrays(lists, pa.StructArray.from_arrays(fields, [f.name for f in _RUNS.value_type])),
        "text": pa.array([
            b" ".join(words.data[words.starts[a] : words.ends[b]].tobytes() for a, b in parts).decode() for parts in texts
        ], pa.string()),
    })


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every text's periodic runs, and the text with each run cut down to its first period.

    ``docs`` needs doc_id and text; other columns are ignored and repeated rows
    stay.  A run is a stretch of at least ``LEAST_WORDS`` words and ``PERIODS``
    periods that no neighbouring word extends.  Returns doc_id, n_words, runs
    (start as word number from 0, length and smallest period in words; by start,
    then period) and text, the words left with the white space between them.
    Null and blank texts have no words and become empty.  Each text is handled
    whole, in memory: some hundred bytes for each of its words.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(collapse_piece, pieces(batch))

    return map_batches(docs.select("doc_id", "text"), collapsed, f"doc_id bigint, n_words bigint, runs {RUNS}, text string")


def describe_runs(docs: DataFrame) -> DataFrame:
    """What repeats in each text, in short: one row per row of ``docs``.

    Returns doc_id, n_runs; start, length, period and exponent_milli (thousandths
    of periods, rounded down) of the longest run, of several the first, of those
    the one of smallest period, null without runs; and digests of all runs and of
    the collapsed text, its words joined by single spaces.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")
    )))
    listed = F.array_join(F.transform(
        "runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")])
    ), "\n")
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return collapse_runs(docs).withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("_longest.start")).cast("bigint").alias("start"), F.col("_longest.length").cast("bigint").alias("length"),
        (-F.col("_longest.period")).cast("bigint").alias("period"),
        F.expr("1000L * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2(words, 256).alias("collapsed_sha256"),
    )

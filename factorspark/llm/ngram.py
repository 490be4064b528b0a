"""Score texts with an interpolated modified Kneser-Ney model of any order.

Spark counts the word runs (grams) of the training texts, the longest first;
those of each shorter length are counted by the different words before them.
Each shard of the grams becomes a sorted array of hashes with an array of counts
beside it; workers memory-map these files, look whole batches of words up at
once and add up log probabilities.  A gram's shard is that of its context, the
words before its last one, so that the statistics of a context come from one
place; where all words of a context are very frequent, its grams are spread over
all shards and the statistics summed.

Words are numbered, the most frequent first, so that most numbers are small.  Grams
travel as sorted columns of these numbers, compressed: a few bytes each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorspark.llm.storage import map_array, save_array, stored
from factorspark.operators.ordinal import with_global_ordinal
from factorspark.llm.words import Words, mix, pieces, split_words
from factorspark.llm.workers import kept_between_tasks, map_batches
from factorspark.session import new_run_dir

#: Words that decide a token's chance, itself included.
ORDER = 3
#: Distinct pairs in a shard, about.
SHARD_PAIRS = 2_000_000
#: Words that a task gathers before it hands on their counts.
TASK_WORDS = 3_000_000
#: Hashes of the end of a text, and of what comes before its first word.
END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


#: Numbers of what comes before a text's first word, and of words that the model doesn't know.
BEFORE, UNKNOWN = np.uint64(0), np.uint64(2**64 - 1)
#: Hashes that share a starting point in a table of them, at least.
BUCKET = 2


def tokens_of(words: Words) -> np.ndarray:
    """Hashes of each text's words and of its end."""
    return np.insert(words.hashes, words.offsets[1:], END)


def grams_of(tokens: np.ndarray, sizes: np.ndarray, order: int, before: np.uint64 = BEFORE) -> list[np.ndarray]:
    """The ``order - 1`` tokens before each token, the farthest first, and all tokens; texts have ``sizes`` tokens."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    columns = [tokens]
    for back in range(1, order):
        earlier = np.full_like(tokens, before)
        earlier[back:] = np.where(place[back:] >= back, tokens[:-back], before)
        columns.insert(0, earlier)
    return columns


def gram_keys(columns: list[np.ndarray]) -> np.ndarray:
    keys = mix(columns[0] + np.uint64(1))
    for column in columns[1:]:
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + column)
    return keys


def all_frequent(context: list[np.ndarray], frequent: int) -> np.ndarray:
    """Whether every word of each context is among the ``frequent`` first ones."""
    return np.logical_and.reduce([c <= frequent for c in context])


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (mix(keys) % np.uint64(shards)).astype(np.int32)


def by_shard(shard: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings each shard together, and where each begins; narrow numbers sort fastest."""
    sizes = np.bincount(shard, minlength=shards)
    return np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable"), np.concatenate([[0], np.cumsum(sizes)])


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, a place of each, and which of them each key is."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    back = np.empty(len(keys), dtype=np.int64)
    back[order] = np.cumsum(new) - 1
    return ordered[new], order[new], back


def _joined(keys: list[np.ndarray]) -> tuple[list[np.ndarray], list[int]]:
    """The same order in fewer columns, and the bits of each key: neighbouring ones share a number where their bits fit."""
    bits = [int(k.max(initial=0)).bit_length() for k in keys]
    columns, used = [keys[0]], bits[0]
    for key, width in zip(keys[1:], bits[1:]):
        if used + width <= 64 and width < 64:
            columns[-1] = columns[-1] << np.uint64(width) | key
            used += width
        else:
            columns.append(key)
            used = width
    return columns, bits


def _summed(keys: list[np.ndarray], counts: list[np.ndarray] | None = None) -> tuple[np.ndarray, ...]:
    """Distinct rows of ``keys``, sorted, with their summed counts; without counts each row counts once."""
    joined, bits = _joined(keys)
    if counts is None and len(joined) == 1:  # numbers sort much faster than places
        rows = np.sort(joined[0])
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])[: len(rows)])
        n, rows, apart = np.diff(first, append=len(rows)), rows[first], []
        for width in bits[:0:-1]:
            apart.insert(0, rows & np.uint64(2**width - 1))
            rows = rows >> np.uint64(width)
        return rows, *apart, n
    order = np.argsort(joined[0]) if len(joined) == 1 else np.lexsort(joined[::-1])
    ordered = [k[order] for k in joined]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in ordered])
    first = np.flatnonzero(new)
    if counts is None:
        n = np.diff(first, append=len(order))
    else:
        weight = np.concatenate(counts)[order]
        n = np.add.reduceat(weight, first) if len(first) else weight
    return *[k[order[first]] for k in keys], n


def _gathered(batches: Iterator[pa.RecordBatch], at_once: int = 2 * TASK_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens and their number in each text, of many texts at a time."""
    held, size = [], 0
    for batch in batches:
        for piece in pieces(batch):
            words = split_words(piece.column("text"), lower=True)
            held.append((tokens_of(words), words.counts + 1))
            size += len(held[-1][0])
            if size >= at_once:
                yield tuple(np.concatenate(x) for x in zip(*held))
                held, size = [], 0
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def pack_columns(columns: list[np.ndarray]) -> bytes:
    """Compress columns of numbers: bytes of equal weight lie together, those that are zero in a whole column are left out.

    The first bytes tell how many each column keeps.
    """
    widths = [-(-int(c.max(initial=0)).bit_length() // 8) for c in columns]
    planes = [
        np.ascontiguousarray(c, dtype=np.uint64).view(np.uint8).reshape(-1, 8)[:, k].tobytes()
        for c, width in zip(columns, widths) for k in range(width)
    ]
    return bytes(widths) + pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def unpack_columns(data: pa.Buffer, rows: int, columns: int) -> list[np.ndarray]:
    widths = list(data[:columns].to_pybytes())
    raw = np.frombuffer(pa.decompress(data[columns:], rows * sum(widths), codec="zstd"), np.uint8).reshape(-1, rows)
    out, at = [], 0
    for width in widths:
        column = np.zeros((rows, 8), dtype=np.uint8)
        for k in range(width):
            column[:, k] = raw[at + k]
        out.append(column.view(np.uint64).ravel())
        at += width
    return out


def save_table(folder: str, name: str, keys: np.ndarray, values: np.ndarray) -> None:
    """Store numbers by sorted hash: five bytes a hash, one a number, and apart those that need more.

    A hash's first bits say where to start looking, the next 32 are compared.
    """
    bits = max(0, (len(keys) // BUCKET).bit_length() - 1)
    heads = keys >> np.uint64(63 - bits) >> np.uint64(1)
    save_array(folder, f"{name}.starts", np.searchsorted(heads, np.arange(2**bits + 1, dtype=np.uint64)).astype(np.uint32))
    save_array(folder, f"{name}.hashes", (keys >> np.uint64(32 - bits)).astype(np.uint32))
    large = np.flatnonzero((values >= 255).any(axis=1))
    save_array(folder, f"{name}.values", np.minimum(values, 255).astype(np.uint8))
    save_array(folder, f"{name}.large", np.column_stack([large, values[large]]).astype(np.int64))


class Table:
    """Numbers by hash, as :func:`save_table` stores them, mapped into memory."""

    def __init__(self, folder: str, name: str, width: int):
        self.starts, self.hashes = (map_array(folder, f"{name}.{x}", np.dtype(np.uint32)) for x in ("starts", "hashes"))
        self.values = map_array(folder, f"{name}.values", np.dtype(np.uint8)).reshape(-1, width)
        self.large = map_array(folder, f"{name}.large", np.dtype(np.int64)).reshape(-1, width + 1)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of each key; zeros for unknown ones."""
        out = np.zeros((len(keys), self.values.shape[1]), dtype=np.int64)
        if not len(self.hashes):
            return out
        bits = (len(self.starts) - 1).bit_length() - 1
        head = (keys >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
        at, end = self.starts[head].astype(np.int64), self.starts[head + 1].astype(np.int64)
        place, left = np.full(len(keys), -1), np.flatnonzero(at < end)
        at, end, wanted = at[left], end[left], (keys[left] >> np.uint64(32 - bits)).astype(np.uint32)
        while len(left):
            same = self.hashes[at] == wanted
            place[left[same]] = at[same]
            at += 1
            on = np.flatnonzero(~same & (at < end))
            left, at, end, wanted = left[on], at[on], end[on], wanted[on]
        hit = np.flatnonzero(place >= 0)
        out[hit] = self.values[place[hit]]
        if len(self.large):
            big = np.flatnonzero((out == 255).any(axis=1))
            out[big] = self.large[np.searchsorted(self.large[:, 0], place[big]), 1:]
        return out


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each token occurs, by hash."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in _gathered(batches):
            words, n = np.unique(tokens, return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "n": n.astype(np.int64)})

    return map_batches(docs.select("text"), counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays of a model lie, and its few global numbers."""

    folder: str
    order: int
    shards: int
    #: So many words are very frequent.
    frequent: int
    tokens: int
    words: int
    pairs: int
    #: Of pairs, of runs of three words, and so on.
    discounts: tuple[tuple[float, float, float], ...]


def _discounts(ones: int, twos: int, threes: int, fours: int) -> tuple[float, float, float]:
    """What modified Kneser-Ney smoothing takes off counts of one, two and more.

    Where a small corpus has no pairs of some count, the estimate falls back
    to values that keep every discount between 0 and its count.
    """
    y = ones / (ones + 2 * twos) if ones and twos else 0.5
    found = (1 - 2 * y * twos / max(ones, 1), 2 - 3 * y * threes / max(twos, 1), 3 - 4 * y * fours / max(threes, 1))
    return tuple(min(max(d, 0.1), k + 0.9) for k, d in enumerate(found))


#: Grams packed for a shard; or, without a shard, what follows a context (of no context: counts of counts);
#: or, with shard -1, how many different words precede a word.
PARTS = "shard int, rows int, grams binary, context bigint, total bigint, n1 bigint, n2 bigint, n3 bigint, n4 bigint"
_PARTS = pa.schema([("shard", pa.int32()), ("rows", pa.int32()), ("grams", pa.binary()), *[(c, pa.int64()) for c in ("context", "total", "n1", "n2", "n3", "n4")]])


def _part(rows: int, /, **columns) -> pa.RecordBatch:
    return pa.record_batch([
        pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _PARTS
    ], schema=_PARTS)


def _packed(columns: list[np.ndarray], n: np.ndarray, frequent: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Distinct sorted grams and their counts, a row for each shard."""
    context = columns[:-1]
    shard = shard_of(np.where(all_frequent(context, frequent), gram_keys(columns), gram_keys(context)), shards)
    order, cuts = by_shard(shard, shards)
    for s in np.flatnonzero(np.diff(cuts)).tolist():
        part = order[cuts[s] : cuts[s + 1]]
        # The grams stay sorted by first word: the repeats pack well.
        yield _part(1, shard=[s], rows=[len(part)], grams=[pack_columns([a[part] for a in (*columns, n)])])


def train(docs: DataFrame, order: int = ORDER) -> NgramModel:
    """Count a model of ``order`` words, two or more, from the texts of ``docs``; null texts count as empty."""
    if order < 2:
        raise ValueError(f"order has to be 2 or more, not {order}")
    spark = docs.sparkSession
    folder = new_run_dir(spark, "ngram-model")
    words = stored(with_global_ordinal(count_words(docs), [F.col("n").desc(), "word"], "number", start=1), "word-counts")
    size = words.agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("tokens")).first()
    tokens = size["tokens"] or 0
    shards = max(1, -(-tokens * (order - 1) // (2 * SHARD_PAIRS)))
    # Very frequent words are the first ones; at most four times as many words as shards reach this count.
    frequent = words.where(F.col("n") > F.lit(tokens // shards // 4)).count()

    def saved(table: DataFrame, key: str, save: Callable[[int, np.ndarray, np.ndarray], None], *columns: str) -> None:
        """Hand the hashes ``key`` of each slot of ``table``, sorted, and their numbers to ``save``."""

        def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = list(batches)
            rows = pa.Table.from_batches(held) if held else None
            if rows and rows.num_rows:
                keys = rows.column(key).to_numpy().view(np.uint64)
                by_key = np.argsort(keys)
                values = np.column_stack([rows.column(c).to_numpy() for c in columns])
                save(int(slot_of(keys[:1], shards)[0]), keys[by_key], values[by_key])
                yield pa.record_batch({"rows": np.array([rows.num_rows])})

        slot = F.shiftrightunsigned(F.col(key), 32) % F.lit(shards)
        map_batches(table.repartitionById(shards, slot.cast("int")), listed, "rows bigint").agg(F.sum("rows")).first()

    def save_numbers(slot: int, keys: np.ndarray, values: np.ndarray) -> None:
        save_array(folder, f"words-{slot}", keys)
        save_array(folder, f"numbers-{slot}", values[:, 0].astype(np.uint64))

    saved(words, "word", save_numbers, "number")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(folder, shards)
        for hashes, sizes in _gathered(batches, 2 * TASK_WORDS // order):
            # Ranks among these texts' words take fewer bits than the words' numbers.
            numbers, ranks = vocabulary.ranked(hashes)
            *columns, n = _summed(grams_of(ranks, sizes, order))
            yield from _packed([numbers[c] for c in columns], n, frequent, shards)

    def built(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard = [], None
        for batch in batches:
            for s, rows, packed in zip(*(batch.column(c) for c in ("shard", "rows", "grams"))):
                shard = s.as_py()
                held.append(unpack_columns(packed.as_buffer(), rows.as_py(), length + 1))
        if shard is None:
            return
        *columns, counts = zip(*held)
        *columns, n = _summed([np.concatenate(c) for c in columns], [c.astype(np.int64) for c in counts])
        del held, counts
        keys = gram_keys(columns)
        by_key = np.argsort(keys)
        save_table(folder, f"grams{length}-{shard}", keys[by_key], n[by_key, None])
        del keys, by_key
        # Grams of one context lie together.
        new = np.ones(len(n), dtype=bool)
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns[:-1]])
        first = np.flatnonzero(new)
        context = [c[first] for c in columns[:-1]]
        table = np.column_stack([np.add.reduceat(x, first, dtype=np.int64) for x in (n, n == 1, n == 2, n >= 3)])
        spread, keys = all_frequent(context, frequent), gram_keys(context)
        own = np.flatnonzero(~spread)
        own = own[np.argsort(keys[own])]
        save_table(folder, f"contexts{length}-{shard}", keys[own], table[own])
        yield _part(spread.sum(), context=keys[spread].view(np.int64), **dict(zip(("total", "n1", "n2", "n3"), table[spread].T)))
        yield _part(1, **{f"n{k}": [(n == k).sum()] for k in (1, 2, 3, 4)})
        if length > 2:
            *shorter, n = _summed(columns[1:])
            yield from _packed(shorter, n, frequent, shards)
        else:
            followers, before_it = np.unique(columns[1], return_counts=True)
            yield _part(len(followers), shard=np.full(len(followers), -1), context=followers.view(np.int64), total=before_it)

    grams, discounts = map_batches(docs.select("text"), counted, PARTS), []
    for length in range(order, 1, -1):
        dealt = grams.select("shard", "rows", "grams").repartitionById(shards, F.col("shard"))
        parts = stored(map_batches(dealt, partial(built, length), PARTS), "gram-statistics")
        found = parts.where("shard is null and context is null").agg(*[F.sum(f"n{k}") for k in (1, 2, 3, 4)]).first()
        discounts.insert(0, _discounts(*[x or 0 for x in found]))
        columns = ["total", "n1", "n2", "n3"]
        common = parts.where("shard is null and context is not null").groupBy("context").agg(*[F.sum(c).alias(c) for c in columns])
        saved(common, "context", lambda slot, keys, values, length=length: save_table(
            folder, f"contexts{length}-{slot + shards}", keys, values
        ), *columns)
        grams = parts.where("shard >= 0")
    follows = parts.where("shard = -1").groupBy(F.col("context").alias("number")).agg(F.sum("total").alias("follows"))
    table = words.join(follows, "number", "left").fillna(0, "follows")
    saved(table, "word", lambda slot, _, values: save_array(folder, f"statistics-{slot}", values.astype(np.int64)), "n", "follows")
    pairs = follows.agg(F.sum("follows")).first()[0] or 0
    return NgramModel(folder, order, shards, frequent, tokens, size["words"], pairs, tuple(discounts))


def slot_of(words: np.ndarray, slots: int) -> np.ndarray:
    """Which file has a word, or statistics that were summed over all shards."""
    return ((words >> np.uint64(32)) % np.uint64(slots)).astype(np.int64)


#: Arrays beside the words': their numbers; how often each occurs, and after how many different words.
NUMBERS, STATISTICS = ("numbers", np.uint64, 1, int(UNKNOWN)), ("statistics", np.int64, 2, 0)


class Vocabulary:
    """The words' numbers, mapped into a worker's memory."""

    def __init__(self, folder: str, slots: int):
        self.folder, self.slots, self.files = folder, slots, {}

    def array(self, name: str, slot: int, dtype: type) -> np.ndarray:
        if (name, slot) not in self.files:
            self.files[name, slot] = map_array(self.folder, f"{name}-{slot}", np.dtype(dtype))
        return self.files[name, slot]

    def look_up(self, words: np.ndarray, *arrays: tuple[str, type, int, int]) -> list[np.ndarray]:
        """What each array (name, kind, width, value of unknown words) has for each word."""
        asked, _, back = distinct(words)
        out, slots = [np.full((len(asked), width), unknown, kind) for _, kind, width, unknown in arrays], slot_of(asked, self.slots)
        for slot in np.unique(slots).tolist():
            own, known = np.flatnonzero(slots == slot), self.array("words", slot, np.uint64)
            if len(known):
                near = np.searchsorted(known, asked[own]).clip(max=len(known) - 1)
                hit = known[near] == asked[own]
                for found, (name, kind, width, _) in zip(out, arrays):
                    found[own[hit]] = self.array(name, slot, kind).reshape(-1, width)[near[hit]]
        return [found[back] for found in out]

    def numbers(self, words: np.ndarray) -> np.ndarray:
        return np.where(words == START, BEFORE, self.look_up(words, NUMBERS)[0][:, 0])

    def ranked(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of these words in order, after that of what comes before a text, and each word's place among them."""
        asked, _, back = distinct(words)
        numbers, ranks = np.unique(self.numbers(asked), return_inverse=True)
        return np.insert(numbers, 0, BEFORE), (ranks + 1).astype(np.uint64)[back]


class Scorer:
    """A model's arrays, mapped into a worker's memory."""

    def __init__(self, model: NgramModel):
        self.model, self.vocabulary, self.tables = model, Vocabulary(model.folder, model.shards), {}

    def look_up(self, keys: np.ndarray, shard: np.ndarray, name: str, width: int) -> np.ndarray:
        """The numbers stored for each key in its shard; zeros for unknown ones."""
        out = np.zeros((len(keys), width), dtype=np.int64)
        order, cuts = by_shard(shard, 2 * self.model.shards)
        for s in np.flatnonzero(np.diff(cuts)).tolist():
            if (name, s) not in self.tables:
                self.tables[name, s] = Table(self.model.folder, f"{name}-{s}", width)
            asked = order[cuts[s] : cuts[s + 1]]
            out[asked] = self.tables[name, s].look_up(keys[asked])
        return out

    def chances(self, tokens: np.ndarray, *before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability after those before it, the nearest first, and how often it was trained on."""
        known, contexts = self.vocabulary.look_up(tokens, STATISTICS)[0].T
        return self.chances_of_numbers(contexts, *map(self.vocabulary.numbers, (tokens, *before))), known

    def chances_of_numbers(self, contexts: np.ndarray, tokens: np.ndarray, *before: np.ndarray) -> np.ndarray:
        model = self.model
        # In how many contexts a word occurs, smoothed towards all words and one unknown.
        chance = (contexts + 0.5) / (model.pairs + 0.5 * (model.words + 1))
        for length in range(2, min(model.order, len(before) + 1) + 1):
            context = list(before[length - 2 :: -1])
            keys, spread = gram_keys(context), all_frequent(context, model.frequent)
            grams = gram_keys([*context, tokens])
            asked, first, back = distinct(grams)
            shard = shard_of(np.where(spread, grams, keys)[first], model.shards)
            count = self.look_up(asked, shard, f"grams{length}", 1)[:, 0]
            taken = np.array([0.0, *model.discounts[length - 2]])
            kept = np.maximum(count - taken[np.minimum(count, 3)], 0)[back]
            asked, first, back = distinct(keys)
            shard = np.where(spread[first], slot_of(asked, model.shards) + model.shards, shard_of(asked, model.shards))
            table = self.look_up(asked, shard, f"contexts{length}", 4)
            # Of a context that was never met, nothing is kept and all is left to the shorter one.
            total, left = np.maximum(table[:, 0], 1), np.where(table[:, 0] > 0, table[:, 1:] @ taken[1:], 1.0)
            chance = (kept + left[back] * chance) / total[back]
        return chance

    def score(self, words: Words) -> dict[str, np.ndarray]:
        """Sums over each text: known tokens, base and model log10 probability."""
        numbers, statistics = self.vocabulary.look_up(tokens_of(words), NUMBERS, STATISTICS)
        known, contexts = statistics.T
        chance = self.chances_of_numbers(contexts, *reversed(grams_of(numbers[:, 0], words.counts + 1, self.model.order)))
        base = np.log10((known + 0.5) / (self.model.tokens + 0.5 * (self.model.words + 1)))
        begins = words.offsets[:-1] + np.arange(len(words.counts))
        total = lambda x: np.add.reduceat(x, begins) if len(begins) else x[:0]
        return {
            "n_known": total((known > 0).astype(np.int64)), "base_score": total(base), "score": total(np.log10(chance)),
        }


@kept_between_tasks
def _scorer(model: NgramModel) -> Scorer:
    return Scorer(model)


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Log10 probability of every text under the model and under a plain word model.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one
    row per input row: doc_id, n_tokens (words and one end), n_known (tokens
    seen in training), base_score, score and perplexity.  Null and empty texts
    have one token, their end.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model)
        for batch in batches:
            for piece in pieces(batch):
                words = split_words(piece.column("text"), lower=True)
                found = scorer.score(words)
                tokens = (words.counts + 1).astype(np.int64)
                yield pa.record_batch({
                    "doc_id": piece.column("doc_id"), "n_tokens": tokens, **found,
                    "perplexity": 10 ** (-found["score"] / tokens),
                })

    return map_batches(
        docs.select("doc_id", "text"), scored,
        "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, perplexity double",
    )


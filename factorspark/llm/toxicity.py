"""Find toxic documents by a learned lexicon, misspelled forms included.

The lexicon holds words and word beginnings that mark labelled toxic
documents.  Its trie is intersected with Levenshtein automata, so that a word
within a few edits of an entry is met in one walk over its letters.  Words
around each hit tell a quotation from abuse, and a logistic model turns the
counts of a document into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorspark.llm.words import Words, pieces, row_of, split_words
from factorspark.llm.workers import map_batches

#: Labelled documents that the model learns from at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 10_000
#: Entries of the lexicon at most; the surest are kept.
LEXICON_SIZE = 5_000
#: Documents that an entry must occur in, and how much oftener in toxic ones (natural log).
MIN_DOCUMENTS, MIN_LOG_ODDS = 4, 2.5
STEM_LENGTHS = range(4, 9)
WINDOW = 8
#: Words, and states of the automaton, that a task remembers before it starts afresh.
REMEMBERED_WORDS, REMEMBERED_STATES = 400_000, 100_000
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
QUOTES = ('"', "“", "”", "„", "«", "»")
REPORTING = {"said", "says", "wrote", "called", "quote", "quoted", "word", "term"}


def letters_of(word: str) -> str:
    """A word in lower case without signs and digits, which may be strewn in to hide it."""
    return NOT_LETTERS.sub("", word).lower()


def allowed_edits(entry: str) -> int:
    """Edits within which a word counts as a misspelling; short words need to be exact."""
    return 0 if entry.endswith("*") or len(entry) < 5 else 1 if len(entry) < 9 else 2


class LexiconAutomaton:
    """Levenshtein automata of all entries, run together over the lexicon's trie.

    A state is a set of trie nodes with the edits spent to reach each.  States
    and their transitions are worked out when a word first needs them.
    """

    def __init__(self, entries: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.word: list[int] = [-1]  # entry that ends at a node
        self.stem: list[int] = [-1]
        self.edits: list[int] = [0]  # most edits that an entry below a node allows
        self.allowed: list[int] = [0]
        for number, entry in enumerate(entries):
            at, most = 0, allowed_edits(entry)
            self.edits[0] = max(self.edits[0], most)
            for letter in entry.removesuffix("*"):
                if letter not in self.children[at]:
                    self.children[at][letter] = len(self.children)
                    self.children.append({})
                    for column, empty in ((self.word, -1), (self.stem, -1), (self.edits, 0), (self.allowed, 0)):
                        column.append(empty)
                at = self.children[at][letter]
                self.edits[at] = max(self.edits[at], most)
            (self.stem if entry.endswith("*") else self.word)[at] = number
            self.allowed[at] = most
        self.forget()

    def forget(self) -> None:
        """Drop all states but the first; those that words need are worked out again."""
        self.states: dict[tuple, int] = {}
        self.nodes: list[dict[int, int]] = []
        self.found: list[tuple[int, int]] = []
        self.step: list[dict[str, int]] = []
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """The state of some nodes, and of those that leaving out lexicon letters reaches."""
        queue = list(nodes.items())
        while queue:
            node, spent = queue.pop()
            for child in self.children[node].values():
                if spent + 1 < nodes.get(child, self.edits[child] + 1):
                    nodes[child] = spent + 1
                    queue.append((child, spent + 1))
        key = tuple(sorted(nodes.items()))
        if key not in self.states:
            self.states[key] = len(self.nodes)
            self.nodes.append(nodes)
            ends = [(s, self.word[n]) for n, s in nodes.items() if self.word[n] >= 0 and s <= self.allowed[n]]
            self.found.append(min(ends, default=(0, -1)))
            self.step.append({})
        return self.states[key]

    def _next(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, spent: int) -> None:
            if spent <= self.edits[node] and spent < reached.get(node, 99):
                reached[node] = spent

        for node, spent in self.nodes[state].items():
            reach(node, spent + 1)
            for other, child in self.children[node].items():
                reach(child, spent + (other != letter))
        self.step[state][letter] = to = self._state(reached) if reached else -1
        return to

    def match(self, word: str) -> tuple[int, int]:
        """(entry, edits) that fits a word best, or (-1, 0); a word beginning fits without edits."""
        state, node, stem = self.start, 0, -1
        for letter in word:
            if state >= 0:
                to = self.step[state].get(letter)
                state = self._next(state, letter) if to is None else to
            if node >= 0:
                node = self.children[node].get(letter, -1)
                if node >= 0 and self.stem[node] >= 0:
                    stem = self.stem[node]
            if state < 0 and node < 0:
                break
        edits, entry = self.found[state] if state >= 0 else (0, -1)
        if entry >= 0 and edits == 0 or stem < 0:
            return entry, edits
        return stem, 0


@dataclass
class ToxicityModel:
    """A lexicon with the log odds of its entries, and the weights of ``features``."""

    entries: list[str]
    odds: list[float]
    weights: list[float] = field(default_factory=lambda: [0.0] * (FEATURES + 1))
    means: list[float] = field(default_factory=lambda: [0.0] * FEATURES)
    scales: list[float] = field(default_factory=lambda: [1.0] * FEATURES)


FEATURES = 7


class Scorer:
    """A model at work in one task."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.automaton = LexiconAutomaton(model.entries)
        self.known: dict[int, tuple[int, int]] = {}
        self.results: dict[tuple[int, int], tuple[int, int]] = {}  # most words share theirs

    def features(self, words: Words) -> np.ndarray:
        """One row a document: kinds of entries met, their log odds, misspelled ones,
        hits that stand alone, in company and in quotation, and hits per word."""
        out = np.zeros((len(words.counts), FEATURES))
        distinct, first, places = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if len(self.automaton.nodes) > REMEMBERED_STATES:
            self.automaton.forget()
        hits = np.zeros(len(distinct), dtype=bool)
        for k, key in enumerate(distinct.tolist()):
            found = self.known.get(key)
            if found is None:
                i = first[k]
                word = words.data[words.starts[i] : words.ends[i]].tobytes().decode()
                found = self.automaton.match(letters_of(word))
                found = self.known[key] = self.results.setdefault(found, found)
            hits[k] = found[0] >= 0
        where = np.flatnonzero(hits[places])
        rows, offsets = row_of(words.counts)[where], words.offsets
        by_row: dict[int, list[int]] = {}
        for row, i in zip(rows.tolist(), where.tolist()):
            by_row.setdefault(row, []).append(i)
        for row, found_at in by_row.items():
            out[row] = self._document(words, found_at, int(offsets[row]), int(offsets[row + 1]))
        return out

    def _document(self, words: Words, at: list[int], begin: int, end: int) -> list[float]:
        entries, misspelled, quoted, company = set(), set(), 0, 0
        for k, i in enumerate(at):
            entry, edits = self.known[int(words.hashes[i])]
            (misspelled if edits else entries).add(entry)
            near = k and i - at[k - 1] <= WINDOW or k + 1 < len(at) and at[k + 1] - i <= WINDOW
            company += bool(near)
            a, b = words.starts[max(begin, i - WINDOW)], words.ends[min(end, i + WINDOW + 1) - 1]
            around = words.data[a:b].tobytes().decode()
            quoted += any(q in around for q in QUOTES) or not REPORTING.isdisjoint(around.lower().split())
        odds = [self.model.odds[e] for e in entries]
        return [
            math.log1p(len(entries)), math.log1p(sum(odds)), max(odds, default=0.0), math.log1p(len(misspelled)),
            math.log1p(company), math.log1p(quoted), math.log1p(100 * len(at) / (end - begin)),
        ]

    def scores(self, words: Words) -> np.ndarray:
        model = self.model
        rows = (self.features(words) - model.means) / model.scales
        return 1 / (1 + np.exp(-(rows @ np.array(model.weights[1:]) + model.weights[0])))


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that hold each word and word beginning, summed per task."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = {letters_of(w) for w in set((text or "").split())} - {""}
            counts[toxic].update(words)
            counts[toxic].update({f"{w[:n]}*" for w in words for n in STEM_LENGTHS if n < len(w)})
    for toxic, found in enumerate(counts):
        entries, numbers = list(found), np.fromiter(found.values(), np.int64, len(found))
        for i in range(0, len(entries), 50_000):
            yield pa.record_batch({
                "entry": pa.array(entries[i : i + 50_000], pa.string()),
                "toxic": pa.array([toxic] * len(entries[i : i + 50_000]), pa.int32()),
                "n": numbers[i : i + 50_000],
            })


def without_repeats(entries: dict[str, float]) -> dict[str, float]:
    """Drop entries that a shorter word beginning covers about as surely."""
    kept: dict[str, float] = {}
    for entry in sorted(entries, key=lambda e: (len(e.removesuffix("*")), not e.endswith("*"))):
        plain = entry.removesuffix("*")
        covering = max((kept.get(f"{plain[:n]}*", -9.0) for n in STEM_LENGTHS if n <= len(plain)), default=-9.0)
        # A whole word is kept beside its beginnings, as only words match misspelled forms.
        if covering < entries[entry] - 1.0 or not entry.endswith("*") and entries[entry] >= covering:
            kept[entry] = entries[entry]
    return kept


def fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the first is the intercept."""
    x = np.column_stack([np.ones(len(rows)), rows])
    penalty = np.diag([1e-3] + [ridge] * rows.shape[1])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn a model from the texts of ``docs`` that ``labels`` (doc_id, toxic) marks 1 or 0.

    Uses at most ``documents`` labelled documents: two thirds to find the
    lexicon, the rest to weigh its hits.  Other labels and null texts are left
    out; without any labels every document gets the score 0.5.
    """
    chosen = (
        labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .select(F.col("doc_id").alias("_id"), "toxic", F.xxhash64("doc_id").alias("_order"))
        .orderBy("_order", "_id").limit(documents)
    )
    texts = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
        .where("text is not null").select("doc_id", "text", "toxic", F.pmod("_order", F.lit(3)).alias("part"))
        .persist()
    )
    try:
        first = texts.where("part > 0").select("text", "toxic")
        size = {r["toxic"]: r["count"] for r in first.groupBy("toxic").count().collect()}
        clean, bad = size.get(0, 0), size.get(1, 0)
        n = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0))
        found = (
            map_batches(first, _count_entries, "entry string, toxic int, n bigint")
            .groupBy("entry").agg(n(1).alias("bad"), n(0).alias("clean"))
            .where(F.col("bad") >= MIN_DOCUMENTS)
            .withColumn("odds", F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1)))
            .where(F.col("odds") >= MIN_LOG_ODDS)
            .orderBy(F.desc("odds"), "entry").limit(LEXICON_SIZE).collect()
        )
        entries = without_repeats({r["entry"]: r["odds"] for r in found})
        model = ToxicityModel(list(entries), list(entries.values()))

        def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scorer = Scorer(model)
            for batch in batches:
                for piece in pieces(batch):
                    rows = scorer.features(split_words(piece.column("text")))
                    yield pa.record_batch({
                        "toxic": piece.column("toxic"),
                        "features": pa.array(list(rows), pa.list_(pa.float64())),
                    })

        rows = map_batches(
            texts.where("part = 0").select("text", "toxic"), measured, "toxic int, features array<double>"
        ).collect()
    finally:
        texts.unpersist()
    if rows:
        x, y = np.array([r["features"] for r in rows]), np.array([r["toxic"] for r in rows], dtype=float)
        means, scales = x.mean(axis=0), x.std(axis=0) + 1e-6
        model.means, model.scales = means.tolist(), scales.tolist()
        model.weights = fit_logistic((x - means) / scales, y).tolist()
    return model


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row; null and empty texts get the score of a text without hits."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            for piece in pieces(batch):
                scores = scorer.scores(split_words(piece.column("text")))
                yield pa.record_batch({"doc_id": piece.column("doc_id"), "score": scores})

    return map_batches(docs.select("doc_id", "text"), scored, "doc_id bigint, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is below ``threshold``."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            for piece in pieces(batch):
                yield piece.filter(pa.array(scorer.scores(split_words(piece.column("text"))) < threshold))

    return map_batches(docs, kept, docs.schema)

"""Byte-pair encoding and decoding of whole documents with a public vocabulary.

Merging pairs one by one costs time that grows faster than the word.  Here an
Aho-Corasick automaton finds every vocabulary token inside a word in one pass,
and the encoder walks from longest match to longest match.  Two tokens may
stand side by side only if the merge rules would have left them apart; that
answer is kept in a pair table, and a dead end takes the last token back.  The
result is exactly that of the merge rules.

Each distinct word of a batch is encoded once.  Decoding gathers the tokens'
text through a table of offsets.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorspark.llm.words import pieces, split_words
from factorspark.llm.workers import kept_between_tasks, map_batches

#: Distinct words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
REMEMBERED_PAIRS = 500_000
END = "</w>"
ENCODED = "doc_id bigint, token_ids array<int>"
DECODED = "doc_id bigint, token_ids array<int>, decoded string"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others follow from
    code point 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def gather(values: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the slices ``values[offsets[k]:offsets[k + 1]]`` of all keys; also their lengths."""
    lengths = offsets[keys + 1] - offsets[keys]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(offsets[keys] - ends + lengths, lengths)], lengths


def _table(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    return np.frombuffer(b"".join(texts), dtype=np.uint8), offsets


class Vocabulary:
    """Tables of one tokenizer file: lower-cased words, word ends marked in the tokens."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        if model["end_of_word_suffix"] != END or model["type"] != "BPE":
            raise ValueError("a BPE vocabulary with marked word ends is needed")
        vocab = model["vocab"]
        self.letters = byte_letters()
        if any(letter + end not in vocab for letter in self.letters for end in ("", END)):
            raise ValueError("the vocabulary must hold every single byte")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(merges)}
        self.parts = {vocab[a + b]: (r, vocab[a], vocab[b]) for r, (a, b) in enumerate(merges)}
        if len(self.parts) != len(merges):
            raise ValueError("two merges make the same token")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.find_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.find_parts = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.automaton = ahocorasick.Automaton()
        # A blank, which is no byte's letter, stands for the mark of a word's end.
        letters = {t.removesuffix(END) + " " * t.endswith(END): i for t, i in vocab.items()}
        self.length = {i: len(t) for t, i in letters.items()}
        self.shorter = {
            i: next((letters[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in letters), None)
            for t, i in letters.items()
        }
        for text, i in letters.items():
            self.automaton.add_word(text, (i, len(text) - 1))
        self.automaton.make_automaton()
        names = {i: t for t, i in (vocab | self.special).items()}
        known = [names.get(i, "") for i in range(max(names) + 1)]
        self.token_texts = _table([f"{t} ".encode() for t in known])
        self.pairs: dict[tuple[int, int], bool] = {}
        self.encoded: dict[str, list[int]] = {}
        self.forget()

    def forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)
        self.encoded.clear()
        if len(self.pairs) > REMEMBERED_PAIRS:
            self.pairs.clear()

    def apart(self, left: int, right: int) -> bool:
        """Whether the merge rules leave ``left`` and ``right`` as neighbours.

        Undoes their merges from the latest back.  If at some stage the two
        tokens that touch could merge before the next of the undone merges
        was due, the rules would have joined them.  Of equal merges the one
        further left comes first.
        """
        a, b, due, answer = left, right, float("inf"), True
        while answer:
            made_a, made_b = self.parts.get(a, (-1,))[0], self.parts.get(b, (-1,))[0]
            if self.rank.get((a, b), due) < due:
                answer = False
            elif made_a < 0 and made_b < 0:
                break
            elif made_a > made_b:
                due, a = made_a, self.parts[a][2]
            else:
                due, b = made_b + 0.5, self.parts[b][1]
        self.pairs[left, right] = answer
        return answer

    def encode_part(self, part: str) -> list[int]:
        """Token ids of one lower-cased run of letters, signs or a digit."""
        word = part if part.isascii() and part.isprintable() else "".join([self.letters[b] for b in part.encode()])
        word += " "  # printable ASCII stands for itself
        longest = [None] * (len(word) + 1)
        for end, (token, back) in self.automaton.iter(word):
            longest[end - back] = token  # longer matches from one place end later
        length, shorter, pairs = self.length, self.shorter, self.pairs
        path: list[int] = []
        dead: set[int] = set()
        at, size = 0, len(word)
        token = longest[0]
        while at < size:
            last = path[-1] if path else None
            while token is not None:
                end = at + length[token]
                if end not in dead:
                    fits = last is None or pairs.get((last, token))
                    if fits is None:
                        fits = self.apart(last, token)
                    if fits:
                        break
                token = shorter[token]
            if token is None:
                dead.add(at)
                token = path.pop()
                at -= length[token]
                token = shorter[token]
            else:
                path.append(token)
                at = end
                token = longest[at]
        return path

    def part_ids(self, part: str) -> list[int]:
        known = self.encoded.get(part)
        if known is None:
            known = self.encoded[part] = self.encode_part(part)
        return known

    def encode_word(self, word: str) -> list[int]:
        """Token ids of a text without ASCII spaces."""
        if word.isascii() and word.isalpha():
            return self.part_ids(word.lower())
        ids: list[int] = []
        at = 0
        for found in [*self.find_special.finditer(word), None]:
            plain = word[at : found.start() if found else len(word)]
            # Capital sigma is lower-cased alike at a word's end and inside it.
            plain = unicodedata.normalize("NFC", plain).replace("Σ", "σ").lower()
            for part in self.find_parts.findall(plain):
                ids += self.part_ids(part)
            if found:
                ids.append(self.special[found.group()])
                at = found.end()
        return ids

    def slots_of(self, words) -> np.ndarray:
        """Where the ids of each word lie in ``ids``; encodes words not met before."""
        distinct, first, places = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.slots) + len(distinct) > max(REMEMBERED_WORDS, len(distinct)):
            self.forget()
        slots = np.empty(len(distinct), dtype=np.int64)
        new: list[list[int]] = []
        for k, key in enumerate(distinct.tolist()):
            slot = self.slots.get(key)
            if slot is None:
                i = first[k]
                new.append(self.encode_word(words.data[words.starts[i] : words.ends[i]].tobytes().decode()))
                slot = self.slots[key] = len(self.slots)
            slots[k] = slot
        if new:
            start = int(self.ends[-1])
            ends = start + np.cumsum([len(x) for x in new])
            if ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), int(ends[-1])), np.int32)])
            self.ids[start : ends[-1]] = [i for x in new for i in x]
            self.ends = np.concatenate([self.ends, ends])
        return slots[places]


@kept_between_tasks
def _vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


def encode_batches(batches: Iterator[pa.RecordBatch], content: str) -> Iterator[pa.RecordBatch]:
    """Turn batches of (doc_id, text) into (doc_id, token_ids)."""
    vocabulary = _vocabulary(content)
    for batch in batches:
        for piece in pieces(batch):
            words = split_words(piece.column("text"))
            slots = vocabulary.slots_of(words)
            ids, lengths = gather(vocabulary.ids, vocabulary.ends, slots)
            ends = np.concatenate([[0], np.cumsum(lengths)])[words.offsets]
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids))
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "token_ids": lists})


def decode_batches(batches: Iterator[pa.RecordBatch], content: str) -> Iterator[pa.RecordBatch]:
    """Add the text of each id list: the tokens as the vocabulary writes them, joined by blanks."""
    texts, offsets = _vocabulary(content).token_texts
    for batch in batches:
        lists = batch.column("token_ids")
        bounds = np.asarray(lists.offsets)
        ids = np.asarray(lists.values)[bounds[0] : bounds[-1]]
        joined, lengths = gather(texts, offsets, ids)
        ends = np.concatenate([[0], np.cumsum(lengths)])[bounds - bounds[0]]
        joined = memoryview(joined)
        decoded = [joined[a : max(a, b - 1)].tobytes().decode() for a, b in zip(ends, ends[1:])]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "token_ids": lists, "decoded": pa.array(decoded, pa.string()),
        })


def read_vocabulary(path: str | None = None) -> str:
    """Content of a tokenizer file; without a path, of the word vocabulary in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, token_ids) of every document.

    ``vocabulary`` is the content of a tokenizer file, a few MB at any scale.
    Null and blank texts have no tokens; repeated rows give repeated rows;
    columns other than doc_id and text are ignored.  The vocabulary's special
    tokens count as such where a text spells them.
    """
    return map_batches(docs.select("doc_id", "text"), lambda rows: encode_batches(rows, vocabulary), ENCODED)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add column ``decoded`` to rows of doc_id and token_ids; null lists give null texts."""
    decoded = map_batches(encoded.select("doc_id", "token_ids"), lambda rows: decode_batches(rows, vocabulary), DECODED)
    return decoded.withColumn("decoded", F.when(F.col("token_ids").isNotNull(), F.col("decoded")))


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``decode_documents(encode_documents(docs))`` in one pass through the workers."""
    return map_batches(
        docs.select("doc_id", "text"),
        lambda rows: decode_batches(encode_batches(rows, vocabulary), vocabulary),
        DECODED,
    )

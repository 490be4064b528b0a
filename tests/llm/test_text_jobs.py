"""Text operators against brute force, on small made-up rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import pytest

from factorspark.llm import bpe, mixing, neardup, ngram, passages, toxicity

DOCS = "doc_id long, text string, source string, places string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int, count: int) -> list[str | None]:
    """Invented texts with copies, near copies and shared passages; also null, blank and one-word ones."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "a b c"]
    shared = draw.choices(vocabulary, k=30)
    while len(texts) < count:
        words = draw.choices(vocabulary, k=draw.randint(5, 80))
        kind = draw.random()
        if kind < 0.2:
            words[3:3] = shared[draw.randint(0, 10) :]
        elif kind < 0.4 and len(texts) > 10:
            words = WORD.findall(draw.choice(texts[6:])) + draw.choices(vocabulary, k=draw.randint(0, 2))
        texts.append(draw.choice([" ", "\n"]).join(words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 4}" if i % 7 else None, "x") for i, t in enumerate(made_up_texts(5, 150))]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_repeated_passages_are_cut(docs, texts):
    got = {r["doc_id"]: r for r in passages.cut_repeats(docs).collect()}
    first: dict[str, int] = {}
    for doc_id in sorted(texts):
        words = WORD.findall(texts[doc_id] or "")
        windows = [" ".join(words[i : i + 13]) for i in range(len(words) - 12)]
        gone = [False] * len(words)
        for i, window in enumerate(windows):
            if first.get(window, doc_id) < doc_id:
                gone[i : i + 13] = [True] * 13
        for window in windows:
            first.setdefault(window, doc_id)
        row = got[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(words), sum(gone))
        assert WORD.findall(row["text"] or "") == [w for w, g in zip(words, gone) if not g]
        assert row["rest"]["source"] == (f"s{doc_id % 4}" if doc_id % 7 else None)
    assert sum(r["n_removed"] for r in got.values()) > 100


def test_near_duplicates_match_all_pairs(docs, texts):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    got = {r["doc_id"]: r for r in neardup.near_duplicates(docs, size=3, least=0.85).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (group[i] == i) for i, r in got.items())
    assert len(set(group.values())) < len(group) - 5


def test_near_duplicates_of_no_documents(spark):
    assert neardup.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_encoding_equals_the_merge_rules(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = ["It's <|endoftext|>x", "ΑΣ ΣΑΣ. İ", "a\u00a0b\x85c", "日本 😀 é", "ab" * 300, "\x00 12345 !!??", "ﬁ ß ẞ"]
    rows = dict(enumerate([*texts.values(), *odd]))
    df = spark.createDataFrame([(i, t) for i, t in rows.items()], "doc_id long, text string")
    for row in bpe.encode_and_decode(df, bpe.read_vocabulary()).collect():
        ids = tokenizer.encode(rows[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_null_token_lists_decode_to_null(spark):
    from tokenizers import Tokenizer

    vocabulary = bpe.read_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    ids = tokenizer.encode("a b c", add_special_tokens=False).ids
    encoded = spark.createDataFrame([(1, ids), (2, None), (3, [])], "doc_id long, token_ids array<int>")
    decoded = {r["doc_id"]: r["decoded"] for r in bpe.decode_documents(encoded.coalesce(1), vocabulary).collect()}
    assert decoded == {1: tokenizer.decode(ids, skip_special_tokens=False), 2: None, 3: ""}


def test_mix_reaches_its_targets(docs, texts):
    plan = mixing.mix_documents(docs).collect()
    assert len(plan) == len(texts)
    sources: dict = {}
    for r in plan:
        assert r["size"] == len(WORD.findall(texts[r["doc_id"]] or ""))
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        assert len(r["positions"]) == r["copies"] and r["positions"] == sorted(r["positions"])
        assert all(0 <= p <= 1 for p in r["positions"])
        taken = sources.setdefault(r["source"], [r["target"], r["source_size"], 0, 0])
        taken[2] += r["taken"]
        taken[3] = max(taken[3], r["size"])
    assert sum(t for t, *_ in sources.values()) == pytest.approx(sum(s for _, s, *_ in sources.values()))
    for target, size, taken, largest in sources.values():
        assert target <= 3 * size + 1e-6 and abs(taken - target) <= largest
    assert sorted(map(str, plan)) == sorted(map(str, mixing.mix_documents(docs.repartition(5)).collect()))


def test_chances_add_up_to_one(spark):
    import numpy as np
    import pyarrow as pa

    from factorspark.llm.words import split_words

    df = spark.createDataFrame([(1, "a b a c a b"), (2, "B a"), (3, None), (4, "a a b")], "doc_id long, text string")
    model = ngram.train(df)
    assert (model.tokens, model.words) == (15, 4)
    scorer = ngram.Scorer(model)
    words = split_words(pa.array(["a b c zz"]), lower=True).hashes
    every = np.append(words, ngram.END)  # three known words, an unknown one and the end
    for before in [ngram.START, *words]:
        chance, _ = scorer.chances(every, np.full(len(every), before, np.uint64))
        assert chance.sum() == pytest.approx(1)


def test_model_beats_word_counts_on_held_out_texts(spark):
    draw = random.Random(1)  # an invented language in which each word decides the next
    rows = []
    for i in range(300):
        word, words = draw.randrange(50), []
        for _ in range(40):
            words.append(f"w{word}")
            word = (word * 7 + draw.randrange(2)) % 50
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    scores = ngram.score_texts(df.where("doc_id >= 250"), ngram.train(df.where("doc_id < 250"))).collect()
    assert all(r["score"] > r["base_score"] / 2 for r in scores)


def test_longer_runs_decide_where_pairs_cannot(spark):
    draw = random.Random(3)  # an invented language in which only two words together decide the next
    rows = []
    for i in range(300):
        a, b, words = draw.randrange(12), draw.randrange(12), []
        for _ in range(40):
            words.append(f"w{a}")
            a, b = b, (a + b) % 12 if draw.random() < 0.95 else draw.randrange(12)
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    scores = ngram.score_texts(df.where("doc_id >= 250"), ngram.train(df.where("doc_id < 250"))).collect()
    assert sum(r["perplexity"] for r in scores) / len(scores) < 4


def test_chances_of_three_words_add_up_to_one(spark, monkeypatch):
    import numpy as np
    import pyarrow as pa

    from factorspark.llm.words import split_words

    monkeypatch.setattr(ngram, "SHARD_PAIRS", 4)  # several shards, and words frequent enough to be spread over them
    df = spark.createDataFrame([(1, "a b a c a b"), (2, "B a"), (3, None), (4, "a a b")], "doc_id long, text string")
    model = ngram.train(df, order=3)
    assert model.shards > 1
    words = split_words(pa.array(["a b c zz"]), lower=True).hashes
    every = np.append(words, ngram.END)
    for far in [ngram.START, *words]:
        for near in [ngram.START, *words]:
            chance, _ = ngram.Scorer(model).chances(every, *[np.full(len(every), x, np.uint64) for x in (near, far)])
            assert chance.sum() == pytest.approx(1)


def test_toxicity_generalises_to_held_out_and_misspelled_words(spark):
    # Invented insults in invented text.
    draw = random.Random(2)
    plain, bad = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)], ["grumblefink", "snorkwit", "zotted"]
    rows, labels = [], []
    for i in range(900):
        words, toxic = draw.choices(plain, k=30), i % 4 == 0
        if toxic:
            words[5:5] = draw.choices(bad, k=3)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels[:600], "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs.where("doc_id >= 600"), model).collect()}
    assert all((score >= 0.7) == (i % 4 == 0) for i, score in scores.items())
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i in range(900) if i % 4}
    automaton = toxicity.LexiconAutomaton(["grumblefink", "scum", "lowei*"])
    assert automaton.match("grumblefink") == (0, 0) and automaton.match("grumbelfink") == (0, 2)
    assert automaton.match("scun") == (-1, 0) and automaton.match("loweischaft") == (2, 0)


def test_no_labels_and_no_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["score"] for r in toxicity.score_documents(docs, model).collect()] == [0.5, 0.5]
    assert all(r["n_tokens"] == 1 for r in ngram.score_texts(docs, ngram.train(docs)).collect())


def kneser_ney(texts: list[list[str]], order: int):
    """The interpolated modified Kneser-Ney model by its textbook formulas: a function from tokens to a chance."""
    counts = [Counter() for _ in range(order + 1)]
    for words in texts:
        tokens = ["<"] * (order - 1) + words + [">"]
        counts[order].update(tuple(tokens[i : i + order]) for i in range(len(words) + 1))
    for length in range(order - 1, 0, -1):
        counts[length].update(gram[1:] for gram in counts[length + 1])
    words = {w for text in texts for w in text} | {">"}
    discounts = {k: ngram._discounts(*[sum(n == c for n in counts[k].values()) for c in (1, 2, 3, 4)]) for k in range(2, order + 1)}

    def chance(gram: tuple[str, ...]) -> float:
        if len(gram) == 1:
            return (counts[1][gram] + 0.5) / (sum(counts[1].values()) + 0.5 * (len(words) + 1))
        after = [n for other, n in counts[len(gram)].items() if other[:-1] == gram[:-1]]
        lower = chance(gram[1:])
        if not after:
            return lower
        taken = (0, *discounts[len(gram)])
        n = counts[len(gram)][gram]
        return (n - taken[min(n, 3)] + sum(taken[min(m, 3)] for m in after) * lower) / sum(after)

    return chance


@pytest.mark.parametrize("shard_pairs", [2_000_000, 60])
def test_scores_equal_the_textbook_formulas(spark, monkeypatch, shard_pairs):
    monkeypatch.setattr(ngram, "SHARD_PAIRS", shard_pairs)
    draw = random.Random(12)
    texts = [" ".join(draw.choices("a b c d e f g".split(), range(7, 0, -1), k=draw.randint(0, 12))) for _ in range(120)]
    texts[5] = " ".join(["a b"] * 300)  # counts beyond one byte
    df = spark.createDataFrame(list(enumerate([*texts[:100], *texts[100:], "A x b"])), "doc_id long, text string")
    model = ngram.train(df.where("doc_id < 100").repartition(3))
    chance = kneser_ney([t.split() for t in texts[:100]], 3)
    known = Counter(w for t in texts[:100] for w in [*t.split(), ">"])
    for row in ngram.score_texts(df, model).collect():
        words = (texts + ["a x b"])[row["doc_id"]].split() + [">"]
        tokens = ["<", "<", *words]
        assert row["n_known"] == sum(w in known for w in words)
        assert row["score"] == pytest.approx(sum(math.log10(chance(tuple(tokens[i : i + 3]))) for i in range(len(words))))
        base = sum(math.log10((known[w] + 0.5) / (known.total() + 0.5 * (len(known) + 1))) for w in words)
        assert row["base_score"] == pytest.approx(base)

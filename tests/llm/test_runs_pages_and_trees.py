"""Periodic runs, main text and shared openings, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from factorspark.llm.main_text import extract_main_text, main_text
from factorspark.llm.periodic import collapse_runs, describe_runs
from factorspark.llm.turn_tree import shared_openings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_comparison(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by comparing all words at every distance."""
    found: list[tuple[int, int, int]] = []
    for period in range(1, len(words) // 4 + 1):
        i = period
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = i - period, end - i + period
            repeats = lambda p: all(words[k] == words[k - p] for k in range(start + p, end))
            if length >= max(6, 4 * period) and not any(map(repeats, range(1, period))):
                found.append((start, length, period))
            i = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating_texts(seed: int) -> list[str | None]:
    """Invented texts of few different words, many of which repeat from some word on."""
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", " \t", "a", "a a a a a", "a a\na a  a a", "A a A a A a A a", "é " * 5000]
    for _ in range(300):
        words = draw.choices("abcdé"[: draw.randint(1, 5)], k=draw.randint(0, 90))
        if words and draw.random() < 0.6:
            start = draw.randrange(len(words))
            period = 1 + (len(words) - start) // draw.randint(3, 9)
            words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        texts.append(draw.choice([" ", " \n"]).join(words))
    return texts


def test_runs_equal_a_comparison_at_every_distance(spark):
    texts = repeating_texts(3)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs int, start string")
    got = {r["doc_id"]: r for r in collapse_runs(docs.repartition(3)).collect()}
    brief = {r["doc_id"]: r for r in describe_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = runs_by_comparison(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = [w for k, w in enumerate(words) if k not in gone]
        assert [tuple(r) for r in got[i]["runs"]] == runs
        assert WORD.findall(got[i]["text"]) == kept and got[i]["n_words"] == len(words)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        row = brief[i]
        assert (row["start"], row["length"], row["period"]) == longest and row["n_runs"] == len(runs)
        assert row["exponent_milli"] == (1000 * longest[1] // longest[2] if runs else None)
        assert row["runs_sha256"] == sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == sha256(" ".join(kept).encode()).hexdigest()
    assert collapse_runs(docs.limit(0)).count() == 0


PAGES = [
    (None, ""),
    ("", ""),
    ("plain  text &amp; more", "plain text & more"),
    ("a < b<script>if (a < b) { '</p>' }", "a < b"),
    ("<!doctype html><title>t</title><nav><a href=/>Home</a></nav><article><h1>T</h1><p>Ok.<br>Yes<p><b>no end</article>"
     "<footer>&copy; us</footer>", "T Ok. Yes no end"),
    # A page of plain containers: furniture has names, the menu only links.
    ("<body class='has-sidebar'><div id=site-header><h1>Site</h1></div><ul><li><a href=x>Home</a></ul><div class=text>"
     "<h2>Title</h2><p>A paragraph with&nbsp;some words, and <a href=y>a link</a>.<p>Ok.</p><div class='cookie-notice'>We use"
     " cookies</div><table><tr><td>1<td>2</table><p>The end.</p></div><section class=comments><p>I liked this very much,"
     " thanks a lot for writing it!</p></section><form>Name <input></form></body>",
     "Title A paragraph with some words, and a link. Ok. 1 2 The end."),
    ("<main><article><header><h1>T</h1></header>one<aside>side</aside> two<section><p>three</section></article>"
     "<article class=comment>nice</article></main>", "T one two three"),
    ("<div><p>Far above the text.</p></div></div></div><div><p>" + "Long text. " * 40 + "</p></div>", ("Long text. " * 40).strip()),
]


def test_main_text(spark):
    rows = [(i, f"http://host.example/{i}", html, "x") for i, (html, _) in enumerate(PAGES)]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, text string")
    got = extract_main_text(pages).collect()
    assert len(got) == len(rows) + 1
    for row in got:
        assert row["text"] == PAGES[row["page_id"]][1] and row["n_chars"] == len(row["text"])
    assert extract_main_text(pages.limit(0)).count() == 0


def test_a_long_page_stays_whole():
    paragraphs = [f"Paragraph {i}." for i in range(20_000)]
    assert main_text("<nav>x</nav>" + "".join(f"<p>{p}" for p in paragraphs)) == " ".join(paragraphs)


def tree_by_prefixes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]] += 1
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return sorted((
        ids[0], len(node), members[node[:-1]][0] if node else -1, len(ids), children[node], leaves[node], saved[node],
        sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest(),
    ) for node, ids in members.items())


@pytest.mark.parametrize("piece_turns", [1, 25, 500_000])
def test_shared_openings(spark, piece_turns):
    draw = random.Random(piece_turns)
    conversations: dict[int, list[tuple[str, str]]] = {i: [] for i in range(3)}
    for conv_id in range(3, 150):  # made-up turns; many conversations are alike or go on from another
        start = draw.choice(list(conversations.values()))
        added = [(draw.choice(["user", "assistant", ""]), draw.choice(["", "é", "ab"])) for _ in range(draw.randint(0, 4))]
        conversations[conv_id] = start[: draw.randint(0, len(start))] + added if draw.random() < 0.7 else list(start)
    conversations[150] = [("user", "on and on")] * 300
    rows = [
        (conv_id, turn if turn else None, role or None, text or None, 1)
        for conv_id, turns in conversations.items() for turn, (role, text) in enumerate(turns)
    ]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "of no conversation", 1)], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = shared_openings(turns.repartition(5), ids, piece_turns).collect()
    assert sorted(tuple(-1 if x is None else x for x in r) for r in got) == tree_by_prefixes(conversations)


def test_no_conversations_have_no_tree(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert shared_openings(none).count() == 0

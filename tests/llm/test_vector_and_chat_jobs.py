"""Vector, chat and address operators against brute force, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorspark.llm import ann, chat, url_filter, vector_groups

VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + draw.normal(0, 0.04 if i % 3 else 0.6, 16)).tolist(), i % 2) for i in range(900)]
    rows += [(900 + i, rows[5][1], 1) for i in range(20)]  # copies
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(1100, rows[5][1], None)]
    return spark.createDataFrame(rows, VECTORS).repartition(3)


def usable(vectors):
    rows = [r for r in vectors.collect() if r["vec_id"] < 1000 or r["vec_id"] == 1100]
    return [r["vec_id"] for r in rows], np.array([r["embedding"] for r in rows]), [r["label"] for r in rows]


def test_search_finds_nine_in_ten(vectors):
    ids, points, _ = usable(vectors)
    found: dict = {}
    for r in ann.nearest(vectors, vectors.where("vec_id % 10 = 0")).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    hits = total = 0
    for i, query in enumerate(ids):
        if query % 10 == 0:
            distance = np.sqrt(((points - points[i]) ** 2).sum(1))
            order = sorted((d, v) for d, v in zip(distance, ids) if v != query)[:10]
            got = sorted(found[query])
            assert [rank for rank, *_ in got] == list(range(1, 11))
            assert all(score == pytest.approx(distance[ids.index(v)], abs=1e-12) for _, v, score in got)
            hits, total = hits + len({v for _, v, _ in got} & {v for _, v in order}), total + 10
    assert hits >= 0.9 * total


def test_vector_groups_match_all_pairs(vectors):
    ids, points, labels = usable(vectors)
    units = points / np.linalg.norm(points, axis=1)[:, None]
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    near = (units @ units.T >= 0.98) & same
    np.fill_diagonal(near, False)
    group = np.array(ids)
    for _ in ids:
        group = np.minimum(group, np.where(near, group, 10**9).min(axis=1))
    got = {r["vec_id"]: r for r in vector_groups.group_vectors(vectors).collect()}
    assert len(got) == vectors.count()
    assert [got[i]["n_links"] for i in ids] == near.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in ids] == group.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(1000, 1006))


@pytest.mark.parametrize("side", [vector_groups.SIDE, 40])
def test_weak_links_join_dense_clouds(spark, monkeypatch, side):
    monkeypatch.setattr(vector_groups, "SIDE", side)
    draw = np.random.default_rng(4)
    # Two clouds whose vectors are all nearer to their own cloud than to the other, and a far one.
    centres = np.array([[1, 0, 0, 0], [0.985, (1 - 0.985**2) ** 0.5, 0, 0], [0, 0, 0, 1]])
    rows = [(i, (centres[i % 3] + draw.normal(0, 1e-4, 4)).tolist(), 1) for i in range(450)]
    got = {r["vec_id"]: r for r in vector_groups.group_vectors(spark.createDataFrame(rows, VECTORS), neighbours=1).collect()}
    assert all(got[i]["component_id"] == (2 if i % 3 == 2 else 0) for i in got)
    assert all(got[i]["n_links"] == (149 if i % 3 == 2 else 299) for i in got)


def test_conversations_share_openings_and_read_back(spark):
    # Made-up turns; some texts look like the template's own marks.
    said = ["hi", "</s>", "<s>user\nx</s>", "<\\s>", "[INST] [/INST]", None, "", "a\\b%0A"]
    rows = []
    for c in range(60):
        for turn in range(1 + c % 5):
            text = said[(turn if turn < 2 + c % 2 else c * 3 + turn) % len(said)]
            rows.append((c, turn, "assistant" if turn % 2 else "user", text, "extra"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    stream = chat.pack_conversations(turns.repartition(4)).collect()
    placed = sorted((r["start"], r["text"]) for r in stream if r["text"])
    for (start, text), (following, _) in zip(placed, placed[1:]):
        assert start + len(text) == following
    whole = "".join(text for _, text in placed)
    nodes = {tuple((r[2], r[3] or "") for r in rows if r[0] == c and r[1] <= t) for c, t, *_ in rows}
    assert len(chat.read_turns(whole)) == len(nodes)  # every shared opening once
    for r in stream:
        before = "".join(whole[s["start"] : s["end"]] for s in r["context"])
        assert r["position"] == len(before)
        expected = [(x[2], x[3] or "") for x in rows if x[0] == r["conv_id"]]
        assert chat.read_turns(before + r["text"]) == expected
    digests = chat.digest_conversations(spark.createDataFrame(stream, chat.STREAM)).collect()
    for r in digests:
        learned = "".join(x[3] or "" for x in rows if x[0] == r["conv_id"] and x[2] == "assistant")
        assert r["loss_chars"] == len(learned)


def test_addresses_follow_written_then_mined_rules(spark):
    urls = [f"http://a{i}.com/{'fr' if i % 2 else 'de'}/{i}?p={i}" for i in range(200)]
    urls += ["https://x.net/de/7", "https://x.net/fr/7", None, "no address", "HTTP://EXAMPLE.org/en/12#x", "a://notorg/"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, min_support=0.05).collect()}
    assert len(got) == len(urls)
    assert (got[0]["rule"], got[0]["verdict"], got[1]["verdict"]) == ("com/de/", "block", "allow")
    assert (got[200]["rule"], got[200]["verdict"], got[201]["verdict"]) == (None, "block", "allow")
    assert [(got[i]["host"], got[i]["path"]) for i in (202, 203)] == [("", "")] * 2
    assert (got[204]["host"], got[204]["rule"]) == ("example.org", "example.org/en/1")
    assert got[205]["rule"] is None


def test_every_query_finds_as_many_vectors_as_asked_for(spark):
    draw = np.random.default_rng(6)
    rows = [(i, x.tolist()) for i, x in enumerate(draw.standard_normal((200, 8)))]
    rows += [(1000 + i, (x * 100 + 1e4 * i).tolist()) for i, x in enumerate(draw.standard_normal((6, 8)), 1)]  # far from all others
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = ann.nearest(vectors, vectors.where("vec_id % 10 = 0 or vec_id > 999")).groupBy("query_id").count().collect()
    assert len(found) == 26 and all(r["count"] == 10 for r in found)


def test_rules_use_every_part_of_an_address(spark):
    # Made-up addresses: only the second folder, or a value of the query, tells what is blocked.
    rows = [(i, f"http://h{i % 5}.example/p{i % 7}/{'ads' if i % 2 else 'news'}/x{i}?kind={'paid' if i % 3 else 'free'}") for i in range(210)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    url = pages["url"]
    tokens = url_filter.url_tokens(url, url_filter.host_of(url), url_filter.path_of(url)).alias("tokens")
    for blocked in ("folder=ads", "value=kind=paid"):
        verdict = F.when(F.array_contains("tokens", blocked), "block").otherwise("allow").alias("verdict")
        rules = url_filter.mine_verdict_rules(pages.select(tokens).select("tokens", verdict), 0.2, 0.9).collect()
        assert any(r["antecedent"] == [blocked] and r["verdict"] == "block" and r["confidence"] == 1 for r in rules)

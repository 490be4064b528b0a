"""What workers remember between tasks and within one, on small made-up texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from factorspark.llm import toxicity, workers
from factorspark.llm.words import split_words


def test_a_worker_gives_back_what_another_step_left(monkeypatch):
    monkeypatch.setattr(workers, "_kept", [])
    monkeypatch.setattr(workers, "_module", None)
    made = []
    table = workers.kept_between_tasks(lambda name: made.append(name) or name)
    for module, expected in (("encoding", 1), ("encoding", 1), ("scoring", 2)):
        workers.turn_to(module)
        table("vocabulary")
        assert len(made) == expected


def test_toxicity_forgets_without_changing_a_count(monkeypatch):
    # Invented words stand for toxic ones.
    model = toxicity.ToxicityModel(["grumblor", "snarfle*", "blivet"], [3.0, 4.0, 5.0])
    texts = ["a grumblor and a grumblr", "snarfled blivets here", "nothing to see", "blivet said the grumbler", ""] * 3
    expected = toxicity.Scorer(model).features(split_words(pa.array(texts)))
    monkeypatch.setattr(toxicity, "REMEMBERED_WORDS", 4)
    monkeypatch.setattr(toxicity, "REMEMBERED_STATES", 5)
    scorer, found = toxicity.Scorer(model), []
    for text in texts:
        found.append(scorer.features(split_words(pa.array([text])))[0])
        assert len(scorer.known) <= 4 + len(text.split())
    assert expected.any() and np.array_equal(expected, found)

"""The byte model against a plain version, and contexts that are not sent to all workers."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantwatch.llm import language_model


def test_scores_do_not_depend_on_what_workers_hold(spark, monkeypatch):
    # All texts are made up for the test.
    words = random.Random(4)
    texts = [(i, " ".join(words.choices(["river", "stone", "rivet", "light", "alight", "ocean", "of", "été"], k=30))) for i in range(40)]
    frame = spark.createDataFrame([*texts, (90, "a river of light"), (91, "zqx"), (92, None)], "doc_id long, text string")
    scores = lambda: {r.id: r.score for r in language_model.score_texts(frame, F.col("doc_id") < 30).collect()}
    whole = scores()
    for most in (0, 40, 400):
        monkeypatch.setattr(language_model, "HELD", most)
        assert scores() == pytest.approx(whole, rel=1e-9)


def test_scores_match_a_plain_version(spark):
    # All texts are made up for the test.
    words = random.Random(5)
    texts = {i: " ".join(words.choices(["The", "stone", "rivet", "A\tlight", "alight", "of", "été", "日本"], k=25)) for i in range(30)}
    texts |= {40: "", 41: " ", 42: "unseen Words of été", 43: "light " * 50}
    lowered = {i: text.encode().lower() for i, text in texts.items()}
    tokens = {i: [*data.split(), b""] for i, data in lowered.items()}  # the empty token is the end
    seen, known = defaultdict(Counter), Counter()
    for i in range(25):
        known.update(tokens[i])
        data = b"\xff" * 5 + lowered[i] + b"\xff"
        for at in range(5, len(data)):
            for depth in (0, 1, 2, 3, 5):
                seen[data[at - depth:at]][data[at]] += 1

    def chances(context):
        result = [1 / 256] * 256
        for depth in (0, 1, 2, 3, 5):
            counts = seen.get(context[5 - depth:])
            if counts:
                total, left = sum(counts.values()), sum(p for b, p in enumerate(result) if b not in counts)
                result = [(counts[b] - 0.5) / total if b in counts else 0.5 * len(counts) / total * p / left for b, p in enumerate(result)]
        assert sum(result) == pytest.approx(1)
        return result

    frame = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    total = sum(known.values())
    for row in language_model.score_texts(frame, F.col("doc_id") < 25).collect():
        data = b"\xff" * 5 + lowered[row.id] + b"\xff"
        assert row.score == pytest.approx(sum(math.log10(chances(data[at - 5:at])[data[at]]) for at in range(5, len(data))))
        assert row.base_score == pytest.approx(sum(math.log10((known[t] + 1) / (total + len(known) + 1)) for t in tokens[row.id]))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens[row.id]), sum(t in known for t in tokens[row.id]), total)


def test_chances_behind_every_context_add_up_to_one():
    counts = np.random.default_rng(3)
    keys, n = np.unique(counts.integers(97, 105, (3000, 3)) @ [65536, 256, 1], return_counts=True)
    model = language_model.Model([])
    for depth in range(3):
        model.learn(depth, keys, n)
    for context in (0x6161, 0x6268, 0x0061, 0x0000):
        assert (10 ** model.log_probabilities(context * 256 + np.arange(256))).sum() == pytest.approx(1)


def test_a_tally_holds_repeated_keys_once(monkeypatch):
    monkeypatch.setattr(language_model, "PENDING", 100)
    tally, keys = language_model.Tally(), np.arange(50, dtype=np.uint64)
    for _ in range(200):
        tally.add(np.r_[keys, keys[:10]])
        assert sum(map(len, tally._keys)) <= 50 + 150
    found, counts = tally.take()
    assert found.tolist() == keys.tolist() and counts.tolist() == [400] * 10 + [200] * 40
    assert [len(x) for x in tally.take()] == [0, 0]

"""Spelling variants against a brute-force version, on made-up words."""

import random
from collections import Counter

from plantwatch.llm import spelling


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _expected(words):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= 2}
    near = {w: [o for o in counts if _one_apart(w, o)] for w in counts}
    form = {w: best for w in counts if near[w] and counts[best := min(near[w], key=lambda o: (-counts[o], o))] >= 10 * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts[form[word]] if word in form else None))
    return rows


def test_variants_match_brute_force(spark):
    rng = random.Random(8)
    syllables = ["ra", "to", "ñe", "li", "s", "an"]
    base = ["".join(rng.choice(syllables) for _ in range(4)) for _ in range(25)]
    words = []
    for word in base:
        for _ in range(12):
            k, letter = rng.randrange(len(word)), rng.choice("rtoñ")
            words += [rng.choice([word[:k] + word[k + 1:], word[:k] + letter + word[k:], word[:k] + letter + word[k + 1:]])] * rng.choice([1, 2, 3])
        words += [word] * rng.choice([5, 30, 400])
    # A chain of forms, ties of the most common neighbour, and words that don't count.
    words += ["balloon"] * 2 + ["balloons"] * 25 + ["baloons"] * 3 + ["balloonz"] * 25 + ["ballooons"] * 300 + ["short"] * 50 + [None, None, ""]
    rows = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect()
    assert len(rows) == len(set(rows))
    assert set(map(tuple, rows)) == _expected(words)
    assert any(row.root not in (row.word, row.form) for row in rows)


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_word_runs_keep_accents_and_lower_plain_capitals(spark):
    docs = spark.createDataFrame([(1, "Éclair, Été2x ÀB"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.word_runs(docs).collect()] == [(1, "Éclair"), (1, "Été"), (1, "x"), (1, "Àb")]

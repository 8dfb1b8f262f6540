"""A passage inside so many texts that no task can hold all of its ends."""

import random
import tracemalloc
from collections import Counter

import numpy as np

from plantwatch.llm import repeats


def test_ends_of_a_common_passage_are_spread(spark, monkeypatch):
    # All texts are made up for the test.
    letters, least, bucket = random.Random(3), 200, 1 << 12
    prose = lambda n: "".join(letters.choices("abcdefgh ", k=n))
    passage, whole = prose(450), repeats.maximal_repeats

    def bounded(data, *rest):
        if len(data) > 6 * bucket:
            raise MemoryError("too much text in one task")
        return whole(data, *rest)

    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket)
    monkeypatch.setattr(repeats, "maximal_repeats", bounded)
    texts = [prose(150 + i % 90) + passage[i % 3:] + prose(200) for i in range(200)] + [prose(400), passage[:260]]
    seen = Counter(t[i:i + least] for t in texts for i in range(len(t) - least + 1))
    for row in repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), least).collect():
        text = texts[row.doc_id]
        hit = np.zeros(len(text), bool)
        for i in range(len(text) - least + 1):
            if seen[text[i:i + least]] > 1:
                hit[i:i + least] = True
        assert bytes(row.kept) == np.frombuffer(text.encode(), np.uint8)[~hit].tobytes()


def test_ends_of_a_common_passage_give_few_rows(spark, monkeypatch):
    # All texts are made up for the test.
    letters, write, written = random.Random(5), repeats.stored, {}
    prose = lambda n: "".join(letters.choices("abcdefgh ", k=n))
    passage = prose(300)

    def counted(rows, name):
        rows = write(rows, name)
        written[name] = max(written.get(name, 0), rows.count())
        return rows

    monkeypatch.setattr(repeats, "BUCKET_BYTES", 1 << 12)
    monkeypatch.setattr(repeats, "stored", counted)
    texts = [(i, prose(150) + passage + prose(150)) for i in range(300)]
    seen = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    again = [[(i, i + 200) for i in range(len(t) - 199) if seen[t[i:i + 200]] > 1] for _, t in texts]
    found = repeats.repeated_spans(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(repeats.merge((s.start, s.stop) for s in row.spans) for row in found) == sorted(map(repeats.merge, again))
    assert max(written.values()) < 20 * len(texts), written


def test_a_suffix_array_takes_bounded_memory():
    data = np.random.default_rng(2).integers(97, 123, 1 << 18).astype(np.uint8)
    tracemalloc.start()
    try:
        assert not list(repeats.maximal_repeats(data, 200, 400))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 90 * len(data), peak / len(data)


def test_a_filter_on_removed_ranges_does_not_work_them_out_again(spark):
    # All texts are made up for the test.
    docs = spark.createDataFrame([(0, "river " * 60), (1, "stone")], "doc_id long, text string")
    left = repeats.remove_repeats(docs).filter("size(removed) = 0 OR trim(text) != ''")
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("merged(") == 1
    assert left.count() == 2

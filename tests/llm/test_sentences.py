"""Repeated passages of few long sentences."""

from plantwatch.llm import sentences


def test_few_long_sentences_count_like_several_short_ones(spark):
    # All texts are made up for the test.
    long = " ".join(f"word{i}" for i in range(30))
    half = " ".join(f"part{i}" for i in range(14))
    rows = [(1, f"Start. {long}. Middle. {half}. {half} too. End."), (2, f"Other start. {long}. Other end."),
            (3, f"Third start. {half}. {half} too. Third end."), (4, f"Fourth start. {half}. Fourth end."), (5, long), (6, f"{long}\n")]
    left = sentences.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.kept) for r in left} == {
        1: (0, rows[0][1]), 2: (1, "Other start. Other end."), 3: (2, "Third start. Third end."), 4: (0, rows[3][1]),
        5: (0, long), 6: (1, "")}

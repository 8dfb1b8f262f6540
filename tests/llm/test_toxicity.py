"""The toxicity lexicon on made-up texts and labels."""

import random

from pyspark.sql import functions as F

from plantwatch.llm import toxicity
from plantwatch.llm.batches import stored

SCHEMA = "doc_id long, text string, toxic string"


def test_folding_sees_through_disguises():
    assert toxic_words("You 1D10T, m0r0n!") == ["you", "idiot", "moron"]
    assert toxic_words("ѕсum ｓｔｕｐｉｄ lo​ser") == ["scum", "stupid", "loser"]
    assert toxic_words("the$$$ price & $5 a$$") == ["the", "price", "s", "a"]


def toxic_words(text):
    return toxicity.fold(text).split()


def test_matches_weigh_less_in_longer_texts_and_not_in_exceptions():
    matcher = toxicity.Matcher(toxicity.Lexicon({"trash": 3.0, "tra": 1.0}))
    density = lambda text: matcher.density(toxicity.fold(text))
    assert density("what trash") > density("what trash " + "and so on " * 20) > 0
    assert density("put it in the trash can, then take the trash bag") == 0
    assert density("") == density("nothing here") == density("a contrast") == 0
    assert toxicity.Matcher(toxicity.Lexicon({}, ())).density(" any text ") == 0


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choice("bdglmnrstaeiou") for _ in range(6)) for _ in range(300)]
    rows, labels = [], []
    for i in range(900):
        words = [rng.choice(plain) for _ in range(rng.choice([15, 60, 400]))]
        toxic = i % 6 == 0
        for _ in range(max(2, len(words) // 40) if toxic else 0):  # insults of an invented language share their beginning
            words[rng.randrange(len(words))] = "zukva" + rng.choice(["", "ko", "rit", "l"]) + rng.choice("aeiou")
        rows.append((i, " ".join(words), "taken"))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, ""), (901, "", ""), (None, "zukvakoa zukvae", ""), rows[5]], SCHEMA)
    known = spark.createDataFrame([*labels, (900, None), (None, 1), (5000, 1)], "doc_id long, toxic int")
    held_out = F.col("doc_id") % 5 == 0
    lexicon = toxicity.learn(stored(toxicity.labelled_sample(docs, known, ~held_out), "sample"))
    assert any(entry.startswith("zukva") for entry in lexicon.weights)
    scored = toxicity.score(docs, lexicon).collect()
    assert len(scored) == 904 and all(0 <= r.score <= 1 for r in scored)
    truth = dict(labels)
    wrong = [r.id for r in scored if r.id in truth and r.id % 5 == 0 and (r.score >= 0.5) != bool(truth[r.id])]
    assert len(wrong) <= 2
    others = {r.id: r.score for r in scored if r.id not in truth}
    assert others[None] > 0.5 and others[900] == others[901] < 0.5


def test_without_labels_the_given_insults_count(spark):
    docs = spark.createDataFrame([(1, "You worthless idiot, you clown."), (2, "A fine day.")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    lexicon = toxicity.learn(stored(toxicity.labelled_sample(docs, none, F.lit(True)), "sample"))
    scores = {r.id: r.score for r in toxicity.score(docs, lexicon).collect()}
    assert scores[1] > 0.5 > scores[2]
    assert toxicity.score(docs.limit(0), lexicon).count() == 0

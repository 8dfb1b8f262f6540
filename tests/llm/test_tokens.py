"""Encoding of words that a worker remembers. All texts are made up for the tests."""

import os
from array import array

import pytest

from plantwatch.llm.tokens import COMPARED, WordEncoder, read_vocabulary

TEXTS = [" ".join(f"river{i}stone{k}," for k in range(40)) + f"\n{'long' * 20}{i} été" for i in range(500)]


@pytest.fixture
def encoder():
    return WordEncoder(read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_a_word_is_encoded_once_with_capitals_and_punctuation(encoder):
    tokenizer, calls = encoder._tokenizer, []

    class Counting:
        def encode(self, text, **options):
            calls.append(text)
            return tokenizer.encode(text, **options)

    encoder._tokenizer = Counting()
    texts = ["river River, RIVER! river?! River", "don't Don't, DON'T. it's' ...", "H\u0331. h\u0331, \u00c9t\u00c9: e\u0301T\u0301; \u03a3\u03a3. \u212a, 7, x7. a-B,. ,, \t. A\t,"]
    assert encoder.encode(texts) == [array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes() for text in texts]
    assert [x for x in calls if "river" in x.lower()] == ["river"]


def test_the_limit_of_remembered_words_holds_within_a_call(encoder):
    encoder.remembered = 1000
    encoder.encode(TEXTS)
    assert len(encoder) + len(encoder._older) < 2200  # two generations, each with the words of one more text


def test_words_of_plain_letters_go_straight_to_the_model(encoder):
    tokenizer, calls = encoder._tokenizer, []

    class Counting:
        def encode(self, text, **options):
            calls.append(text)
            return tokenizer.encode(text, **options)

    encoder._tokenizer = Counting()
    letters = "abcdefghijklmnopqrstuvwxyz\u00df\u00e0\u00e9\u00f1\u00f6\u00fc"
    texts = [" ".join(f"{x}{y}{z}{x.upper()}" + (",", "", "###", "?!")[i % 4] for i, z in enumerate(letters)) for x in letters for y in letters[::5]]
    texts.append("<|endoftext|> <|ENDOFTEXT|>Word word<|endoftext|> Word's (word) caf\u00e9\u0301, \u00b5m, 1st_x")
    assert encoder.encode(texts) == [array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes() for text in texts]
    assert len(calls) < COMPARED + 20


def test_a_vocabulary_that_changes_letters_is_not_bypassed(encoder):
    from tokenizers import Tokenizer, normalizers

    tokenizer = Tokenizer.from_str(encoder._tokenizer.to_str())
    tokenizer.normalizer = normalizers.Sequence([normalizers.NFD(), normalizers.StripAccents(), normalizers.Lowercase()])
    texts = [" ".join(f"stone{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(COMPARED + 50)) + " caf\u00e9"]
    assert WordEncoder(tokenizer.to_str()).encode(texts) == [array("I", tokenizer.encode(texts[0], add_special_tokens=False).ids).tobytes()]

import functools
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlake.llm.lexicon import Lexicon, compile_lexicon
from eventlake.llm.tokenizer import BytePairs, Encoder, encode_documents

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")

ODD = [
    "", " ", "   ", "a   b", "a\n  b \n\n c", "don't we'll I'M", "aaaaaaa" * 50, "x<|endoftext|> y<|endoftext|>",
    "tab\tand\x0b\x0c\r\nmore ", "   wide 　　 spaces", "\x1c\x1d \x85 control", "漢字かな 한국어 🙂🙂 é é", "\x00\x01",
    "1234567 89.10%%%", "word " * 3000, "z" * 5000,
]


@pytest.fixture(scope="module")
def coders():
    return Encoder(BytePairs(VOCABULARY)), Tokenizer.from_file(VOCABULARY)


def expected(reference, text):
    return reference.encode(text, add_special_tokens=False).ids


def test_odd_texts_match_the_reference_tokenizer(coders):
    encoder, reference = coders
    for text, ids in zip(ODD, encoder.encode(ODD)):
        assert np.frombuffer(ids, "<u4").tolist() == expected(reference, text), repr(text[:40])
        assert encoder.decode(ids) == reference.decode(expected(reference, text), skip_special_tokens=False) == text


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sdabz1.  é"), st.characters(exclude_categories=["Cs", "Cn"])), max_size=60))
def test_any_text_matches_the_reference_tokenizer(text):
    encoder, reference = Encoder(made_once(BytePairs)), made_once(Tokenizer.from_file)
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == expected(reference, text)


@functools.cache
def made_once(make):
    return make(VOCABULARY)


def test_lexicon_finds_exactly_its_words(tmp_path):
    rng = random.Random(3)
    words = {bytes(rng.choices(b"abc", k=rng.randint(1, 7))): [rng.randrange(9) for _ in range(rng.randint(1, 4))] for _ in range(400)}
    compile_lexicon(words, str(tmp_path / "l.npy"))
    lexicon = Lexicon(str(tmp_path / "l.npy"))
    asked = [*words, b"", b"abcabcabc", b"d", b"a\xff", *(w + b"a" for w in words)]
    for word, number in zip(asked, lexicon.find(asked)):
        assert (number >= 0) == (word in words)
        if number >= 0:
            assert np.frombuffer(lexicon.outputs(np.array([number]))[0], "<u4").tolist() == words[word]
    assert len(lexicon.final) < sum(map(len, words)) / 3  # endings are shared


def test_an_empty_lexicon_finds_nothing(tmp_path):
    compile_lexicon({}, str(tmp_path / "l.npy"))
    assert Lexicon(str(tmp_path / "l.npy")).find([b"a", b""]).tolist() == [-1, -1]


def test_documents_with_nulls_repeats_and_other_columns(spark, coders):
    rows = [(1, "the cat", "x"), (1, "the cat", "x"), (None, None, None), (2, "", "y"), (3, "the the<|endoftext|>", "z")]
    coded = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), VOCABULARY, lexicon_words=2)
    got = sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in coded.collect())
    assert got == sorted((i or 0, expected(coders[1], t or ""), t or "") for i, t, _ in rows)
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0

"""Round trips of token ids through the coder and through files. All texts are made up for the tests."""

import json
import os
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rookery.llm import id_coder, token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = ["", None, "one two  three", "a \n b", "   ", " x", "x   y\t z ", "don't  stop", "\x1c a", "é ü  ß", "!!! ???",
       "<|endoftext|> and <|endoftext|>", "long " * 3000, "one two  three"]


@pytest.mark.parametrize("count, vocabulary, block", [(0, 5, 8), (1, 1, 8), (1000, 9, 300), (6000, 50_257, 700), (900, 200_000, 900)])
def test_ids_come_back(count, vocabulary, block):
    ids = (np.random.default_rng(count).zipf(1.3, count) % vocabulary).astype(np.uint32)
    data = id_coder.encode(ids, vocabulary, block)
    assert np.array_equal(id_coder.decode(data), ids)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 99), max_size=200), st.integers(1, 90))
def test_any_ids_come_back(ids, block):
    assert id_coder.decode(id_coder.encode(np.array(ids, np.uint32), 100, block)).tolist() == ids


def test_repeated_ids_take_little_space_and_damage_is_found():
    ids = np.tile(np.arange(50, dtype=np.uint32), 400)
    data = id_coder.encode(ids, 50_257, 10_000)
    assert len(data) < len(ids) / 10
    with pytest.raises(ValueError):
        id_coder.decode(data[:-40] + bytes(40))


def test_many_ids_are_coded_in_few_steps(monkeypatch):
    steps, look = [], id_coder.Predictions.look
    monkeypatch.setattr(id_coder.Predictions, "look", lambda self, *n: steps.append(1) or look(self, *n))
    ids = np.random.default_rng(0).integers(0, 900, 100_000).astype(np.uint32)
    assert np.array_equal(id_coder.decode(id_coder.encode(ids, 50_257)), ids)
    assert len(steps) <= 2 * 512


@pytest.mark.parametrize("place", [30, 200, 2000, -2000, -9])
def test_any_damage_is_found(place):
    data = bytearray(id_coder.encode(np.random.default_rng(1).integers(0, 900, 9000).astype(np.uint32), 50_257, 4000))
    data[place] ^= 0x55
    with pytest.raises(ValueError):
        id_coder.decode(bytes(data))


@cache
def _tokenizer():
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as file:
        content = file.read()
    return content, Tokenizer.from_str(content)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(
    [" ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "a", "The", "don't", "'", "s", "é", "Straße",
     "ª", "ǅ", "ʰ", "a\u0301", "字", "“", "…", "😀", ".", ",", "!?", "-", "7", "²", "<|endoftext|>", "<|end"]), max_size=9).map("".join), max_size=5))
def test_looking_up_words_gives_the_ids_of_whole_texts(texts):
    content, whole = _tokenizer()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in token_files.tokenize(content)(texts)] == [
        whole.encode(t, add_special_tokens=False).ids for t in texts]
    # Words are remembered for later texts.
    assert token_files.tokenize(content) is token_files.tokenize(content)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_files_hold_the_ids_of_the_tokenizer(spark, scratch_dir):
    from tokenizers import Tokenizer

    rows = [(None if i == 3 else i // 2, t, "k", 1) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, part int").repartition(3)
    token_files.write_token_files(docs, f"{scratch_dir}/ids", TOKENIZER)
    got = sorted(token_files.read_token_files(spark, f"{scratch_dir}/ids").collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(TOKENIZER)
    expected = sorted(tuple(whole.encode(t or "", add_special_tokens=False).ids + [0]) for t in ODD)
    assert sorted(tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in got) == expected
    assert [r.doc_id for r in got] == sorted([k for k, *_ in rows], key=lambda k: -1 if k is None else k)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    with open(TOKENIZER, encoding="utf-8") as file:
        assert token_files._cuts_before_spaces(json.load(file))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_no_documents_give_no_files(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch_dir}/none", TOKENIZER)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from vaultline.llm.queries import token_file_digests
from vaultline.llm.token_store import (VOCABULARY, WaveletMatrix, _Encoder, count_token, find_token, read_tokens,
                                       read_vocabulary, write_tokens)

END = 2


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def made_texts():
    rng = random.Random(5)
    letters = "abcdefghstre   '''.,ßé1234 \n\t\x1c\x85 　中\U0001f600"
    return (["".join(rng.choices(letters, k=rng.randrange(120))) for _ in range(400)]
            + [None, "", " ", "\n \n  x", "the" * 5000, "It's <|endoftext|> they'll", "a  b   c \n d\n\n", "don't they're 'tis x's'. _a_ b5 5b ½5 ×a\x85b é中 (so)\x1c...  \n",
               "same", "same"])


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 3000])
def test_matrix_answers_as_the_plain_sequence(length):
    ids = np.random.default_rng(length).integers(0, 37, length).astype(np.uint32)
    m = WaveletMatrix.of(ids, 6)
    assert m.ids().tolist() == ids.tolist()
    assert m.at(range(length)).tolist() == ids.tolist()
    for number in (0, 5, 36, 50, 64, 700):
        assert m.count(number) == (ids == number).sum()
        assert m.find(number).tolist() == np.flatnonzero(ids == number).tolist()


def test_whole_words_are_encoded_without_splitting_them_again(library, monkeypatch):
    encoder, split = _Encoder(read_vocabulary()), []
    monkeypatch.setattr(encoder, "_encode", lambda run, plain=encoder._encode: split.append(run) or plain(run))
    text = "Größe naïve unbelievableness ɐʯĿ x  two\nlines, it's 12 ends"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert split == ["  two", "\nlines", ",", "'s", " 12"]


def test_store_holds_what_the_library_gives(spark, library, tmp_dir):
    rows = [(i * 7 % 1000 - 3, t, "x") for i, t in enumerate(made_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    path = f"{tmp_dir}/store"
    write_tokens(docs, path, read_vocabulary(), END, shard_tokens=1500)
    got = {r.doc_id: r for r in read_tokens(spark, path).collect()}
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, END] for i, t, _ in rows}
    start = 0
    for doc_id in sorted(want):
        r = got.pop(doc_id)
        assert np.frombuffer(r.ids, "<u4").tolist() == want[doc_id]
        assert (r.start, r.n_tokens) == (start, len(want[doc_id]))
        start += r.n_tokens
    assert not got
    assert spark.read.parquet(path).count() > 5
    for token in (END, library.encode("the").ids[0], 40000):
        places = [(i, at) for i, ids in want.items() for at, x in enumerate(ids) if x == token]
        assert count_token(spark, path, token) == len(places)
        assert sorted(map(tuple, find_token(spark, path, token).collect())) == sorted(places)


def test_repeated_and_missing_ids_and_no_documents(spark, tmp_dir):
    docs = spark.createDataFrame([(None, "b"), (4, "a"), (4, "a"), (4, "c"), (None, None)], "doc_id long, text string")
    write_tokens(docs, f"{tmp_dir}/some", read_vocabulary(), END)
    got = sorted(read_tokens(spark, f"{tmp_dir}/some").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, None, 4, 4, 4]
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got][:-1]]).tolist()
    write_tokens(docs.limit(0), f"{tmp_dir}/none", read_vocabulary(), END)
    assert read_tokens(spark, f"{tmp_dir}/none").count() == count_token(spark, f"{tmp_dir}/none", END) == 0


def test_digests_of_all_documents(spark, library, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()
    got = {r.doc_id: r for r in token_file_digests(spark, sf0001).collect()}
    start = 0
    for d in docs:
        ids = [*library.encode(d.text or "", add_special_tokens=False).ids, END]
        r = got[d.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(got) == len(docs)

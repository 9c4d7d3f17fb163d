import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from vaultline.llm.bpe import VOCABULARY, Encoding, decode_ids, document_digests, encode_documents


@pytest.fixture(scope="module")
def encoding():
    return Encoding.load()


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def texts():
    rng = random.Random(3)
    letters = "abcdefghstre  '''ΣσİéßÀ1234!?.<|>_́ \x1c\x85\n中\U0001f600"
    made = ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(3000)]
    return made + ["", " \n", "the" * 900, "!" * 5000, "ab1" * 700, "It's <|endoftext|>they'll<|startoftext|> go",
                   "ODYSSEUS ΟΔΥΣΣΕΥΣ", "<|endoftext|"]


def test_ids_and_text_equal_the_library(encoding, library):
    for text in texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoding.encode(text) == ids
        assert encoding.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_digests_of_documents(spark, encoding, library):
    rows = [(i, t, "x") for i, t in enumerate([*texts()[-40:], None])]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids_sha256 string")
    for r in document_digests(df, encoding).collect():
        ids = library.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_round_trip_through_columns(spark, encoding):
    df = spark.createDataFrame([(1, "Hello, world"), (2, None)], "doc_id long, text string")
    out = encode_documents(df, encoding)
    texts = {r.doc_id: r.text for r in out.select("doc_id", decode_ids(encoding)("token_ids").alias("text")).collect()}
    assert texts == {1: "hello</w> ,</w> world</w>", 2: ""}
    assert encode_documents(df.limit(0), encoding).count() == 0

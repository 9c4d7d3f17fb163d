"""Byte-pair encoding and decoding of texts with a given public vocabulary.

Each word is encoded on its own.  A short word is a contiguous array of part
boundaries with the merge rank of every neighbouring pair beside it: the
lowest rank is found by scanning, its boundary is deleted, and the two ranks
around it are looked up again.  Scanning a few numbers beats any cleverer
structure, but is quadratic, so long runs go through a heap of ranks instead.

The vocabulary file is read once, where the job is planned, and travels with
the tasks.  Encoded words are remembered per Python process up to a fixed
number.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain
from unicodedata import normalize

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.columns import column_function

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
SHORT_WORD = 64
REMEMBERED_RUNS = 200_000
FREQUENT_LENGTH = 10
NO_RANK = 1 << 40
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Python takes these for white space, the vocabulary's rules don't.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_alphabet() -> list[str]:
    """A printable character for each byte: itself if printable in Latin-1, else the next one from U+0100."""
    shown = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class Encoding:
    """A word-level BPE vocabulary with word ends; texts are lower-cased and white space is dropped.

    Strings of the special tokens stand for these tokens wherever they occur.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        # The rank of a pair of ids, and the id that a merge of this rank gives.
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [ids[a + b] for a, b in model["merges"]]
        self.inner = [ids[c] for c in byte_alphabet()]
        self.last = [ids[c + WORD_END] for c in byte_alphabet()]
        self.key = sha256(repr((model["merges"], self.special)).encode()).hexdigest()

    @classmethod
    def load(cls, path: str | None = None) -> Encoding:
        """Read a vocabulary file; by default the one in the folder named by TOKENIZER_DIR."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
            return cls(json.load(f))

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens, normalised."""
        # Lower case is taken letter by letter, so a sigma that ends a word gets no other form.
        text = normalize("NFC", text).replace("Σ", "σ").lower()
        return [text] if text.isalpha() else WORDS.findall(text)

    def encode_word(self, word: str) -> list[int]:
        data = word.encode()
        parts = [self.inner[b] for b in data]
        parts[-1] = self.last[data[-1]]
        return self._scan(parts) if len(parts) <= SHORT_WORD else self._heap(parts)

    def _scan(self, parts: list[int]) -> list[int]:
        rank = self.ranks.get
        ranks = [rank(a << 32 | b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) < NO_RANK:
            at = ranks.index(low)
            parts[at] = new = self.merged[low]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] << 32 | new, NO_RANK)
            if at < len(ranks):
                ranks[at] = rank(new << 32 | parts[at + 1], NO_RANK)
        return parts

    def _heap(self, parts: list[int]) -> list[int]:
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                if (r := self.ranks.get(a << 32 | b)) is not None]
        heapify(heap)
        while heap:
            rank, i, left, right = heappop(heap)
            j = after[i]
            if parts[i] != left or j == end or parts[j] != right:
                continue  # one of the two was merged meanwhile
            parts[i], parts[j] = self.merged[rank], None
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (r := self.ranks.get(parts[a] << 32 | parts[b])) is not None:
                    heappush(heap, (r, a, parts[a], parts[b]))
        return [p for p in parts if p is not None]

    def runs(self, text: str) -> list[str]:
        """A text cut at white space and around special tokens; no word crosses these cuts."""
        if any(s in text for s in self.special):
            split = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
            return [r for part in split for r in ([part] if part in self.special else self.runs(part))]
        return regex.findall(r"\S+", text) if any(c in text for c in SEPARATORS) else text.split()

    def encode_run(self, run: str) -> list[int]:
        if run in self.special:
            return [self.special[run]]
        return [i for word in self.words(run) for i in self.encode_word(word)]

    def encode(self, text: str) -> list[int]:
        return [i for run in self.runs(text) for i in self.encode_run(run)]

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by blanks; word ends and the byte alphabet stay visible."""
        return " ".join(self.tokens[i] for i in ids)


class _Remembered(dict):
    """What ``make`` gives for the token ids of runs of letters and signs.

    The first short runs that a process meets stay, and with them the frequent ones.
    """

    def __init__(self, encoding: Encoding, make: Callable[[Encoding, list[int]], tuple]):
        super().__init__()
        self.encoding, self.make = encoding, make

    def __missing__(self, run: str) -> tuple:
        found = self.make(self.encoding, self.encoding.encode_run(run))
        if len(run) <= FREQUENT_LENGTH and len(self) < REMEMBERED_RUNS:
            self[run] = found
        return found


_process_runs: dict[tuple, _Remembered] = {}


def _known(encoding: Encoding, make: Callable[[Encoding, list[int]], tuple]) -> _Remembered:
    """What this process remembers, which outlives a task."""
    key = encoding.key, make.__name__
    if key not in _process_runs:
        _process_runs.clear()
        _process_runs[key] = _Remembered(encoding, make)
    return _process_runs[key]


def _as_ids(encoding: Encoding, ids: list[int]) -> tuple:
    return tuple(ids)


def _as_text(encoding: Encoding, ids: list[int]) -> tuple:
    """The ids and the decoded tokens, ready to be joined."""
    return " ".join(map(str, ids)), encoding.decode(ids)


def encode_texts(encoding: Encoding):
    """A Spark function from text to its token ids; NULL counts as empty."""
    def run(texts: pa.Array) -> pa.Array:
        known = _known(encoding, _as_ids)
        return pa.array([list(chain.from_iterable(map(known.__getitem__, encoding.runs(t or ""))))
                         for t in texts.to_pylist()], pa.list_(pa.int32()))
    return column_function(run, "array<int>")


def decode_ids(encoding: Encoding):
    """A Spark function from token ids to text; NULL gives NULL."""
    def run(ids: pa.Array) -> pa.Array:
        return pa.array([None if x is None else encoding.decode(x) for x in ids.to_pylist()], pa.string())
    return column_function(run, "string")


def token_digests(encoding: Encoding):
    """A Spark function from text to ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of its encoding."""
    def run(texts: pa.Array) -> pa.Array:
        known = _known(encoding, _as_text)
        rows = []
        for text in texts.to_pylist():
            found = [known[r] for r in encoding.runs(text or "")]
            # A run of ignorable characters alone can normalise to no word at all.
            ids = " ".join([x[0] for x in found if x[0]])
            decoded = " ".join([x[1] for x in found if x[0]])
            rows.append({"n_tokens": ids.count(" ") + 1 if ids else 0,
                         "ids_sha256": sha256(ids.encode()).hexdigest(),
                         "decoded_sha256": sha256(decoded.encode()).hexdigest()})
        return pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                                         ("decoded_sha256", pa.string())]))
    return column_function(run, "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")


def encode_documents(docs: DataFrame, encoding: Encoding) -> DataFrame:
    """``docs`` with a column ``token_ids``; all other columns stay (an existing ``token_ids`` is replaced)."""
    return docs.withColumn("token_ids", encode_texts(encoding)(F.col("text")))


def document_digests(docs: DataFrame, encoding: Encoding) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of the ids and of the decoded text.

    Every row of ``docs`` gives a row; NULL and empty texts have no tokens.
    """
    return docs.select("doc_id", token_digests(encoding)("text").alias("d")).select("doc_id", "d.*")

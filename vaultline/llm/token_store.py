"""Token ids of documents in compressed files that can be searched without unpacking them.

Documents are encoded in ascending ``doc_id`` order, each with an end token, and cut into shards.  A shard is one
row in a Parquet file of its own.  It holds the ids as a wavelet matrix: one bit-plane per bit of an id, highest
first, where each plane orders the ids by the bits of the planes before it.  A count of ones ahead of every 512 bits
makes rank and select on a plane a lookup, and with them:

* an id at any place is read by following it down the planes (:meth:`WaveletMatrix.at`);
* all places of a token lie side by side at the bottom, so counting them takes one walk down, and finding them one
  walk back up (:meth:`WaveletMatrix.count`, :meth:`WaveletMatrix.find`);
* a whole shard is read by undoing the planes from the bottom (:meth:`WaveletMatrix.ids`).

NULL texts count as empty.  Equal ``doc_id`` values lie next to each other, NULL ones first; every row of the
documents gives one document in the store.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaultline.llm.bpe import byte_alphabet

VOCABULARY = "byte_bpe_50k.json"
BLOCK_BITS = 512
SHARD_TOKENS = 1 << 21
READ_SLICE = 4096
REMEMBERED_RUNS = 400_000
FREQUENT_LENGTH = 16
#: Runs that can be encoded on their own, with the white space before them: words up to the next sign, the signs that end
#: a word, or all up to the next white space.  The vocabulary's split pattern never joins what is cut here.
RUNS = re.compile(r"\s*[A-Za-zÀ-ÖØ-öø-ʯ]+(?![^\x00-/:-@\[-`{-\x7f])|[!-/:-@\[-`{-~]+(?!\S)|\s*\S+|\s+")
#: Runs that the split pattern keeps whole.
WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ʯ]+")

SHARD = pa.schema([("part", pa.int32()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()),
                   ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                   ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])
SHARD_SCHEMA = ("part int, shard_start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
                "zeros array<long>, planes array<binary>, ranks array<binary>")


def _smallest_type(bits: int) -> type:
    return np.uint16 if bits <= 16 else np.uint32


class WaveletMatrix:
    """A sequence of small numbers as bit-planes, each with the number of ones ahead of every block."""

    def __init__(self, length: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.length, self.zeros, self.planes, self.ranks = length, zeros, planes, ranks

    @classmethod
    def of(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        ids = ids.astype(_smallest_type(bits))
        for level in reversed(range(bits)):
            ones = ids & ids.dtype.type(1 << level) != 0
            packed = np.packbits(ones, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % (BLOCK_BITS // 8)))
            per_block = np.bitwise_count(packed.view("<u8")).reshape(-1, BLOCK_BITS // 64).sum(axis=1, dtype=np.int64)
            ids = np.concatenate([ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))])
            zeros.append(len(ids) - int(per_block.sum()))
            planes.append(packed.tobytes())
            ranks.append((np.cumsum(per_block) - per_block).astype("<u4").tobytes())
        return cls(len(ids), zeros, planes, ranks)

    def _blocks(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        return (np.frombuffer(self.planes[level], np.uint8).reshape(-1, BLOCK_BITS // 8),
                np.frombuffer(self.ranks[level], "<u4").astype(np.int64))

    def _bit_and_rank(self, level: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bit at each place and the number of ones before it (a place may be the length itself)."""
        plane, ranks = self._blocks(level)
        if not len(plane):
            return np.zeros(len(places), bool), np.zeros(len(places), np.int64)
        block = np.minimum(places // BLOCK_BITS, len(plane) - 1)
        inside = places - block * BLOCK_BITS
        bits = np.unpackbits(plane[block], axis=1, bitorder="little")
        before = (bits * (np.arange(BLOCK_BITS) < inside[:, None])).sum(axis=1, dtype=np.int64)
        bit = bits[np.arange(len(places)), np.minimum(inside, BLOCK_BITS - 1)].astype(bool)
        return bit, ranks[block] + before

    def _place_of(self, level: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """The place of the ``nth`` (from 0) such bit in a plane."""
        plane, ones = self._blocks(level)
        before = ones if bit else np.arange(len(ones)) * BLOCK_BITS - ones
        block = np.searchsorted(before, nth, side="right") - 1
        hits = np.unpackbits(plane[block], axis=1, bitorder="little") == bit
        seen = np.cumsum(hits, axis=1, dtype=np.int16)
        return block * BLOCK_BITS + (seen > (nth - before[block])[:, None]).argmax(axis=1)

    def at(self, places: Iterable[int]) -> np.ndarray:
        """The numbers at the given places."""
        places = np.asarray(places, np.int64)
        found = np.zeros(len(places), np.int64)
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit_and_rank(level, places)
            places = np.where(bit, zeros + ones, places - ones)
            found = found << 1 | bit
        return found

    def _span(self, number: int) -> tuple[int, int]:
        """Where the places of a number lie at the bottom."""
        span = np.array([0, self.length if 0 <= number < 1 << len(self.zeros) else 0])
        for level, zeros in enumerate(self.zeros):
            ones = self._bit_and_rank(level, span)[1]
            span = zeros + ones if number >> (len(self.zeros) - 1 - level) & 1 else span - ones
        return int(span[0]), int(span[1])

    def count(self, number: int) -> int:
        start, end = self._span(number)
        return end - start

    def find(self, number: int) -> np.ndarray:
        """All places of a number, in order."""
        start, end = self._span(number)
        found = [np.zeros(0, np.int64)]
        for at in range(start, end, READ_SLICE):
            places = np.arange(at, min(end, at + READ_SLICE))
            for level in reversed(range(len(self.zeros))):
                bit = number >> (len(self.zeros) - 1 - level) & 1
                places = self._place_of(level, bit, places - bit * self.zeros[level])
            found.append(places)
        return np.concatenate(found)

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        kind = _smallest_type(len(self.zeros))
        found = np.zeros(self.length, kind)
        for level in reversed(range(len(self.zeros))):
            ones = np.unpackbits(np.frombuffer(self.planes[level], np.uint8), count=self.length, bitorder="little").astype(bool)
            zeros, above = self.zeros[level], np.empty_like(found)
            above[~ones] = found[:zeros]
            above[ones] = found[zeros:] | kind(1 << (len(self.zeros) - 1 - level))
            found = above
        return found


class _Encoder(dict):
    """Ids of texts, as little-endian unsigned 32-bit integers; short runs of letters and signs are remembered."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = self.tokenizer.model.tokenize
        self.alphabet = dict(enumerate(byte_alphabet()))

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _encode_word(self, word: str) -> bytes:
        """Ids of a run that needs no splitting, which takes longer than merging its letters."""
        ids = [token.id for token in self.merge(word.encode().decode("latin-1").translate(self.alphabet))]
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, run: str) -> bytes:
        ids = self._encode_word(run) if WORD.fullmatch(run) else self._encode(run)
        if len(run) <= FREQUENT_LENGTH and len(self) < REMEMBERED_RUNS:
            self[run] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return self._encode(text)
        return b"".join(map(self.__getitem__, RUNS.findall(text)))


@lru_cache(1)
def _encoder(vocabulary: str) -> _Encoder:
    """One encoder for each Python process, which outlives a task."""
    return _Encoder(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """A byte-level BPE vocabulary file's text; by default the one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def _pack(vocabulary: str, end_id: int, shard_tokens: int) -> Callable:
    """From ordered documents to shards, cut after the document that fills one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        bits = max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        part, start, ids, docs, sizes = TaskContext.get().partitionId(), 0, bytearray(), [], []

        def shard() -> pa.RecordBatch:
            m = WaveletMatrix.of(np.frombuffer(bytes(ids), "<u4"), bits)
            row = [part, start, m.length, list(docs), list(sizes), m.zeros, m.planes, m.ranks]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SHARD)], schema=SHARD)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                found = encoder.encode(text.as_py() or "")
                ids += found + end
                docs.append(doc_id.as_py())
                sizes.append(len(found) // 4 + 1)
                if len(ids) >= 4 * shard_tokens:
                    yield shard()
                    start += len(ids) // 4
                    ids, docs, sizes = bytearray(), [], []
        if docs:
            yield shard()
    return run


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into a token store at ``path``.

    The order of equal ids is that of a hash of their texts, so that reruns agree.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").orderBy("doc_id", F.xxhash64("text"))
    (ordered.mapInArrow(_pack(vocabulary, end_id, shard_tokens), SHARD_SCHEMA)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards with ``start``, the number of ids in all shards before.

    Only the sums of the writing job's partitions are gathered and sent out, one number each.
    """
    files = spark.read.schema(SHARD_SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return files.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("shard_start"))


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"])


def _shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store: ``doc_id``, ``start`` (number of ids before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end token included.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _shard_rows(batches):
            ids = _matrix(row).ids().astype("<u4")
            sizes = np.array(row["doc_tokens"], np.int64)
            ends = np.cumsum(sizes)
            for at in range(0, len(sizes), READ_SLICE):
                cut = slice(at, at + READ_SLICE)
                texts = [ids[e - n:e].tobytes() for e, n in zip(ends[cut], sizes[cut])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"][cut], pa.int64()), pa.array(row["start"] + ends[cut] - sizes[cut]),
                     pa.array(sizes[cut]), pa.array(texts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    needed = _shards(spark, path).select("start", "n_tokens", "doc_ids", "doc_tokens", "zeros", "planes", "ranks")
    return needed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def count_token(spark: SparkSession, path: str, token_id: int) -> int:
    """How often a token stands in the whole store, without reading any document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _shard_rows(batches):
            yield pa.RecordBatch.from_arrays([pa.array([_matrix(row).count(token_id)], pa.int64())], ["n"])

    files = spark.read.schema(SHARD_SCHEMA).parquet(path).select("n_tokens", "zeros", "planes", "ranks")
    return files.mapInArrow(run, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def find_token(spark: SparkSession, path: str, token_id: int) -> DataFrame:
    """Every place of a token: ``doc_id`` and ``place``, counted from 0 within the document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _shard_rows(batches):
            places = _matrix(row).find(token_id)
            ends = np.cumsum(np.array(row["doc_tokens"], np.int64))
            doc = np.searchsorted(ends, places, side="right")
            starts = ends - np.array(row["doc_tokens"], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()).take(pa.array(doc)),
                                              pa.array(places - starts[doc])], ["doc_id", "place"])

    files = spark.read.schema(SHARD_SCHEMA).parquet(path)
    return files.select("n_tokens", "doc_ids", "doc_tokens", "zeros", "planes", "ranks").mapInArrow(run, "doc_id long, place long")

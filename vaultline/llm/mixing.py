"""Mixing text sources to target weights.

The words of each source lie end to end on one line, cut into blocks of a
fixed length.  The mix is a sequence of slots, dealt to output shards of
equal length: how many slots of a shard go to each source is a multinomial
draw from what the sources still have to give, so shards look alike and the
totals are exact.  A source's slots run through a pseudorandom permutation of
its block numbers, computed from the slot number alone; a source that gives
more than it has starts another pass with another permutation.  Slots and
blocks then meet in one join by block number.

Only one figure per source and one row of counts per shard pass through the
driver.  The same documents give the same mix in every run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.columns import column_function
from vaultline.session import stored

BLOCK_WORDS = 128
SHARD_SLOTS = 8192
LINE_DOCS = 1000
WEIGHTS = (3.0, 1.0, 2.0)
WORD_START = regex.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]")


def _word_count():
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([len((t or b"").split()) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())
    return column_function(run, "long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most_repeats: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source: ``share`` of all words, dealt by weight.

    Sources in code point order, NULL last, get the ``weights`` in turn.  None
    gives more than ``most_repeats`` times its words; what it can't give is
    dealt to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if each * weight[s] > most_repeats * sizes[s]}
        if not full:
            return out | {s: each * weight[s] for s in open_}
        for s in full:
            out[s] = most_repeats * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 chosen by ``key``, at the positions ``index``.

    A Feistel network permutes the next larger power of four; values from n on
    are sent through it again until they fall below n.
    """
    half = max(1, math.ceil(math.log2(max(2, n)) / 2))
    mask = np.uint64((1 << half) - 1)
    rounds = np.random.default_rng(key).integers(1, 1 << 63, (4, 2), dtype=np.uint64)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for add, factor in rounds:
            mixed = (right + add) * (factor | np.uint64(1))
            left, right = right, left ^ (mixed >> np.uint64(64 - half) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = out >= np.uint64(n)
    return out.astype(np.int64)


def slots_needed(size: int, words: int, block: int) -> int:
    """Slots that take ``words`` words from a source of ``size``, the last slot maybe in part."""
    passes, rest = divmod(words, size) if size else (0, 0)
    return passes * -(-size // block) + -(-rest // block)


def source_slots(first: int, count: int, size: int, words: int, block: int, key: int) -> pd.DataFrame:
    """Pass, block number and words taken of a source's slots ``first`` to ``first + count``."""
    per_pass, full = -(-size // block), size // block
    number = np.arange(first, first + count)
    turn, at = number // per_pass, number % per_pass
    blocks = np.full(count, full)  # the short last block closes each pass
    for t in np.unique(turn):
        own = (turn == t) & (at < full)
        blocks[own] = permuted(at[own], full, key * 1_000_003 + int(t))
    left = words - turn * size - at * block
    return pd.DataFrame({"turn": turn, "block": blocks, "take": np.minimum(np.minimum(block, size - at * block), left)})


def shard_counts(slots: np.ndarray, shard_slots: int, seed: int) -> Iterator[np.ndarray]:
    """Slots of each source in one output shard after the other, until all are dealt."""
    rng = np.random.default_rng(seed)
    left = slots.copy()
    while left.sum():
        counts = np.zeros_like(left)
        while short := min(shard_slots, left.sum()) - counts.sum():
            free = left - counts
            counts += np.minimum(rng.multinomial(short, free / free.sum()), free)
        left -= counts
        yield counts


def _slot_rows(sources: list[tuple[int, int]], block: int, seed: int):
    """Slots of a shard in mixed order; ``sources`` holds each one's size and words to take."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shards in batches:
            for shard in shards.itertuples():
                parts = [source_slots(first, count, *sources[s], block, seed + s).assign(source_no=s)
                         for s, (first, count) in enumerate(zip(shard.first_slots, shard.counts)) if count]
                rows = pd.concat(parts).assign(shard=shard.shard)
                rows["slot"] = np.random.default_rng([seed, shard.shard]).permutation(len(rows))
                yield rows[["shard", "slot", "source_no", "turn", "block", "take"]]
    return run


class Mix:
    """A mix of ``docs`` (doc_id, text, source): ``sizes``, ``sources`` and ``parts`` hold what it takes.

    ``parts`` has a row for every stretch of a document in a slot: shard, slot,
    turn (how often the source was used up before), doc_id, start and words.
    """

    def __init__(self, docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                 most_repeats: float = 2.0, block: int = BLOCK_WORDS, seed: int = 11):
        spark = docs.sparkSession
        self.sizes = stored(docs.select("doc_id", "source", _word_count()("text").alias("size")), "mixing")
        totals = self.sizes.groupBy("source").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("docs")).collect()
        sizes = {r.source: r.n for r in totals}
        targets = source_targets(sizes, weights, share, most_repeats)
        names = sorted(sizes, key=lambda s: (s is None, s or ""))
        taken = [min(round(targets[s]), int(most_repeats * sizes[s])) for s in names]
        self.sources = spark.createDataFrame([(i, s, sizes[s], float(targets[s])) for i, s in enumerate(names)],
                                             "source_no int, source string, source_size long, target double")
        slots = np.array([slots_needed(sizes[s], n, block) for s, n in zip(names, taken)], np.int64)
        first, shards = np.zeros_like(slots), []
        for counts in shard_counts(slots, SHARD_SLOTS, seed):
            shards.append((len(shards), first.tolist(), counts.tolist()))
            first = first + counts
        rows = spark.createDataFrame(shards, "shard long, first_slots array<long>, counts array<long>")
        dealt = rows.repartition(max(1, min(len(shards), 1000)), "shard").mapInPandas(
            _slot_rows([(sizes[s], n) for s, n in zip(names, taken)], block, seed),
            "shard long, slot long, source_no int, turn long, block long, take long")
        # Slots are as many as blocks, however few rows they are made from: never a table to broadcast.
        self.parts = self._blocks(sum(r.docs for r in totals), block).join(dealt.hint("merge"), ["source_no", "block"]).select(
            "shard", "slot", "turn", "doc_id", "start",
            (F.least("to", "take") - F.col("from")).alias("words")).where("words > 0")

    def _blocks(self, docs: int, block: int) -> DataFrame:
        """The documents' stretches in each block: start in the document, from and to in the block.

        A document's place on its source's line comes from sums over small
        groups of documents, so no source is ever sorted as a whole.
        """
        placed = (self.sizes.where("size > 0").join(F.broadcast(self.sources.select("source_no", "source")),
                                                    self.sizes.source.eqNullSafe(self.sources.source))
                  .select("source_no", "doc_id", "size",
                          F.pmod(F.xxhash64("doc_id"), F.lit(-(-docs // LINE_DOCS) or 1)).alias("bin")))
        bins = placed.groupBy("source_no", "bin").agg(F.sum("size").alias("n"))
        before = bins.select("source_no", "bin", (F.sum("n").over(
            Window.partitionBy("source_no").orderBy("bin")) - F.col("n")).alias("before"))
        line = Window.partitionBy("source_no", "bin").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
        at = (placed.withColumn("at", F.sum("size").over(line) - F.col("size")).join(before, ["source_no", "bin"])
              .select("source_no", "doc_id", "size", (F.col("at") + F.col("before")).alias("at")))
        last = F.floor((F.col("at") + F.col("size") - 1) / block)
        cut = at.withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / block), last)))
        origin = F.col("block") * block
        return cut.select("source_no", "block", "doc_id", F.greatest(origin - F.col("at"), F.lit(0)).alias("start"),
                          F.greatest(F.col("at") - origin, F.lit(0)).alias("from"),
                          F.least(F.col("at") + F.col("size") - origin, F.lit(block)).alias("to"))


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """Per document its size, its source's size and target, and the words the mix takes from it.

    Sizes are in words.  Every row of ``docs`` gives a row; texts without
    words, NULL among them, give nothing.  Documents without a source form
    one of their own.  ``options`` are those of ``Mix``.
    """
    mix = Mix(docs, **options)
    taken = mix.parts.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    named = mix.sizes.join(F.broadcast(mix.sources), mix.sizes.source.eqNullSafe(mix.sources.source))
    return (named.join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def _cut_text():
    def one(text: str, size: int, parts: list[dict]) -> list[str]:
        turns: dict[int, list[tuple[int, int]]] = {}
        for p in sorted(parts, key=lambda p: (p["turn"], p["start"])):
            own = turns.setdefault(p["turn"], [])
            if own and own[-1][1] == p["start"]:
                own[-1] = (own[-1][0], p["start"] + p["words"])
            else:
                own.append((p["start"], p["start"] + p["words"]))
        if all(own == [(0, size)] for own in turns.values()):
            return [text] * len(turns)
        starts = [m.start() for m in WORD_START.finditer(text)] + [len(text)]
        return ["".join(text[starts[a] if a else 0:starts[b]] for a, b in own) for own in turns.values()]

    def run(texts: pa.Array, sizes: pa.Array, parts: pa.Array) -> pa.Array:
        return pa.array([one(*row) for row in zip(texts.to_pylist(), sizes.to_pylist(), parts.to_pylist())],
                        pa.list_(pa.string()))
    return column_function(run, "array<string>")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``.

    A document gives a row for each pass over its source that takes words from
    it; the row's text holds these words in their order.
    """
    mix = Mix(docs, **options)
    parts = mix.parts.groupBy("doc_id").agg(F.collect_list(F.struct("turn", "start", "words")).alias("_parts"))
    cut = (docs.join(parts.join(mix.sizes.select("doc_id", F.col("size").alias("_size")), "doc_id"), "doc_id")
           .withColumn("text", F.explode(_cut_text()("text", "_size", "_parts"))))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)

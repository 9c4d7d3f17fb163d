"""Near-duplicate texts by SimHash, with Golay-code keys for the candidate join.

A text's fingerprint is the bitwise majority of the hashes of its word
shingles.  Texts link when their fingerprints differ in at most
``max_bits`` bits.

To find such pairs without comparing all of them, a fingerprint is cut into
three segments.  Of any pair's differing bits, some two segments together
hold at most two thirds, so for every pair of segments one key is built from
both.  Inside a segment, up to ``e`` differing bits are bridged by the binary
Golay code [23, 12, 7]: each 23-bit word lies within 3 bits of exactly one
codeword, so two words ``e`` bits apart share a codeword that is within
``3 + e`` bits of either.  A segment's keys are the indices of these nearby
codewords.  Pairs that share a key are then checked on the whole fingerprint.

Every fingerprint is handled once, however many texts share it, and it has at
most as many links as there are words within ``max_bits`` bits of it, so
large groups of copies cost no more than single texts.
"""

from __future__ import annotations

from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vaultline.llm.columns import column_function
from vaultline.operators.components import connected_components
from vaultline.session import stored

SEED = 42
# Shift and width of the three segments of a 64-bit fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code.
GOLAY_GENERATOR = 0b101011100011
CHECK_BITS = 11


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority of the shingle hashes, bit by bit, as an unsigned 64-bit number.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), shingles), ">u8", len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255 * 64):
        part = np.unpackbits(hashes[at:at + 255 * 64].view(np.uint8)).reshape(-1, 64)
        for rows in range(0, len(part), 255):  # sums of 255 bits fit in a byte
            ones += part[rows:rows + 255].sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprints(shingle_words: int):
    """A Spark function from text to fingerprint (as a signed long); NULL counts as empty."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([_signed(fingerprint(t or b"", shingle_words)) for t in texts.cast(pa.binary()).to_pylist()],
                        pa.int64())
    return column_function(run, "long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words divided by the generator; 0 for codewords."""
    rest = words.copy()
    for bit in range(22, CHECK_BITS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_GENERATOR << (bit - CHECK_BITS), 0)
    return rest


@cache
def _nearby_errors(radius: int) -> tuple[np.ndarray, ...]:
    """For each syndrome, the error patterns of at most ``radius`` bits that lead back to a codeword."""
    errors = np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(23), n)])
    syndromes = _syndrome(errors)
    order = np.argsort(syndromes, kind="stable")
    return tuple(np.split(errors[order], np.searchsorted(syndromes[order], np.arange(1, 1 << CHECK_BITS))))


def nearby_codewords(words: np.ndarray, tolerance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and indices of all codewords within ``3 + tolerance`` bits of each word."""
    table = _nearby_errors(3 + tolerance)
    found = [table[s] for s in _syndrome(words)]
    rows = np.repeat(np.arange(len(words)), [len(x) for x in found])
    errors = np.concatenate(found) if found else np.zeros(0, np.int64)
    return rows, (words[rows] ^ errors) >> CHECK_BITS


def candidate_keys(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys such that any two fingerprints within ``max_bits`` bits share a key."""
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    everyone = np.arange(len(prints))
    spare = 2 * max_bits // 3
    coded = {(s, e): nearby_codewords(parts[s], e) for s in range(3) for e in range(1, spare + 1)}
    coded |= {(s, 0): (everyone, parts[s]) for s in range(3)}  # no differing bit: the segment itself is the key
    out_rows, out_keys, family = [], [], 0
    for a, b in combinations(range(3), 2):
        for e in range(spare + 1):
            (rows_a, keys_a), (rows_b, keys_b) = coded[a, e], coded[b, spare - e]
            starts = np.searchsorted(rows_b, rows_a)
            counts = np.searchsorted(rows_b, rows_a, "right") - starts
            pick = np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
            out_rows.append(np.repeat(rows_a, counts))
            out_keys.append(np.int64(family) << 44 | np.repeat(keys_a, counts) << 22 | keys_b[pick.astype(np.int64)])
            family += 1
    return np.concatenate(out_rows), np.concatenate(out_keys)


def _keyed(max_bits: int):
    def run(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(prints), 4096):
                own = prints[at:at + 4096]
                rows, keys = candidate_keys(own.view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[rows])], ["key", "print"])
    return run


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of the distinct fingerprints in ``prints.print`` at most ``max_bits`` bits apart.

    A fingerprint gives some thirty keys, which Spark can't foresee: it would take the keys for a table small
    enough to broadcast.  So both sides are sorted and merged.
    """
    keyed = prints.select("print").mapInArrow(_keyed(max_bits), "key long, print long").hint("merge")
    a, b = keyed.toDF("key", "a"), keyed.toDF("key", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return a.join(b, "key").where(near).select("a", "b").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group texts whose SimHash fingerprints link, directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id of its group (its own for a
    text without near copies).  NULL and empty texts have fingerprint zero
    and link like any other; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), fingerprints(shingle_words)(F.col(text_col)).alias("print"))
    texts = stored(texts, "simhash")
    classes = texts.groupBy("print").agg(F.min("id").alias("first"))
    links = fingerprint_links(classes, max_bits)
    grouped = connected_components(links, "a", "b")
    # The smallest id of a component is taken over all its fingerprints.  All these tables grow with the texts, so they
    # are sorted and merged: a broadcast would pass through the driver's memory.
    members = (classes.join(grouped.hint("merge"), F.col("print") == F.col("node"), "left")
               .select("print", "first", F.coalesce("component", "print").alias("component")))
    lowest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    first_of = members.join(lowest.hint("merge"), "component").select("print", "component_id")
    return (texts.join(first_of.hint("merge"), "print")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group, all columns unchanged."""
    groups = simhash_groups(docs, shingle_words, max_bits)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")

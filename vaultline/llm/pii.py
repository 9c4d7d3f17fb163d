"""Removing personal data, and the words that give it away.

Addresses and numbers are found by their form.  Taking them out is not enough
when other words still point at them: a nickname that only ever stands beside
one e-mail address names its owner.  How much a word tells about an entity is
estimated from the whole corpus.  With ``p(e)`` the share of all words next to
which entity ``e`` stands and ``p(e|t)`` its share among the places of word
``t``, the word discloses

    pmi(e, t) / -log p(e)  =  1 + log p(e|t) / -log p(e)

of the information in ``e``.  Words above a threshold are removed too.

Everything here is made of built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.operators.components import connected_components
from vaultline.session import stored

# Each kind starts where its first run of characters starts, or where the last match ended;
# that spares the search from trying every place within a run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character without which a text can't hold the kind.
NEEDED = {"email": "@", "ip": ".", "card": None, "phone": "+"}
HINT = "hint"
KINDS = (*PATTERNS, HINT)
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
NOT_WORD = r"[^\p{L}\p{N}]+"
SPANS = "array<struct<start: int, kind_no: int, end: int>>"
FOUND = "array<struct<start: int, kind_no: int, end: int, value: string, before: string, after: string>>"
CONTEXT_WORDS = 5
CONTEXT_CHARS = 100
LEAST_LETTERS = 3
BLOCK = 256  # matches handled at once: adding to an array copies it, and finding a place in a text counts from its start
SHINGLE_WORDS = 5
BANDS, BAND_HASHES = 12, 2
LEAST_EQUAL = 12  # of 24 smallest hashes: texts with half of their shingles in common are no independent witnesses


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _starts(size: Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(BLOCK))


def _places(text: Column, pattern: Column, kind_no: int) -> Column:
    """All matches of a pattern with start and end in characters and the text around them.

    The text is cut at the matches; lengths of gaps and matches add up to the
    places, first within blocks of matches, then over the blocks.
    """
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = _bound(F.split(text, pattern, -1), lambda gaps: F.arrays_zip(
        gaps.alias("gap"), hits.alias("hit"), F.slice(gaps, F.lit(2), F.size(gaps)).alias("next")))
    near = F.lit(CONTEXT_CHARS)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), part["hit"].alias("value"),
                        F.right(part["gap"], near).alias("before"), F.left(part["next"], near).alias("after"))
        return F.when(part["hit"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.array_append(state["found"], span).alias("found")))

    def shift(state: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), s["kind_no"], (s["end"] + state["at"]).alias("end"), s["value"],
            s["before"], s["after"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.array_append(state["found"], moved).alias("found"))

    def from_zero(found_type: str) -> Column:
        return F.struct(F.lit(0).alias("at"), F.array().cast(found_type).alias("found"))
    blocks = _bound(parts, lambda all_parts: F.transform(_starts(F.size(all_parts)), lambda first: F.aggregate(
        F.slice(all_parts, first + 1, F.lit(BLOCK)), from_zero(FOUND), add)))
    return F.aggregate(blocks, from_zero(f"array<{FOUND}>"), shift, lambda state: F.flatten(state["found"]))


def _valid(kind: str):
    """Whether a span's value meets the rules of its kind, as a function of the span."""
    def check(span: Column) -> Column:
        value = span["value"]
        digits = F.regexp_replace(value, "[^0-9]", "")
        if kind == "ip":
            return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
        if kind == "card":
            return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
        return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)
    return check


def _of_kind(no: int):
    return lambda span: span["kind_no"] == no


def _found(text: Column) -> Column:
    none = F.array().cast(FOUND)
    found = []
    for no, (kind, pattern) in enumerate(PATTERNS.items()):
        may_hold = text.rlike("[0-9]") if kind != "email" else F.lit(True)
        if NEEDED[kind]:
            may_hold = F.contains(text, F.lit(NEEDED[kind])) & may_hold
        spans = F.filter(_places(text, F.lit(pattern), no), _valid(kind))
        found.append(F.when(may_hold, spans).otherwise(none))
    return F.array_sort(F.concat(*found))


def _only_places(found: Column) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"], s["kind_no"], s["end"])).cast(SPANS)


def personal_spans(text: Column) -> Column:
    """Addresses and numbers in a text by start, then kind; an empty array for NULL."""
    return _only_places(_found(text))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), NOT_WORD), lambda w: F.length(w) >= LEAST_LETTERS)


def _context(span: Column) -> Column:
    """The words next to a span, up to the next one of its kind; words that the window may cut are left out."""
    before, after = (F.split(F.lower(span[side]), NOT_WORD) for side in ("before", "after"))
    near = F.concat(F.slice(before, F.greatest(F.size(before) - CONTEXT_WORDS, F.lit(2)), CONTEXT_WORDS + 1),
                    F.slice(after, 1, F.least(F.size(after) - 1, F.lit(CONTEXT_WORDS + 1))))
    return F.array_sort(F.array_distinct(F.filter(near, lambda w: F.length(w) >= LEAST_LETTERS)))


def text_versions(texts: DataFrame) -> DataFrame:
    """Group versions of one text among ``texts`` (text_id, text): ``(node, component)`` for texts that have any.

    Texts are compared by the smallest hashes of their five-word shingles.  In
    each band of hashes, all texts that agree are compared with the first of them.
    """
    plain = F.regexp_replace(F.lower("text"), NOT_WORD, " ")
    shingles = F.regexp_extract_all(plain, F.lit(rf"(?<!\S)(?=(\S++(?: \S++){{{SHINGLE_WORDS - 1}}}))"), F.lit(1))
    least = [F.min(F.xxhash64(F.lit(i), "shingle")) for i in range(BANDS * BAND_HASHES)]
    prints = stored(texts.select("text_id", F.explode(F.when(F.size(shingles) > 0, shingles).otherwise(F.array(plain)))
                                 .alias("shingle")).groupBy("text_id").agg(F.array(*least).alias("print")), "pii-prints")
    bands = F.array(*[F.xxhash64(F.lit(i), F.slice("print", i * BAND_HASHES + 1, BAND_HASHES)) for i in range(BANDS)])
    banded = prints.select("text_id", "print", F.explode(bands).alias("band"))
    firsts = banded.groupBy("band").agg(F.min(F.struct("text_id", "print")).alias("first"))
    equal = F.size(F.filter(F.zip_with("print", "first.print", lambda a, b: a == b), lambda same: same))
    links = banded.join(firsts, "band").where(equal >= LEAST_EQUAL).select("text_id", F.col("first.text_id").alias("first_id"))
    return connected_components(links, "text_id", "first_id")


def disclosing_words(docs: DataFrame, spans: DataFrame, threshold: float = 0.95, least_texts: int = 3) -> DataFrame:
    """Words (``term``) that disclose at least ``threshold`` of the information in some entity.

    ``docs`` has the columns text_id and text, ``spans`` entity, text_id and
    context.  A word must stand beside the entity in ``least_texts`` different
    texts, where versions of one text count once.  Words of a fixed contact line that
    are also used elsewhere disclose little and stay.
    """
    entities = spans.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    together = spans.select("entity", "text_id", F.explode("context").alias("term"))
    beside = (together.groupBy("entity", "term", "text_id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("entity", "term").agg(F.sum("n").alias("n_both"), F.count(F.lit(1)).alias("texts"))
              .where(F.col("texts") >= least_texts).join(entities, "entity"))
    terms = (docs.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term")
             .agg(F.count(F.lit(1)).alias("n_term")))
    total = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first().chars / 6 + 2
    given = F.least(F.lit(1.0), F.col("n_both") / F.col("n_term"))
    information = -F.log(F.least(F.lit(0.5), F.col("n_entity") / F.lit(total)))
    told = stored(beside.join(terms, "term").where(1 + F.log(given) / information >= threshold).select("entity", "term"),
                  "pii-told")
    if told.isEmpty():
        return told.select("term")
    proofs = stored(together.join(told, ["entity", "term"]).distinct(), "pii-proofs")
    versions = text_versions(docs.join(proofs.select("text_id").distinct(), "text_id", "left_semi"))
    return (proofs.join(versions, F.col("text_id") == F.col("node"), "left")
            .select("entity", "term", F.coalesce("component", "text_id").alias("text")).distinct()
            .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= least_texts)
            .select("term").distinct())


def _disclosing_words_of(docs: DataFrame, **options) -> DataFrame:
    found = docs.select("text_id", F.explode(_found(F.col("text"))).alias("s"))
    spans = found.select(F.concat_ws(":", "s.kind_no", F.lower("s.value")).alias("entity"), "text_id",
                         _context(F.col("s")).alias("context"))
    return stored(disclosing_words(docs, stored(spans, "pii-contexts"), **options), "pii-terms")


def _with_spans(docs: DataFrame, **options) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its ``base`` spans and ``spans``, which add disclosing words.

    Texts are told apart by their hash, so rows may repeat and ids may be NULL.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_id"))
    text = F.col("row.text")
    base = F.coalesce(personal_spans(text), F.array().cast(SPANS)).alias("base")
    texts = docs.select(F.xxhash64("text").alias("text_id"), "text")
    terms = _disclosing_words_of(texts, **options)
    if terms.isEmpty():
        return rows.select("row", base).withColumn("spans", F.col("base"))
    holding = (texts.select("text_id", F.explode(F.array_distinct(_words(F.col("text")))).alias("term")).join(terms, "term")
               .groupBy("text_id").agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("terms")))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("terms"), F.lit(r")(?![\p{L}\p{N}])"))
    hints = F.when(F.col("terms").isNotNull(), _only_places(_places(text, pattern, KINDS.index(HINT))))
    return (rows.join(holding, "text_id", "left")
            .select("row", base, F.coalesce(hints, F.array().cast(SPANS)).alias("hints"))
            .select("row", "base", F.array_sort(F.concat("base", "hints")).alias("spans")))


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind_no"]), s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame, **options) -> DataFrame:
    """Per document the number of addresses and numbers of each kind and all spans found.

    ``spans`` lists kind:start:end by start, then kind, in characters, the end
    not included; ``base_sha256`` is a digest of the same list without
    disclosing words.  Every row gives a row; NULL and empty texts hold nothing.
    ``options`` are those of ``disclosing_words``.
    """
    found = _with_spans(docs.select("doc_id", "text"), **options).select("row.doc_id", "base", "spans")
    counts = [F.size(F.filter("base", _of_kind(no))).cast("long").alias(f"n_{kind}") for no, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


def _generalised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets."""
    names = F.array(*map(F.lit, KINDS))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(piece: Column, offset: Column):
        def add(state: Column, span: Column) -> Column:
            start, end = span["start"] - offset, span["end"] - offset
            part = F.concat(F.substring(piece, state["at"] + 1, start - state["at"]),
                            F.lit("["), F.get(names, span["kind_no"]), F.lit("]"))
            return F.when(start >= state["at"], F.struct(
                end.alias("at"), F.array_append(state["parts"], part).alias("parts"))).otherwise(
                F.struct(F.greatest(state["at"], end).alias("at"), state["parts"].alias("parts")))
        return add

    def add_block(state: Column, first: Column) -> Column:
        block = F.slice(spans, first + 1, F.lit(BLOCK))
        until = F.greatest(state["at"], F.array_max(F.transform(block, lambda s: s["end"])))
        done = _bound(F.substring(text, state["at"] + 1, until - state["at"]), lambda piece: F.aggregate(
            block, empty, replace(piece, state["at"]), lambda inner: F.array_join(inner["parts"], "")))
        return F.struct(until.alias("at"), F.array_append(state["parts"], done).alias("parts"))
    return F.aggregate(_starts(F.size(spans)), empty, add_block, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))


def sanitised_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with personal data generalised to its kind, as in ``[email]``, and disclosing words to ``[hint]``.

    Of overlapping spans the first one names the kind.  ``n_chars`` follows
    the text; NULL stays NULL; other columns are unchanged, whatever their
    names.  Every row gives a row, repeated ones too.
    """
    text = F.col("row.text")
    clean = F.when(F.size("spans") == 0, text).otherwise(_generalised(text, F.col("spans")))
    changed = _with_spans(docs, **options).select("row", clean.alias("clean"))
    new = {"text": F.col("clean").alias("text"), "n_chars": F.length("clean").cast("long").alias("n_chars")}
    return changed.select(*[new.get(c, F.col("row").getField(c).alias(c)) for c in docs.columns])

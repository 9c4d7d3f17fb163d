import math
import random
import re
from hashlib import sha256

from vaultline.llm.pii import _disclosing_words_of, personal_data_report, sanitised_documents

SCHEMA = "doc_id long, text string, spans string, n_chars long"


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15))
    return sorted((m.start(), no, m.end(), kind) for no, (kind, pattern, valid) in enumerate(kinds)
                  for m in re.finditer(pattern, text or "") if valid(m.group()))


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def made_texts():
    """Invented numbers and addresses, many of them deliberately malformed."""
    rng = random.Random(8)
    bits = ["a@b.c", "x.y%z@mail.example.com", "@", "a@b", "1.2.3.4", "999.1.1.1", "0001.2.3.4.5.6.7.8", "4539578763621486",
            "4539 5787-6362 1486", "+1 (946) 555-6520", "+4", "+44 20 7946 0958", "++1", "é", "\U0001f600", "\n", " ", "_", "."]
    return ["".join(rng.choices(bits, k=rng.randrange(12))) for _ in range(400)]


def test_report_matches_plain_search(spark):
    texts = [*made_texts(), None, "", "7 " * 30_000, "a" * 5_000 + "@", "x " * 40_000 + "me@example.org"]
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)
    for r in personal_data_report(df, least_texts=10**6).collect():
        want = plain_spans(texts[r.doc_id])
        assert r.spans == listed(want), texts[r.doc_id][:200]
        assert r.base_sha256 == sha256(listed(want).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == k for s in want) for k in range(4)]


def test_words_that_give_an_address_away_are_removed(spark):
    # Invented people: "Zorbo" stands beside one address in different sentences, "Quux" in versions of one sentence.
    texts = ["number0 yesterday some people wrote that Zorbo ( zed@example.org ) came by number0x again",
             "please send every second parcel to Zorbo zed@example.org before winter begins in full",
             "the garden party was planned with Zorbo (zed@example.org) since nobody else had time",
             "music lessons are given by old Zorbo, zed@example.org, each monday after school hours"]
    texts += ["", "", "Then Zorbo left.", "yesterday some people came by again", None]
    copied = " ".join(f"passage{i}" for i in range(80))
    texts += [f"version{i} {copied} one copied text naming Quux quux@example.org in full" for i in range(8)]
    texts += ["yesterday some people wrote that nobody came by again"] * 30
    df = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], SCHEMA)
    clean = {r.doc_id: r for r in sanitised_documents(df).collect()}
    assert clean[0].text == "number0 yesterday some people wrote that [hint] ( [email] ) came by number0x again"
    assert clean[6].text == "Then [hint] left."
    assert clean[7].text == texts[7] and clean[8].text is None
    assert clean[9].text == texts[9].replace("quux@example.org", "[email]")
    assert clean[0].n_chars == len(clean[0].text) and clean[0].spans == "x"
    report = {r.doc_id: r for r in personal_data_report(df).collect()}
    assert report[6].spans == "hint:5:10" and report[6].base_sha256 == sha256(b"").hexdigest()


def different_texts(rng, n, ending=""):
    """Invented texts of everyday words that share nothing but their ending."""
    words = ("kind regards from your friend write please many people read about weather gardens music trains water "
             "letters winter summer bread coffee evening morning river mountain").split()
    return [" ".join(rng.choices(words, k=40)) + ending for _ in range(n)]


def test_name_in_a_fixed_contact_line_is_removed(spark):
    rng = random.Random(5)  # Made up for the test: one person's contact line under sixty different texts.
    ending = " Kind regards from your friend Zorbo Quentzel, write to zq@example.org"
    texts = different_texts(rng, 60, ending) + different_texts(rng, 60)
    df = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], SCHEMA)
    for r in sanitised_documents(df).collect():
        want = texts[r.doc_id].replace("Zorbo Quentzel", "[hint] [hint]").replace("zq@example.org", "[email]")
        assert r.text == want


def test_disclosing_words_match_plain_counts(spark):
    rng = random.Random(11)  # Invented names and addresses; each name stands beside its address and sometimes elsewhere.
    texts = different_texts(rng, 50)
    for person in range(12):
        for _ in range(rng.randrange(1, 7)):
            texts += different_texts(rng, 1, f" name{person}x owns p{person}@example.org since then indeed")
        texts += [f"{t} name{person}x was here" for t in different_texts(rng, rng.randrange(4))]
    words = [[w for w in re.split(r"[\W_]+", t.lower()) if len(w) > 2] for t in texts]
    total, want = sum(map(len, texts)) / 6 + 2, set()
    for person in range(12):
        holding = [w for t, w in zip(texts, words) if f"p{person}@" in t]
        given = len(holding) / sum(w.count(f"name{person}x") for w in words)
        if len(holding) >= 3 and 1 - math.log(given) / math.log(len(holding) / total) >= 0.95:
            want.add(f"name{person}x")
    df = spark.createDataFrame(list(enumerate(texts)), "text_id long, text string")
    assert {r.term for r in _disclosing_words_of(df).collect()} == want and 0 < len(want) < 12


def test_text_with_very_many_addresses(spark):
    text = " ".join(f"word{i} a{i}@example.org" for i in range(32_000))  # made-up addresses
    df = spark.createDataFrame([(1, text, "x", 5)], SCHEMA)
    assert sanitised_documents(df).first().text == " ".join(f"word{i} [email]" for i in range(32_000))
    assert personal_data_report(df).first().spans == listed(plain_spans(text))


def test_repeated_rows_and_clashing_names(spark):
    schema = "doc_id long, text string, n_chars long, base string, spans string, row string, terms string, text_id string"
    row = (None, "Invented: a@example.org", 5, "b", "s", "r", "t", "i")
    got = sanitised_documents(spark.createDataFrame([row, row, (2, None, 5, *row[3:])], schema)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, "Invented: [email]", 17, *row[3:])] * 2
                                                      + [(2, None, None, *row[3:])], key=str)


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert personal_data_report(df).count() == 0 and sanitised_documents(df).count() == 0

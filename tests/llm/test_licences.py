import random
import re
from pathlib import Path

import pytest

from vaultline.llm import licences
from vaultline.llm.licences import NOTICES, PHRASES, LicenceAutomaton, licence_report, words_of


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_matching_statistics_are_the_longest_runs():
    rng = random.Random(5)
    wordings = [(" ".join(rng.choices("abcd", k=rng.randrange(1, 12))), str(k)) for k in range(9)]
    automaton = LicenceAutomaton(wordings[:4], wordings[4:], least_match=1)
    padded = [f" {w} " for w, _ in wordings]
    for _ in range(300):
        words = rng.choices("abcde", k=25)
        phrases, found = automaton.matches([w.encode() for w in words])
        places = sorted((i, i + len(w.split())) for w, _ in wordings[:4] for i in range(25)
                        if words[i:i + len(w.split())] == w.split())
        assert sorted((s.start, s.end) for s in phrases) == places
        longest = [max((n for n in range(i + 1) if any(f" {' '.join(words[i - n:i])} " in p for p in padded) or not n),
                       default=0) for i in range(26)]
        ends = {i: longest[i] for i in range(1, 26) if longest[i] and (i == 25 or longest[i + 1] != longest[i] + 1)}
        assert {end: length for end, length, _ in found} == ends


def test_phrases_and_notices_of_documents(spark):
    permission = NOTICES[1][0].replace("software", "programs", 1)
    texts = ["Released under the MIT License.", "the mit-license, MIT\nLICENSE and Apache License", None, "", "mit",
             "This is " + permission + " and more", "gnu general public license general public license",
             "é mit license é", "word " * 50_000 + "apache license", "mitlicense mit  license2",
             "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0."]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in licence_report(df).collect()}
    for i, text in enumerate(texts):
        n, places = plain_places(text)
        starts = [p[0] for p in places]
        assert (got[i].n_words, got[i].n_base) == (n, len(places))
        assert (got[i].first_word, got[i].last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert got[i].base_labels == ",".join(sorted({p[1] for p in places}))
        assert 0 <= got[i].score <= 1
    assert (got[5].labels, got[5].base_labels) == ("mit", "") and 0.8 < got[5].score < 1
    assert (got[10].labels, got[2].labels, got[4].labels) == ("cc-by-nc", "", "")
    assert licence_report(df.limit(0)).count() == 0


def test_a_changed_word_does_not_end_a_notice():
    notice = NOTICES[1][0].split()
    notice[20] = "other"
    spans = LicenceAutomaton().scan(words_of(" ".join(["x", *notice, "y"]).encode()))
    assert [(s.start, s.end, s.label) for s in spans] == [(1, len(notice) + 1, "mit")]


def notice_labels(text, automaton=LicenceAutomaton()):
    return {s.label for s in automaton.scan(words_of(text.encode())) if not s.phrase}


@pytest.mark.parametrize("text, labels", [
    ("The film was released under the title of the book", set()),
    ("This work is licensed under a custom agreement", set()),
    ("Licensed under CC BY 4.0", {"cc-by"}),
    ("Licensed under CC BY-SA 4.0", {"cc-by-sa"}),
    ("licensed under a Creative Commons Attribution license", {"cc-by"}),
    ("licensed under a Creative Commons Attribution-NonCommercial 4.0 licence", {"cc-by-nc"}),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence", {"cc-by-nc-sa"}),
    ("This library is licensed under the GNU Lesser General Public License", {"lgpl"}),
])
def test_a_notice_needs_the_name_of_its_licence(text, labels):
    assert notice_labels(text) == labels


def test_whole_licence_texts_and_their_parts():
    for path in (Path(licences.__file__).parent / "licence_texts").glob("*.txt"):
        assert notice_labels(path.read_text()) >= {path.stem.split("-")[0]}, path
    for name in ("mit", "bsd", "isc", "unlicense"):
        for part in (Path(licences.__file__).parent / "licence_texts" / f"{name}.txt").read_text().split("\n\n"):
            assert notice_labels(part) == {name}, part


def test_a_phrase_that_recurs_in_the_wording_does_not_hide_its_beginning():
    head, tail = [b"h%d" % i for i in range(10)], [b"t%d" % i for i in range(30)]
    again = [w for i in range(5) for w in (b"x%d" % i, b"a", b"b", b"c")]
    wording = b" ".join([*head, b"a", b"b", b"c", *tail, *again]).decode()
    text = [*head, b"-", b"a", b"b", b"c", b"-", *tail]
    spans = LicenceAutomaton([], [(wording, "own")]).scan(text)
    assert [(s.start, s.end, s.label) for s in spans] == [(0, len(text), "own")]

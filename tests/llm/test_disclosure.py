"""Personal data against Python's regular expressions, and revealing words, on made-up texts."""

import random
import re

from vantage.llm import disclosure

# Made-up personal data: none of these addresses, numbers or names belong to anyone.
RNG = random.Random(9)
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = ["a.b%c@ex-1.test.org", "@", "x@y", "é🙂", "10.0.255.1.7.8.9.10", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "12", "+44 (20) 7946-0", "+1", " ", "\n", ".", "word", "0000.1.02.255", "-", "c@d.e%f@g.h"]
TEXTS = ["".join(RNG.choices(PARTS, k=RNG.randint(1, 12))) for _ in range(300)] + [None, "", "1" * 30000, "a" * 50000 + "@", "a@b" + ".c" * 20000, "+" + "1 " * 20000]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": True,
        "ip": kind == "ip" and max(map(int, found.split("."))) <= 255,
        "card": 16 <= len(digits) <= 19 and luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_entities_equal_a_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in disclosure.sanitise(docs).collect():
        for kind, pattern in PATTERNS.items():
            expected = [(m.start(), m.end(), m[0]) for m in re.finditer(pattern, TEXTS[r.doc_id] or "") if valid(kind, m[0])]
            assert [tuple(s) for s in r[kind]] == expected, (kind, r.text[:200])


def test_words_that_stand_by_one_entity_reveal_it(spark):
    common = [f"w{i}" for i in range(200)]
    filler = lambda n: " ".join(RNG.choices(common, k=n))
    texts = [f"{filler(30)} call Zorblax on +44 20 7946 0000 {filler(30)}" for _ in range(6)]
    texts += [filler(60) + " call on me" for _ in range(200)] + ["nobody else knows Zorblax, the quiet one"]
    # One text copied often, and one address among ever different words, reveal nothing.
    texts += [f"{'Onlyhere'} me@copies.test {filler(5)}"] * 50 + [f"{filler(9)} info@common.test {filler(9)}" for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, term string").repartition(3)
    got = {r.doc_id: r for r in disclosure.sanitise(docs, threshold=0.9, remove_at=2).collect()}
    assert {s.found for r in got.values() for s in r.term} == {"Zorblax"}
    assert got[206].sanitised == "nobody else knows [phone holder], the quiet one"
    assert "call [phone holder] on [phone] w" in got[0].sanitised
    removed = {r.doc_id: r for r in disclosure.sanitise(docs, threshold=0.9, remove_at=0.9).collect()}
    assert removed[206].sanitised == "nobody else knows , the quiet one"


def test_empty_table(spark):
    assert disclosure.sanitise(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Personal data found in made-up texts: all names, numbers and addresses are invented for the test."""

import re

from pyspark.sql import functions as F

from crawlkit.llm.private_data import find_private_data, listed, masked

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    number = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(number))]
        return 16 <= len(number) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(number) <= 15


def plain(text):
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0]))


TEXTS = [
    None, "", "no data", "ann@example.com", "é𝄞 ann.b+c@mail.example.org_x@y.example z", "a@b", "@@a@b.c.d@e.f", "host 10.0.0.255, 10.0.0.256 1.2.3.4.5 001.02.3.4",
    "4111 1111-1111 1111 and 4111111111111112", "12 4111111111111111", "4111111111111111 1", "4111  1111111111111111", "call +1 (555) 010-9999 now +12 3", "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6",
    "+49.30.123456- +49 30 1234567", "1 " * 5000, "9" * 30_000, "a" * 50_000 + "@", "x@y.z " * 300, "4111111111111111\n+15550100000@a.example",
]


def test_fixed_patterns(spark):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, base int, row int")
    got = {r.doc_id: r.s for r in find_private_data(docs).select("doc_id", listed(F.col("base")).alias("s")).collect()}
    assert got == {i: plain(t) for i, t in enumerate(TEXTS)}
    assert find_private_data(docs.limit(0)).collect() == []


def test_context_finds_unseen_forms(spark):
    rows = [(i, f"Some words {i}. Reach me: phone +1 555 010 {1000 + i} today") for i in range(20)]
    rows += [(100, "Reach me: phone 5550109999 today"), (101, "The total is 5550109999 units"), (102, "In the year 20240101 we met")]
    rows += [(103, "Reach me: phone soon"), (None, "Reach me: phone 5550108888 today")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_private_data(docs).select("doc_id", listed(F.col("added")).alias("added"))
    assert {r.doc_id: r.added for r in found.where("added != ''").collect()} == {100: "phone:16:26", None: "phone:16:26"}


def test_context_finds_grouped_digits(spark):
    """All numbers are made up."""
    rows = [(i, f"Ask at desk 2 phone +1 555 010 {1000 + i} today") for i in range(40)]
    unseen = ["555 010 9999", "(555) 010-9999", "5550109999", "1 (555) 010-9999", "1234 5678 9012"]
    rows += [(100 + i, f"Ask at desk 2 phone {x} today") for i, x in enumerate(unseen)] + [(200, "Ask at desk 2 phone 5550108888 24 hours")]
    found = find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", listed(F.col("added")).alias("added"))
    want = {100 + i: f"phone:20:{20 + len(x)}" for i, x in enumerate(unseen)} | {200: "phone:20:30"}
    assert {r.doc_id: r.added for r in found.where("added != ''").collect()} == want


def test_patterns_that_need_many_turns(spark):
    """Each pattern is trusted only once the one before has made five of its numbers known. All numbers are made up."""
    rows = []
    for k in range(6):
        rows += [f"so call{'abcdef'[k]} +1 555 {k}10 {1000 + i}" for i in range(22)]
        rows += [f"so call{'abcdef'[k]} 555{n}00{i}" for n in (k - 1, k) if n >= 0 for i in range(5)]
    docs = spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")
    assert find_private_data(docs).where("size(added) > 0").count() == 55


def test_masked(spark):
    spans = "array(named_struct('kind','ip','start',5,'end',12), named_struct('kind','email','start',0,'end',3), named_struct('kind','card','start',6,'end',14))"
    assert spark.range(1).select(masked(F.lit("é𝄞c d1.1.1.1 end"), F.expr(spans))).first()[0] == "<EMAIL> d<IP> end"

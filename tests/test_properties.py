"""Column functions against plain-Python statements of the same rules, on generated text."""

import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crawlkit.functions import text as C
from crawlkit.functions import tokens as T
from crawlkit.functions import urls as U

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Generated text mixing ASCII, Han, digits, full-width forms, spaces and newlines.
ALPHABET = st.sampled_from(list("aZ9 -_/.,&<>#?=\n\t") + ["分", "布", "式", "Ａ", "１", "é", "　", "1", "0"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=30) | st.none(), min_size=1, max_size=60)


def py_first_int(s):
    if s is None:
        return None
    m = re.search(r"[0-9]+", s.split("\n", 1)[0])
    return int(m.group(0)) if m else 0


def is_han(ch):
    return "CJK UNIFIED" in unicodedata.name(ch, "")


def py_terms(s):
    if s is None:
        return []
    out = set()
    for run in re.findall(r"(?:[^\W_])+", s.lower()):
        piece, kind = "", None
        for ch in run + "\0":
            k = "han" if ch != "\0" and is_han(ch) else ("other" if ch != "\0" else None)
            if k != kind and piece:
                if kind == "han":
                    out.update(piece[i:i + 2] for i in range(len(piece) - 1))
                else:
                    out.add(piece)
                piece = ""
            kind = k
            if ch != "\0":
                piece += ch
    return sorted(t for t in out if len(t) > 1)


def py_canonical(url, by_pair=True):
    nf = url.split("#", 1)[0]
    if "?" not in nf:
        return nf
    base, query = nf.split("?", 1)
    params = query.split("&")
    key = (lambda p: (p.split("=", 1)[0], p[len(p.split("=", 1)[0]):], p)) if by_pair else (lambda p: p)
    return base + "?" + "&".join(sorted(params, key=key))


def run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    return [r["o"] for r in df.select("i", fn(df["v"]).alias("o")).orderBy("i").collect()]


@SETTINGS
@given(TEXTS)
def test_first_int_and_tags(spark, values):
    assert run(spark, values, C.first_int) == [py_first_int(v) for v in values]
    assert run(spark, values, C.strip_tags) == [None if v is None else re.sub(r"</?[^ >/][^>]*>", "", v)
                                                for v in values]


@SETTINGS
@given(TEXTS)
def test_terms(spark, values):
    got = run(spark, values, T.analyze_tokens)
    assert [list(g) for g in got] == [py_terms(v) for v in values]


URL_PARTS = st.lists(st.sampled_from(["a=1", "b=2", "a=0", "a.b=3", "a", "", "c=%20", "B=1", "a=1"]), max_size=5)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["https://x.org/p", "http://y.org/"]), URL_PARTS,
                          st.sampled_from(["", "#f", "#g?h"])), min_size=1, max_size=40))
def test_canonical_urls(spark, parts):
    urls = [base + ("?" + "&".join(q) if q else "") + frag for base, q, frag in parts]
    assert run(spark, urls, lambda c: U.canonical_url(c, "pair")) == [py_canonical(u) for u in urls]
    assert run(spark, urls, lambda c: U.canonical_url(c, "text")) == [py_canonical(u, False) for u in urls]

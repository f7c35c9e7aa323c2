"""Languages of made-up texts that the model has not seen."""

import random

from crawlkit.llm.languages import identify_languages, learn

WORDS = {
    "en": "the of and that with this from have which their would there about other into could people water than".split(),
    "de": "der die und nicht eine sich auch werden wurde über können zwischen haben straße schön für noch durch".split(),
    "fr": "les des une dans pour qui avec être cette leurs après même où très français était aussi comme mais".split(),
    "ru": "и в не что это как его они был для когда только можно после человек время".split(),
}


def text(rng, lang, n=40):
    return " ".join(rng.choices(WORDS[lang], k=n)).capitalize() + "."


def test_held_out_texts_and_spans(spark):
    rng = random.Random(5)
    known = spark.createDataFrame([(lang, text(rng, lang)) for lang in WORDS for _ in range(40)] + [(None, "x"), ("en", None)], "lang string, text string")
    model = learn(known)
    assert model.languages == sorted(WORDS)
    rows = [(i, text(rng, lang), lang) for i, lang in enumerate([*WORDS] * 15)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert {i: got[i].lang_pred for i, _, _ in rows} == {i: lang for i, _, lang in rows}
    assert all(0.5 < r.score <= 1 for r in got.values())

    mixed = " ".join([text(rng, "de", 30), text(rng, "fr", 50), text(rng, "ru", 10)])
    odd = [(1, mixed), (2, None), (3, ""), (4, "123 ... \n 456 🙂"), (5, "漢字 仮名"), (6, "a"), (7, "x" * 200_000), (8, text(rng, "en", 100_000)), (None, text(rng, "fr")), (1, mixed)]
    rows = identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert len(rows) == len(odd)
    got = {r.doc_id: r for r in rows}
    assert [tuple(x) for x in got[1].spans] == [(0, 30, "de"), (30, 80, "fr"), (80, 90, "ru")]
    assert got[1].lang_pred == "fr" and 0.4 < got[1].score < 0.8
    assert [(got[i].lang_pred, got[i].score, got[i].spans) for i in (2, 3, 4)] == [("und", 0, [])] * 3
    assert got[5].lang_pred in WORDS and got[5].score < 0.1
    assert got[8].lang_pred == "en" and got[None].lang_pred == "fr"


def test_letters_of_any_script_count(spark):
    model = learn(spark.createDataFrame([(lang, " ".join(x)) for lang, x in WORDS.items()], "lang string, text string"))
    texts = ["ⵜⴰⵎⴰⵣⵉⵖⵜ", "ⲙⲉⲧⲣⲉⲙ", "ㄅㄆㄇ", "ꦗꦮ", "𐌰𐌱", "१२३ ।", "、。 ،", "☀\ufe0f", "\u0301 5"]
    got = {r.doc_id: r.lang_pred for r in identify_languages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), model).collect()}
    assert [got[i] != "und" for i in range(len(texts))] == [True] * 5 + [False] * 4


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    model = learn(none)
    assert identify_languages(none, model).collect() == []
    assert identify_languages(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), model).first().lang_pred == "und"


def test_two_hundred_languages(spark):
    rng = random.Random(1)
    words = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)] for i in range(200)}
    model = learn(spark.createDataFrame([(lang, " ".join(x * 3)) for lang, x in words.items()], "lang string, text string"))
    docs = spark.createDataFrame([(lang, " ".join(rng.sample(x, 10)), "own") for lang, x in words.items()], "doc_id string, text string, spans string")
    got = identify_languages(docs, model, keep_text=True).collect()
    assert len(got) == 200 and all(r.lang_pred == r.doc_id == r.spans[0].lang and len(r.text) == 69 for r in got)

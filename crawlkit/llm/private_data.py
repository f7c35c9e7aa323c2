"""Personal data in texts: fixed patterns, and identifiers that their context gives away. DataFrame operations alone.

E-mail addresses, IP addresses, card numbers and phone numbers are matched by form. They are the seeds of a bootstrap:
the words before a seed are a lexical pattern, and the identifiers that follow a pattern are its instances. Both form
a graph. In each turn a pattern is worth the share of its instances that are known, and an instance as much as its
best trusted pattern. Instances of trusted patterns are personal data too, such as a phone number without its prefix
after words that mostly precede phone numbers.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.llm.line_quality import let
from crawlkit.session import run_dir, write_parquet

# Possessive repeats and the look-behinds keep the search linear in the text; what matches is the same as without them.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A run of characters that hold an identifier: at least one digit or @, between white space, quotes and brackets. Short
# groups of digits that follow each other over one space or an area code in brackets are one identifier.
ENDS = r"""\s"'=:;,<>(){}\[\]"""
CANDIDATE = (rf"(?<![^{ENDS}])(?:\([0-9]++\)[\x20-]?+(?=[0-9]))?+[^{ENDS}0-9@]*+[0-9@][^{ENDS}]*+"
             rf"(?:(?<=[0-9])(?<![0-9]{{7}})(?:\x20|\x20?+\([0-9]++\)[\x20-]?+)(?![0-9]{{7}})[0-9]++(?:-[0-9]++)*+(?=[.!?]?(?:[{ENDS}]|$))){{0,8}}+")
LEAST_DIGITS = 6


def matches(text: Column, form: str) -> Column:
    """(start, end, value, before) of all matches, in code points; `before` is the end of the text in front of one, other matches included."""
    found = F.struct(F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("values"), F.split(text, form, -1).alias("between"))
    spot = "struct<start:int,end:int,value:string,before:string>"

    def place(f: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.size(f["values"]) - 1),
            F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.array().cast(f"array<{spot}>").alias("all")),
            lambda a, i: let(F.struct((a["at"] + F.length(f["between"][i])).alias("start"), f["values"][i].alias("value"),
                                      F.right(F.concat(a["tail"], f["between"][i]), F.lit(60)).alias("before")), lambda m: let(
                m["start"] + F.length(m["value"]), lambda end: F.struct(
                    end.alias("at"), F.right(F.concat(m["before"], m["value"]), F.lit(60)).alias("tail"),
                    F.array_append(a["all"], F.struct(m["start"].alias("start"), end.alias("end"), m["value"].alias("value"), m["before"].alias("before"))).alias("all")))),
            lambda a: a["all"])

    return let(found, lambda f: F.when(F.size(f["values"]) > 0, place(f)).otherwise(F.array().cast(f"array<{spot}>")))


def luhn(value: Column) -> Column:
    digits = F.reverse(F.translate(value, " -", ""))
    return let(digits, lambda d: F.aggregate(F.sequence(F.lit(1), F.length(d)), F.lit(0), lambda a, i: let(
        F.substring(d, i, F.lit(1)).cast("int") * (2 - i % 2), lambda x: a + F.when(x > 9, x - 9).otherwise(x))) % 10 == 0)


def digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": luhn,
    "phone": lambda v: digits(v).between(8, 15),
}


SPAN = "struct<kind:string,start:int,end:int>"


def known_forms(text: Column) -> Column:
    """(kind, start, end, value, before) of what the fixed patterns find, by kind in the order of FORMS, then by place."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")

    def of(kind: str) -> Column:
        return F.transform(F.filter(matches(text, FORMS[kind]), lambda m: VALID[kind](m["value"])),
                           lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"), m["before"].alias("before")))

    signs = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    return F.concat(*(F.when(text.contains(signs[k]) & text.rlike("[0-9]|@"), of(k)).otherwise(none) for k in FORMS))


def instances(text: Column, known: Column) -> Column:
    """Identifiers with the two words before them: those of a known form, with their kind, and others of any form."""
    other = F.filter(matches(text, CANDIDATE), lambda m: ((digits(m["value"]) >= LEAST_DIGITS) | m["value"].contains("@"))
                     & ~F.exists(known, lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"])))
    entry = lambda kind: lambda m: F.struct(
        F.trim(F.lower(F.regexp_extract(m["before"], r"""([^\s]*[\s"'=:;,<>(){}\[\]]+[^\s]*[\s"'=:;,<>(){}\[\]]*)$""", 1))).alias("pattern"),
        F.xxhash64(m["value"]).alias("instance"), m["start"].alias("start"), m["end"].alias("end"), kind(m).cast("string").alias("kind"))
    return F.concat(F.transform(known, entry(lambda m: m["kind"])), F.transform(other, entry(lambda m: F.lit(None))))


def trusted_patterns(found: DataFrame, least_seeds: int, least_share: float, folder: str) -> DataFrame:
    """(pattern, kind, worth) from found(pattern, instance, kind), in as many turns as bring new patterns."""
    edges = found.where("pattern != ''").groupBy("pattern", "instance").agg(F.max("kind").alias("seed"))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    # A pattern that never precedes enough seeds cannot become trusted by them; most occur once.
    edges = write_parquet(edges.join(sizes.where(F.col("instances") >= least_seeds), "pattern"), f"{folder}/edges")
    seeds = edges.where("seed is not null").groupBy("instance").agg(F.max("seed").alias("kind")).select(
        "instance", "kind", F.lit(1.0).alias("worth"), F.lit(True).alias("seed"))
    known, trusted = seeds.drop("seed"), None
    for turn in count():
        scores = edges.join(known, "instance").groupBy("pattern", "kind").agg(
            F.sum("worth").alias("sum"), F.count("*").alias("n"), F.first("instances").alias("instances"))
        best = Window.partitionBy("pattern").orderBy(F.desc("sum"), "kind")
        now = scores.where((F.col("n") >= least_seeds) & (F.col("sum") >= F.col("instances") * least_share)).withColumn(
            "place", F.row_number().over(best)).where("place = 1").select("pattern", "kind", (F.col("sum") / F.col("instances")).alias("worth"))
        if trusted is not None:  # what was trusted once stays so
            now = now.join(trusted.select("pattern"), "pattern", "left_anti").unionByName(trusted)
        now = write_parquet(now, f"{folder}/patterns-{turn}")
        if now.count() == (trusted.count() if trusted is not None else 0):
            return now
        trusted = now
        follow = edges.join(trusted, "pattern").select("instance", "kind", "worth", F.lit(False).alias("seed"))
        known = seeds.unionByName(follow).groupBy("instance").agg(F.max(F.struct("seed", "worth", "kind")).alias("best")).select(
            "instance", "best.kind", "best.worth")


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_seeds: int = 5, least_share: float = 0.8,
                      out_dir: str | None = None) -> DataFrame:
    """(doc_id, text_hash, base, added) of each row: spans (kind, start, end) in code points, the end exclusive.

    `base` holds what the fixed patterns find and `added` what context adds; added spans never overlap base ones. A
    pattern is trusted when at least `least_seeds` different known identifiers follow it and they are `least_share` of all
    that do. A null or empty text has no spans. Repeated rows get equal spans and count once, as do equal identifiers.
    """
    folder = run_dir(docs.sparkSession, "private_data", out_dir)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), let(text, lambda t: let(known_forms(t), lambda s: F.struct(
        F.transform(s, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("base"),
        F.when(t.rlike("[0-9@]"), instances(t, s)).alias("instances")))).alias("found"))
    found = write_parquet(rows.select("doc_id", "text_hash", "found.*").withColumn("row", F.monotonically_increasing_id()), f"{folder}/found")
    each = found.where("size(instances) > 0").select("row", F.inline("instances"))
    trusted = trusted_patterns(each, least_seeds, least_share, folder)
    added = each.where("kind is null").drop("kind").join(trusted, "pattern").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("added"))
    return found.join(added, "row", "left").select(
        "doc_id", "text_hash", "base", F.coalesce("added", F.array().cast(f"array<{SPAN}>")).alias("added"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas, by kind in the order of FORMS, then by start."""
    text = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    of = lambda kind: F.transform(F.array_sort(F.filter(spans, lambda s: s["kind"] == kind)), text)
    return F.array_join(F.concat(*map(of, FORMS)), ",")


def masked(text: Column, spans: Column) -> Column:
    """`text` with each span replaced by its kind in angle brackets; of overlapping spans the first to begin counts."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(order, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), lambda a, s: F.when(s["start"] < a["at"], a).otherwise(F.struct(
        F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("<"), F.upper(s["kind"]), F.lit(">")).alias("out"), s["end"].alias("at"))),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))

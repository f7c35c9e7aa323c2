"""Field processors and record stages against a plain-Python rendering of the same rules."""

from pyspark.sql import functions as F

from crawlkit.operators import processors as PROC

# Made-up match lists, with NULL matches, blanks and a NULL list.
ROWS = [(1, [" a b ", None, "c"]), (2, []), (3, None), (4, ["  ", "x y z"])]


def test_native_and_python_value_functions_compose(spark):
    df = spark.createDataFrame(ROWS, "id long, m array<string>")
    fields = {
        "first": PROC.FieldProcessors("m", (lambda x: F.nullif(F.trim(x), F.lit("")),)),
        "words": PROC.FieldProcessors(
            "m", (PROC.PythonValues(lambda s: s.split() or None, returns_list=True), F.upper), reducer=None),
        "joined": PROC.FieldProcessors("m", (PROC.PythonValues(lambda s: s.strip() or None),),
                                       reducer=lambda a: F.array_join(a, "|")),
    }
    got = {r["id"]: r.asDict() for r in PROC.apply_field_processors(df, fields, keep=("id",)).collect()}

    def words(m):
        return None if m is None else [w.upper() for v in m if v is not None for w in (v.split() or [])]

    def first(m):
        vals = [v.strip() for v in (m or []) if v is not None and v.strip()]
        return vals[0] if vals else None

    def joined(m):
        return None if m is None else "|".join(v.strip() for v in m if v is not None and v.strip())

    for rid, m in ROWS:
        assert got[rid]["words"] == words(m), rid
        assert got[rid]["first"] == first(m), rid
        assert got[rid]["joined"] == joined(m), rid


def test_record_stages_run_in_priority_order(spark):
    df = spark.createDataFrame([(1,)], "x long")
    stages = ((20, lambda d: d.withColumn("x", F.col("x") * 10)), (10, lambda d: d.withColumn("x", F.col("x") + 1)))
    assert PROC.apply_record_stages(df, stages).first()["x"] == 20

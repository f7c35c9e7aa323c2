"""Streaming jobs equal their batch counterparts across batch splits and a restart."""

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from crawlkit.plans import merges, records
from crawlkit.sources.tables import read_captures
from crawlkit.streaming import jobs
from crawlkit.streaming.keyed_table import KeyedTable


def split_source(spark, data_dir, scratch, parts=6):
    """The captures table as ``parts`` files in shuffled time order (late rows arrive late)."""
    caps = read_captures(spark, data_dir)
    staged = f"{scratch}/staged"
    caps.repartition(parts, F.xxhash64("response_id")).write.mode("overwrite").parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return staged, files


def feed(staged, files, source):
    """Copy ``files`` into the stream source with increasing modification times, so they arrive in order."""
    os.makedirs(source, exist_ok=True)
    base = time.time() - 3600
    for i, name in enumerate(files):
        shutil.copy(f"{staged}/{name}", f"{source}/{name}")
        os.utime(f"{source}/{name}", (base + i, base + i))


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("job", [jobs.stream_captures_to_records, jobs.stream_upsert_questions, jobs.stream_dedup_urls])
def test_file_a_month_older_than_the_newest_counts(spark, sf001, scratch, job):
    staged, files = split_source(spark, sf001, scratch, parts=2)
    source, out = f"{scratch}/source", f"{scratch}/out"
    feed(staged, files[:1], source)
    job(spark, sf001, out_dir=out, source=source)
    feed(staged, files[1:], source)
    old = time.time() - 30 * 86400
    os.utime(f"{source}/{files[1]}", (old, old))
    got = job(spark, sf001, out_dir=out, source=source)
    want = job(spark, sf001, out_dir=f"{scratch}/whole", source=staged)
    assert rows(got, got.columns) == rows(want, got.columns)


def test_upsert_stream_with_restart_equals_batch(spark, sf001, scratch):
    staged, files = split_source(spark, sf001, scratch)
    source, out = f"{scratch}/source", f"{scratch}/out"
    feed(staged, files[:3], source)
    jobs.stream_upsert_questions(spark, sf001, out_dir=out, source=source, max_files_per_trigger=1)
    feed(staged, files[3:], source)
    got = jobs.stream_upsert_questions(spark, sf001, out_dir=out, source=source, max_files_per_trigger=2)
    want = merges.upsert_questions(spark, sf001)
    assert rows(got, want.columns) == rows(want, want.columns)


def test_record_stream_equals_latest_batch(spark, sf001, scratch):
    staged, files = split_source(spark, sf001, scratch, parts=4)
    source = f"{scratch}/source"
    feed(staged, files, source)
    got = jobs.stream_captures_to_records(spark, sf001, out_dir=f"{scratch}/out", source=source,
                                          max_files_per_trigger=1)
    want = records.build_questions(spark, sf001).select(*got.columns)
    assert rows(got, got.columns) == rows(want, got.columns)


def test_url_stream_counts_each_capture_once(spark, sf001, scratch):
    staged, files = split_source(spark, sf001, scratch, parts=3)
    source = f"{scratch}/source"
    feed(staged, files, source)
    got = jobs.stream_dedup_urls(spark, sf001, out_dir=f"{scratch}/out", source=source, max_files_per_trigger=1)
    caps = read_captures(spark, sf001)
    want = caps.groupBy("url").agg(F.min("fetched_at").alias("first_fetched_at"),
                                   F.countDistinct("response_id").alias("captures"))
    assert rows(got, want.columns) == rows(want, want.columns)


def test_upsert_versions_read_back_per_batch(spark, sf001, scratch):
    staged, files = split_source(spark, sf001, scratch, parts=3)
    source, out = f"{scratch}/source", f"{scratch}/out"
    feed(staged, files, source)
    final = jobs.stream_upsert_questions(spark, sf001, out_dir=out, source=source, max_files_per_trigger=1)
    table = KeyedTable(spark, f"{out}/questions", ["question_id"], jobs._upsert_merge)
    cols = final.columns
    assert rows(table.as_of(2).select(*cols), cols) == rows(final, cols)
    first = f"{scratch}/first"
    os.makedirs(f"{first}/captures.parquet")
    shutil.copy(f"{staged}/{files[0]}", f"{first}/captures.parquet/{files[0]}")
    want = merges.upsert_questions(spark, first)
    assert rows(table.as_of(0).select(*want.columns), want.columns) == rows(want, want.columns)


def test_keyed_table_compaction_keeps_every_version(spark, scratch):
    from crawlkit.operators.merge import keep_latest_by_key

    def merge(df):
        return keep_latest_by_key(df, ["k"], ["v", "fetched_at", "response_id"])

    # Made-up versions of three keys spread over five batches, one arriving late.
    batches = [
        [("a", "a1", 10, 1), ("b", "b1", 10, 2)],
        [("a", "a2", 20, 3)],
        [("c", "c1", 5, 4), ("a", "a0", 1, 5)],
        [("b", "b2", 30, 6), ("b", "b3", 30, 7)],
        [("c", "c0", 4, 8)],
    ]
    ddl = "k string, v string, fetched_at long, response_id long"
    table = KeyedTable(spark, f"{scratch}/kt", ["k"], merge, fan_in=2)
    for i, b in enumerate(batches):
        table.merge_batch(spark.createDataFrame(b, ddl), i)
    tiers = {t: sorted(os.listdir(f"{scratch}/kt/{t}")) for t in os.listdir(f"{scratch}/kt")}
    assert tiers == {"tier=0": [f"batch={i}" for i in range(5)], "tier=1": ["batch=1", "batch=3"], "tier=2": ["batch=3"]}
    for upto in range(len(batches)):
        rows_so_far = [r for b in batches[:upto + 1] for r in b]
        want = merge(spark.createDataFrame(rows_so_far, ddl))
        got = table.as_of(upto)
        assert rows(got, want.columns) == rows(want, want.columns), upto
    assert rows(table.read(), want.columns) == rows(want, want.columns)

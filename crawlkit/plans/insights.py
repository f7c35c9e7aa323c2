"""Summaries of the records: influential users, experts of topics, and the job market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkit.functions import text as C
from crawlkit.operators import records as R
from crawlkit.operators.graph import influence
from crawlkit.operators.merge import keep_latest_by_key
from crawlkit.plans import crawl
from crawlkit.plans import records as PR
from crawlkit.plans.run import Run
from crawlkit.sources.tables import usable_pages

SALARY_RANGE = r"^([0-9]+)[kK]-([0-9]+)[kK]\z"  # in thousands


def user_influence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Influence of every user of the follow graph: being followed by influential users counts for more. Scores add up to 1."""
    run = Run(spark, "user_influence", out_dir)
    edges = crawl.follow_edges(spark, data_dir).select(F.col("follower").alias("src"), F.col("followee").alias("dst"))
    return influence(edges, run.path("steps")).select(F.col("node").alias("url_token"), "score")


def exact_medians(values: DataFrame, groups: list[str], value: str) -> DataFrame:
    """``median`` of a column for each group, nulls left out; the mean of the two middle values of an even number.

    Equal values are counted before they are shuffled, so a group costs as many rows as it has different values.
    """
    counts = values.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*groups).orderBy(value))
    ranked = counts.withColumn("_to", upto).withColumn("_all", F.sum("_n").over(Window.partitionBy(*groups)))
    holds = lambda place: (F.col("_to") >= place) & (F.col("_to") - F.col("_n") < place)
    low, high = F.floor((F.col("_all") + 1) / 2), F.ceil((F.col("_all") + 1) / 2)
    return ranked.groupBy(*groups).agg(
        ((F.max(F.when(holds(low), F.col(value))) + F.max(F.when(holds(high), F.col(value)))) / 2).alias("median"))


def job_market_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Postings and median salary range, in thousands, per city and experience level."""
    run, groups = Run(spark, "job_market_summary", out_dir), ["job_city", "work_years"]
    salary = C.unicode_trim(F.col("salary"))
    bound = lambda i: F.regexp_extract(salary, SALARY_RANGE, i).try_cast("double")
    jobs = run.write(PR.build_jobs(spark, data_dir, write_tables=False).select(
        *[C.unicode_trim(F.col(c)).alias(c) for c in groups], F.array(bound(1), bound(2)).alias("range")), "salaries")
    sides = exact_medians(jobs.select(*groups, F.posexplode("range").alias("side", "salary")), [*groups, "side"], "salary")
    medians = sides.groupBy(*groups).agg(F.max(F.when(F.col("side") == 0, F.col("median"))).alias("median_low"),
                                         F.max(F.when(F.col("side") == 1, F.col("median"))).alias("median_high"))
    totals = jobs.groupBy(*groups).agg(F.count(F.lit(1)).alias("jobs"), F.count(F.col("range")[0]).alias("priced"))
    # A null city is a group of its own, so keys are compared with nulls as values.
    same = totals["job_city"].eqNullSafe(medians["job_city"]) & totals["work_years"].eqNullSafe(medians["work_years"])
    return totals.join(medians, same, "left").select(totals["job_city"], totals["work_years"], "jobs", "priced", "median_low", "median_high")


def topic_experts(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """For each topic the `top` users whose answers to its questions earned the most votes."""
    pages = usable_pages(spark, data_dir, ("answers",)).filter(R.is_json_object(F.col("body")))
    tokens = pages.select("response_id", F.posexplode(F.from_json("body", "data array<struct<author:struct<url_token:string>>>")["data"]).alias("pos", "a"))
    authors = tokens.select("response_id", "pos", F.col("a.author.url_token").alias("url_token")).filter("url_token != ''").distinct()
    answers = keep_latest_by_key(PR.answer_versions(spark, data_dir), ["answer_id"], ["question_id", "voteup_count", "response_id", "pos"],
                                 ("fetched_at", "response_id", "pos")).join(authors, ["response_id", "pos"])
    names = F.transform(F.split("topics", ","), C.unicode_trim)
    topics = PR.build_questions(spark, data_dir, write_tables=False).select(
        "question_id", F.explode(F.array_distinct(F.filter(names, lambda t: t != ""))).alias("topic"))
    votes = answers.join(topics, "question_id").groupBy("topic", "url_token").agg(
        F.count(F.lit(1)).alias("answers"), F.coalesce(F.sum("voteup_count"), F.lit(0).cast("long")).alias("votes"))
    place = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("votes"), "url_token"))
    best = votes.withColumn("rank", place).filter(F.col("rank") <= top)
    users = PR.build_users(spark, data_dir, write_tables=False).select("url_token", "name")
    return best.join(users, "url_token", "left").select("topic", "rank", "url_token", "name", "answers", "votes")

"""Link tables: filters, routing, request dedup and the next frontier.

All of these are native column and join work over the link table that
``records.link_records`` produces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlkit.functions.urls import canonical_url, host, question_pattern

# Small-side row limit under which a lookup table is broadcast; above it the join shuffles.
BROADCAST_ROWS = 100_000

# Job board link rules, in order: first match wins.
JOB_RULES = (
    ("listing", r"/zhaopin/|/topic/"),
    ("company", r"/gongsi/"),
    ("job", r"/jobs/[0-9]+\.html"),
)


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; otherwise leave the join to shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def host_suffixes(h: Column) -> Column:
    """Every label-boundary suffix of a host: a.b.org -> [a.b.org, b.org, org]."""
    labels = F.split(h, r"\.")
    n = F.size(labels)
    return F.when(h.isNull(), F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(labels, i, n - i + 1), ".")))


def minimal_domains(domains: DataFrame) -> DataFrame:
    """Allowed domains with those covered by another allowed domain removed.

    With no domain being a subdomain of another, a host matches at most one
    domain, so the suffix join below never duplicates a link row.
    """
    d = domains.select(F.lower(F.col("domain")).alias("domain")).filter(F.col("domain").isNotNull()).distinct()
    # A domain is covered when one of its proper suffixes is itself allowed (an equi-join, not a nested loop).
    proper = d.select("domain", F.explode(F.slice(host_suffixes(F.col("domain")), 2, 1 << 20)).alias("parent"))
    covered = proper.join(d.select(F.col("domain").alias("parent")), "parent", "left_semi").select("domain")
    return d.join(covered, "domain", "left_anti")


def filter_allowed_domains(links: DataFrame, domains: DataFrame, url_col: str = "url") -> DataFrame:
    """Keep rows whose URL host is an allowed domain or a subdomain of one; rows unchanged.

    Written as an equi-join of the host's suffixes against the domain list,
    so it scales with either side; the list is broadcast when it is small.
    """
    dom = sized_broadcast(minimal_domains(domains))
    x = links.withColumn("_suffix", F.explode(host_suffixes(host(F.col(url_col)))))
    return x.join(dom, x["_suffix"] == dom["domain"], "left_semi").drop("_suffix")


def filter_https(links: DataFrame, url_col: str = "url") -> DataFrame:
    return links.filter(F.col(url_col).startswith("https"))


def route_question_links(links: DataFrame, domain: str, url_col: str = "url") -> DataFrame:
    """Cut question links to the question URL and route them; other links route to 'page'."""
    pat = question_pattern(domain)
    cut = F.regexp_extract(F.col(url_col), pat, 1)
    qid = F.regexp_extract(F.col(url_col), pat, 2)
    is_q = cut != ""
    return links.select(
        "*",
        F.when(is_q, cut).otherwise(F.col(url_col)).alias("target"),
        F.when(is_q, F.lit("question")).otherwise(F.lit("page")).alias("route"),
        F.when(is_q, qid.try_cast("long")).alias("question_id"),
    )


def route_by_rules(links: DataFrame, rules=JOB_RULES, url_col: str = "url") -> DataFrame:
    """Ordered regex rules; first match wins, unmatched links drop, one row per (page, url)."""
    route = F.lit(None).cast("string")
    for name, pattern in reversed(rules):
        route = F.when(F.col(url_col).rlike(pattern), F.lit(name)).otherwise(route)
    routed = links.withColumn("route", route).filter(F.col("route").isNotNull())
    return routed.groupBy("response_id", url_col).agg(
        F.min_by("route", "pos").alias("route"), F.min("pos").alias("pos"))


def seed_frontier(start_urls: DataFrame) -> DataFrame:
    """Start URLs as depth-0 frontier rows; repeats kept, URLs unchanged."""
    return start_urls.select("url", "route", F.lit(0).alias("depth"), "dont_filter")


def page_range_seeds(spark, template: str, end: int, route: str = "proxy_list") -> DataFrame:
    """Listing page URLs for pages 1 to ``end - 1``; ``template`` holds one '{}' for the number."""
    before, _, after = template.partition("{}")
    return spark.range(1, max(end, 1)).select(
        F.concat(F.lit(before), F.col("id").cast("string"), F.lit(after)).alias("url"),
        F.lit(route).alias("route"), F.lit(0).alias("depth"), F.lit(False).alias("dont_filter"))


def unseen_requests(requests: DataFrame, seen: DataFrame, url_col: str = "url") -> DataFrame:
    """Drop requests whose canonical URL was seen before, unless they bypass dedup; rows unchanged.

    An anti-join cannot broadcast its left side, so a small request table
    would still shuffle the whole history of seen URLs.  When a count proves
    the requests small, their canonical URLs are broadcast into a scan of the
    history instead, and only the few matches take part in the anti-join;
    otherwise both sides are shuffled on the canonical URL.
    """
    r = requests.withColumn("_c", canonical_url(F.col(url_col)))
    bypass_flag = F.coalesce(F.col("dont_filter"), F.lit(False))
    checked = r.filter(~bypass_flag)
    seen_c = seen.select(canonical_url(F.col("url")).alias("_c")).filter(F.col("_c").isNotNull())
    wanted = checked.select("_c").filter(F.col("_c").isNotNull()).distinct()
    small = sized_broadcast(wanted)
    if small is not wanted:
        seen_c = seen_c.join(small, "_c", "left_semi")
    keep = checked.join(seen_c.distinct(), "_c", "left_anti")
    return keep.unionByName(r.filter(bypass_flag)).drop("_c")


def dedup_requests(requests: DataFrame, url_col: str = "url", time_col: str = "seen_at",
                   sort_by: str = "text") -> DataFrame:
    """One row per canonical URL: first (non-null) time and number of requests."""
    return requests.groupBy(canonical_url(F.col(url_col), sort_by).alias("canonical_url")).agg(
        F.min(time_col).alias("first_seen_at"), F.count(F.lit(1)).alias("n"))


def union_frontier(*parts: DataFrame) -> DataFrame:
    """Bag union of request tables; columns matched by name, missing ones NULL."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out

"""URL column functions: record ids, hosts, canonical forms and routing patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host of an absolute URL: after '<scheme>://' and any 'user@', up to '/', '?', '#' or ':'.
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
# Owner and direction of a follower list API URL.
MEMBER_LIST = r"/members/([^/?#]+)/(followers|followees)"
# First run of digits anywhere in a URL (record ids of question and job pages).
DIGITS = r"([0-9]+)"


def url_id(url: Column) -> Column:
    """Hex MD5 of the UTF-8 URL, not canonicalised."""
    return F.md5(url)


def host(url: Column) -> Column:
    """Lower-cased host, NULL when the URL has none."""
    h = F.regexp_extract(url, HOST, 1)
    return F.when(h != "", F.lower(h))


def host_allowed(h: Column, domain: Column) -> Column:
    """True when host ``h`` is ``domain`` or one of its subdomains (case-insensitive)."""
    d = F.lower(domain)
    return (h == d) | h.endswith(F.concat(F.lit("."), d))


def canonical_url(url: Column, sort_by: str = "pair") -> Column:
    """Drop the fragment and sort the query's '&'-separated parameters.

    ``sort_by="pair"`` orders parameters by (name, value); ``"text"`` by their
    whole text.  Percent-encoding, case and empty parameters are untouched.
    """
    no_frag = F.substring_index(url, "#", 1)
    base = F.substring_index(no_frag, "?", 1)
    query = F.substring(no_frag, F.length(base) + 2, 1 << 30)
    params = F.split(query, "&")
    if sort_by == "pair":
        keyed = F.transform(params, lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("k"),
            F.substring(p, F.length(F.substring_index(p, "=", 1)) + 1, 1 << 30).alias("v"),
            p.alias("p")))
        ordered = F.transform(F.array_sort(keyed), lambda s: s["p"])
    elif sort_by == "text":
        ordered = F.array_sort(params)
    else:
        raise ValueError("sort_by must be 'pair' or 'text'")
    return F.when(no_frag.contains("?"), F.concat(base, F.lit("?"), F.array_join(ordered, "&"))).otherwise(no_frag)


def first_digits(url: Column) -> Column:
    """First digit run in a URL as bigint; NULL when none or on overflow."""
    m = F.regexp_extract(url, DIGITS, 1)
    return F.when(m != "", m.try_cast("long"))


def question_page(url: Column, domain: str) -> Column:
    """The question URL that a link to the Q&A site starts with, without what follows the id; '' for other links."""
    return F.regexp_extract(url, rf"^(https://{domain.replace('.', '[.]')}/question/[0-9]+)(/|$)", 1)


def question_pattern(domain: str) -> str:
    """Question URL pattern of the Q&A site: group 1 is the cut URL, group 2 the id."""
    return rf"^(.*{domain}/question/([0-9]+))(/|$)"

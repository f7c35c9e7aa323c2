"""Column cleaning functions: each is ``Column -> Column`` and runs in the JVM.

They are the value processors of the extraction jobs, applied to whole
columns after the single HTML pass.  NULL in gives NULL out unless stated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First run of ASCII digits before the first newline (Java regex).
FIRST_INT = r"\A[^\n0-9]*([0-9]+)"
# A markup tag: '<' or '</', a character other than space, '>' or '/', up to the next '>'.
TAG = r"</?[^ >/][^>]*>"
# year/month/day as written on the blog pages.
DATE = r"\d{4}/\d{1,2}/\d{1,2}"
# Leading or trailing Unicode white space (Python's str.strip set).
NOT_SPACE = r"(?U)[^\s\x1c-\x1f]"
EDGE_SPACE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
# Text meaning "comment" in a tag list, and "view map" in an address.
COMMENT_WORD = "评论"
VIEW_MAP = "查看地图"
# Unit after a latency figure ("seconds").
SECONDS = "秒"


def first_int(c: Column) -> Column:
    """First digit run on the first line as bigint; 0 when none; NULL on NULL or overflow."""
    m = F.regexp_extract(c, FIRST_INT, 1)
    return F.when(c.isNull(), F.lit(None).cast("long")).when(m == "", F.lit(0).cast("long")).otherwise(
        m.try_cast("long"))


def strip_tags(c: Column) -> Column:
    """Delete markup; entities, script text and spacing are left as they are."""
    return F.regexp_replace(c, TAG, "")


def unicode_trim(c: Column) -> Column:
    """Trim Unicode white space at both ends (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def parse_date_or_default(text: Column, fetched_at: Column) -> Column:
    """First year/month/day in ``text`` as a date, else the UTC date of the capture."""
    found = F.regexp_extract(text, DATE, 0)
    return F.coalesce(F.try_to_date(F.nullif(found, F.lit("")), "yyyy/M/d"), F.to_date(fetched_at))


def blank_comment_tags(a: Column) -> Column:
    """Replace every tag containing the comment word by ''."""
    return F.transform(a, lambda x: F.when(x.contains(COMMENT_WORD), F.lit("")).otherwise(x))


def join_values(a: Column, sep: str = ",", drop_empty: bool = False) -> Column:
    """Join a match list; NULL when there are no matches.  Empty slots stay unless ``drop_empty``."""
    if drop_empty:
        a = F.filter(a, lambda x: x != "")
    return F.when(F.size(a) > 0, F.array_join(a, sep))


def first_non_empty(a: Column) -> Column:
    """The first element that is neither NULL nor ''; white space counts as a value."""
    return F.get(F.filter(a, lambda x: x.isNotNull() & (x != "")), 0)


def non_blank(a: Column) -> Column:
    """Elements that are not only white space, edge-trimmed."""
    return F.filter(F.transform(a, unicode_trim), lambda x: x != "")


def positional_counts(a: Column) -> tuple[Column, Column]:
    """(first, second-if-exactly-two-else-0) of the non-blank values, as bigint."""
    vals = non_blank(a)
    first = F.get(vals, 0).try_cast("long")
    second = F.when(F.size(vals) == 2, F.get(vals, 1).try_cast("long")).otherwise(F.lit(0).cast("long"))
    return first, second


def remove_slashes(c: Column) -> Column:
    """Delete every '/'; no trimming."""
    return F.translate(c, "/", "")


def strip_newlines(c: Column) -> Column:
    """Delete every newline, then trim Unicode white space at the edges."""
    return unicode_trim(F.translate(c, "\n", ""))


def clean_address(c: Column) -> Column:
    """Strip tags, trim each line, drop the 'view map' line and join the rest with nothing."""
    lines = F.transform(F.split(strip_tags(c), "\n"), unicode_trim)
    return F.array_join(F.filter(lines, lambda x: x != VIEW_MAP), "")


def format_times(ts: Column, fmt: str = "yyyy-MM-dd HH:mm:ss", tz: str = "UTC") -> Column:
    """Render a timestamp as text in zone ``tz`` (session assumed UTC)."""
    return F.date_format(F.from_utc_timestamp(ts, tz), fmt)


def parse_latency(c: Column) -> Column:
    """The number before the seconds unit as double; empty or non-numeric gives NULL."""
    return F.substring_index(c, SECONDS, 1).try_cast("double")


def crawl_second(ts: Column) -> Column:
    """Capture time truncated to the second."""
    return F.date_trunc("second", ts)


def image_url_list(c: Column) -> Column:
    """A single image URL as a list; NULL or '' gives the empty list."""
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(F.array(c))


def first_or_empty(a: Column) -> Column:
    """First element of a list, or '' (the SQL row form of the cover image)."""
    return F.coalesce(F.get(a, 0), F.lit(""))


def asset_path(image_url: Column, record_id: Column, kind: str = "article", root: str = "images") -> Column:
    """Stored path of a downloaded image: '<root>/<kind>/<id>.<suffix>', or '<root>/<id>.jpg'."""
    suffix = F.substring_index(image_url, ".", -1)
    return F.when(image_url.contains("."), F.concat_ws("", F.lit(f"{root}/{kind}/"), record_id, F.lit("."), suffix)
                  ).otherwise(F.concat_ws("", F.lit(f"{root}/"), record_id, F.lit(".jpg")))

"""URL filters: host and path rules, then a list of blocked addresses.

A blocked Bloom filter of the listed canonical URLs lets possible hits
through to an exact hash join, which removes the false positives.  The filter
is a table of 256-bit blocks; every URL sets and tests one bit in each of the
eight words of a single block.  Its size follows from the list's length, and
it is broadcast only when that is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
WORDS = 8
URLS_PER_BLOCK = 20
BROADCAST_BLOCKS = 200_000  # 40 bytes each


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def canonical(url: Column) -> Column:
    """Host without ``www.`` and path without a closing slash or ``.html``;
    scheme, query and fragment do not matter.  Null without a host."""
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), r"(/|/index\.html?|\.html?)$", "")))


def _fits(rule: str, host: Column, path: Column) -> Column:
    name, slash, rest = rule.partition("/")
    return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def _bits(url: Column) -> list[Column]:
    """The one bit that a URL sets in each word of its block."""
    spread = F.xxhash64(url, F.lit("bits"))
    return [F.expr("1L").cast("long") * F.pow(F.lit(2), F.shiftright(spread, 5 * i).bitwiseAND(F.lit(31))).cast("long") for i in range(WORDS)]


def _possible(pages: DataFrame, listed: DataFrame, n_blocks: int) -> DataFrame:
    """``pages`` with ``possible``: whether the filter holds their address."""
    block = F.pmod(F.xxhash64("address"), F.lit(n_blocks)).alias("block")
    bits = [x.alias(f"bit{i}") for i, x in enumerate(_bits(F.col("address")))]
    table = listed.select(block, *bits).groupBy("block").agg(*(F.bit_or(f"bit{i}").alias(f"word{i}") for i in range(WORDS)))
    if n_blocks <= BROADCAST_BLOCKS:
        table = F.broadcast(table)
    held = F.lit(True)
    for i, bit in enumerate(_bits(F.col("address"))):
        held = held & (F.col(f"word{i}").bitwiseAND(bit) != 0)
    # addresses of no host get blocks of their own, so that they do not meet in one task
    own = F.coalesce(block, -1 - F.pmod(F.xxhash64("row"), F.lit(1 << 20)))
    joined = pages.withColumn("block", own).join(table, "block", "left")
    return joined.withColumn("possible", F.coalesce(held, F.lit(False))).select(*pages.columns, "possible")


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], blocked: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, listed) for every page.

    ``rules`` are (``allow`` or ``block``, host and path) pairs such as
    ``("allow", "example.org/en/")``.  A rule fits its host and all subdomains
    where the path starts with the rule's; the longest decides.  Where none
    fits, addresses of ``blocked`` (column ``url``) are blocked and the rest
    allowed.  A null or malformed URL has an empty host and path, fits no rule
    and is on no list.  Repeated rows are judged alike.  An empty list blocks
    nothing, an empty table gives no rows, and other columns are ignored.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("row"))
    rows = rows.withColumn("address", canonical(F.col("row"))).withColumn("host", host_of(F.col("row"))).withColumn("path", path_of(F.col("row")))
    longest_first = sorted(rules, key=lambda x: (-len(x[1]), x[1]))
    fitting = [(_fits(rule, F.col("host"), F.col("path")), action, rule) for action, rule in longest_first]
    rule = F.coalesce(*(F.when(fits, F.lit(text)) for fits, _, text in fitting), F.lit(None).cast("string"))
    ruled = F.coalesce(*(F.when(fits, F.lit(action)) for fits, action, _ in fitting), F.lit(None).cast("string"))
    rows = rows.withColumn("rule", rule).withColumn("ruled", ruled)

    listed = blocked.select(canonical(F.col("url").cast("string")).alias("address")).filter("address is not null").distinct()
    n_blocks = max(1, listed.count() // URLS_PER_BLOCK)
    probed = _possible(rows, listed, n_blocks)
    clear = probed.filter(~F.col("possible")).withColumn("listed", F.lit(False))
    hits = probed.filter("possible").join(listed.withColumn("hit", F.lit(True)), "address", "left")
    judged = clear.unionByName(hits.withColumn("listed", F.coalesce("hit", F.lit(False))).select(*clear.columns))
    verdict = F.coalesce("ruled", F.when(F.col("listed"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "listed")

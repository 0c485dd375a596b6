"""Secret scans: known forms of credentials, and strings that look random.

Known forms are found by pattern.  Other long tokens take a battery of
randomness tests within the alphabet that they appear to be encoded in:

* chi-squared: random characters use the alphabet evenly, words do not.  The
  p-value is that of so even a use if the token were ordinary text.
* runs above and below the middle of the alphabet, and correlation of each
  character with the next: a random string deviates in neither.

Long ordinary tokens are very unlikely to look even and short ones less so,
which the p-value takes into account; over all tokens of the corpus the
Benjamini-Hochberg rule then keeps the share of false discoveries down.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import cut_lineage

# Forms of secrets: pattern, group to measure and its least length.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMS = {"assign": (ASSIGN, 2, 6), "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]{24,}", 0, 24)}
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
# Alphabets by encoding: pattern, characters in order, and the sum of squared
# character frequencies that ordinary words show in it.
ENCODINGS = [
    ("hex", r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.13),
    ("letters", r"^([A-Za-z]?[a-z]+|[A-Z]+)$", "abcdefghijklmnopqrstuvwxyz", 0.066),
    ("base32", r"^[A-Z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567", 0.066),
    ("base36", r"^([a-z0-9]+|[A-Z0-9]+)$", "abcdefghijklmnopqrstuvwxyz0123456789", 0.066),
    ("base64", r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.066),
]
EMPTY = "array<struct<start:int,rank:int,end:int,kind:string,token:string>>"
STEPS = 400


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used, in lambdas too."""
    return F.transform(F.array(value), use)[0]


def _chunked(values: Column) -> Column:
    """An array cut into about as many parts as each part has entries.

    Work that repeats for every entry of a part, or for every part, then stays
    far below the square of the whole.
    """

    def cut(values: Column) -> Column:
        size = F.size(values)
        width = F.greatest(F.ceil(F.sqrt(size)).cast("int"), F.lit(1))
        return F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1)), width), lambda i: F.slice(values, i, width))

    return _once(values, cut)


def spans(text: Column, pattern: str, kind: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches with their places in characters.

    The text between matches and the matches themselves add up to positions:
    first over whole parts of the matches, then within each part from its start.
    """
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(F.slice(pieces, 1, F.size(found)).alias("before"), found.alias("found"), measured.alias("measured"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.length(x["found"])
        row = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), x["found"].alias("token"))
        out = F.when(F.length(x["measured"]) >= least, F.concat(state["out"], F.array(row))).otherwise(state["out"])
        return F.struct(end.alias("at"), out.alias("out"))

    none = F.array().cast(EMPTY)
    def begin(state: Column, part: Column) -> Column:
        length = F.aggregate(part, F.lit(0), lambda n, x: n + F.length(x["before"]) + F.length(x["found"]))
        return F.struct((state["at"] + length).alias("at"), F.concat(state["out"], F.array(state["at"])).alias("out"))

    def walk(parts: Column) -> Column:
        starts = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out")), begin, lambda x: x["out"])
        return F.zip_with(starts, parts, lambda at, part: F.aggregate(part, F.struct(at.alias("at"), none.alias("out")), step, lambda x: x["out"]))

    return F.when(text.rlike(pattern), F.flatten(_once(_chunked(steps), walk))).otherwise(none)


def _apart(tokens: Column, forms: Column) -> Column:
    """The tokens that overlap none of the forms; each part of them is held against the forms near it."""

    def overlaps(start: Column, end: Column) -> Callable[[Column], Column]:
        return lambda y: (y["start"] < end) & (start < y["end"])

    def compare(forms: Column) -> Column:
        near = F.transform(
            F.filter(_chunked(tokens), lambda part: F.size(part) > 0),
            lambda part: F.struct(part.alias("part"), F.filter(forms, overlaps(part[0]["start"], F.element_at(part, -1)["end"])).alias("forms")),
        )
        return F.flatten(F.transform(near, lambda x: F.filter(x["part"], lambda token: ~F.exists(x["forms"], overlaps(token["start"], token["end"])))))

    return _once(forms, compare)


def _normal(z: Column) -> Column:
    """The normal distribution function, to about 0.0002."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * F.pow(z, F.lit(3))))


def _codes(token: Column) -> Column:
    """The token's characters as places in the alphabet it appears encoded in."""
    name, alphabet, repeats = F.lit(None), F.lit(None), F.lit(None)
    for kind, pattern, letters, frequency in reversed(ENCODINGS):
        fits = token.rlike(pattern)
        name = F.when(fits, kind).otherwise(name)
        alphabet = F.when(fits, letters).otherwise(alphabet)
        repeats = F.when(fits, frequency).otherwise(repeats)
    plain = F.translate(F.rtrim(token, F.lit("=")), "-_", "+/")
    plain = F.when(name == "base64", plain).otherwise(F.lower(plain))
    codes = F.transform(F.split(plain, ""), lambda x: F.position(x, alphabet))
    codes = F.filter(codes, lambda x: x > 0)
    return F.struct(codes.alias("codes"), F.length(alphabet).alias("k"), repeats.alias("repeats"), name.alias("encoding"))


def _evenness(x: Column) -> Column:
    """How likely ordinary text is to use the alphabet as evenly (chi-squared)."""
    codes, k, n = x["codes"], x["k"], F.size(x["codes"])
    squares = F.aggregate(
        F.array_distinct(codes), F.lit(0.0), lambda total, c: total + F.pow(F.size(F.filter(codes, lambda y: y == c)), F.lit(2))
    )
    excess = n * (k * x["repeats"] - 1)
    deviation = F.sqrt(2 * (k - 1 + 2 * excess))
    return _normal((k * squares / n - n - (k - 1) - excess) / deviation)


def _disorder(x: Column) -> Column:
    """Whether runs and serial correlation are those of a random string."""
    codes, k, n = x["codes"], x["k"], F.size(x["codes"])
    pairs = F.arrays_zip(F.slice(codes, 1, n - 1).alias("a"), F.slice(codes, 2, n - 1).alias("b"))
    turns = F.size(F.filter(pairs, lambda y: (y["a"] * 2 > k) != (y["b"] * 2 > k)))
    high = F.size(F.filter(codes, lambda y: y * 2 > k))
    expected = 2 * high * (n - high) / n
    runs = (turns - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
    # sums about the token's own mean, in one pass each
    total = F.aggregate(codes, F.lit(0.0), lambda s, y: s + y)
    mean = total / n
    variance = F.aggregate(codes, F.lit(0.0), lambda s, y: s + y * y) / n - mean * mean
    products = F.aggregate(pairs, F.lit(0.0), lambda s, y: s + y["a"] * y["b"])
    ends = 2 * total - F.element_at(codes, 1) - F.element_at(codes, -1)
    serial = (products - mean * ends + (n - 1) * mean * mean) / F.greatest(variance, F.lit(1e-9)) / F.sqrt(n - 1)
    return (F.abs(runs) < 3) & (F.abs(serial) < 3)


def threshold(p_values: DataFrame, share: float) -> float:
    """The largest p-value that the Benjamini-Hochberg rule accepts.

    ``p_values`` (p, random): one row for each tested token.  P-values are
    counted in ``STEPS`` logarithmic steps, so nothing grows but the counts.
    """
    step = F.least(F.floor(-F.log10(F.greatest("p", F.lit(1e-40))) * 10), F.lit(STEPS)).alias("step")
    counts = p_values.groupBy(step).agg(F.count("*").alias("tested"), F.count_if("random").alias("found")).collect()
    tested, found, best = sum(x.tested for x in counts), 0, 0.0
    for x in sorted(counts, key=lambda x: -x.step):
        found += x.found
        if found and 10 ** (-x.step / 10) <= share * found / tested:
            best = 10 ** (-x.step / 10)
    return best


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", false_share: float = 0.01) -> DataFrame:
    """(doc_id, forms, random): the secrets of every document.

    Both are arrays of (start, rank, end, kind, token) in order of place;
    places count characters, the end is exclusive.  ``forms`` holds the known
    forms; ``random`` other tokens that pass the battery, with at most about
    ``false_share`` of them by chance, and none that overlaps a known form.
    A null or empty text has none.  Repeated rows are scanned alike, an empty
    table gives no rows, and other columns of ``docs`` are ignored.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    forms = F.array_sort(F.concat(*(spans(content, pattern, kind, rank, group, least) for rank, (kind, (pattern, group, least)) in enumerate(FORMS.items()))))
    rows = docs.select(F.col(doc_id).alias("doc_id"), forms.alias("forms"), spans(content, TOKEN, "random", len(FORMS)).alias("tokens"))
    # plain numbers are not encoded
    free = _apart(F.filter("tokens", lambda x: ~x["token"].rlike(r"^[0-9=_/+-]+$")), F.col("forms"))
    coded = F.transform(free, lambda x: F.struct(x.alias("span"), _codes(x["token"]).alias("coded")))
    judged = F.transform("coded", lambda x: F.struct(x["span"].alias("span"), _evenness(x["coded"]).alias("p"), _disorder(x["coded"]).alias("random")))
    rows = cut_lineage(rows.select("doc_id", "forms", coded.alias("coded")).select("doc_id", "forms", judged.alias("judged")))
    limit = threshold(rows.select(F.inline("judged")).select("p", "random"), false_share)
    passed = F.filter("judged", lambda x: x["random"] & (x["p"] <= limit))
    return rows.select("doc_id", "forms", F.transform(passed, lambda x: x["span"]).alias("random"))

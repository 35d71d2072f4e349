"""Find credentials in documents by their form and by tests for randomness.

Three forms are known: assignments to a name such as ``password``, access keys
and long hexadecimal runs. Other keys have no form but look random. Every long
token that could be an encoded number is tested, in the alphabet of its likely
encoding, for uniform symbols (chi-squared), for runs and for serial correlation.
Words, paths and identifiers fail. How strict the tests are is set over the
whole corpus for each class of token length, so that at most ``FALSE_SHARE`` of
the tokens dismissed as text are random ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order that equal starts are listed in. Runs end where their characters do, so the length can stand in the pattern.
FORMS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
SHORTEST_VALUE = 6
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: Encodings by the characters they use, narrowest first: pattern, groups of symbols with their number, and half of the symbols.
ENCODINGS = [
    ("(?=.*[0-9])(?=.*[a-f])[0-9a-f]+", {"0-4": 5, "5-9": 5, "a-f": 6}, "0-7"),
    ("(?=.*[0-9])(?=.*[A-F])[0-9A-F]+", {"0-4": 5, "5-9": 5, "A-F": 6}, "0-7"),
    ("(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+", {"AEIOU": 5, "LNRST": 5, "BCDFGHJKMPQVWXYZ": 16, "2-7": 6}, "A-P"),
    ("(?=.*[0-9])(?=.*[a-z])[a-z0-9]+", {"aeiou": 5, "lnrst": 5, "bcdfghjkmpqvwxyz": 16, "0-9": 10}, "a-r"),
    ("(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+", {"A-Z": 26, "aeiou": 5, "b-df-hj-np-tv-z": 21, "0-9+/_-": 12}, "A-Za-f"),
]
LENGTH_CLASSES = [20, 28, 40, 64]
FALSE_SHARE = 0.05
STRETCH = 256
BINS = 400  # of 1/20 of a power of ten each
MARK, OTHER = "", ""  # private-use characters, which no pattern matches


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For every place of an array, ``combine`` over the numbers up to it.

    Each pass doubles how far a number reaches back, so that a long array takes a few passes and no copy for each place.
    """
    def reach(done: Column, k: Column) -> Column:
        before = F.concat(F.array_repeat(F.lit(None).cast("int"), F.pow(F.lit(2), k).cast("int")), done)
        return F.zip_with(done, F.slice(before, 1, F.size(done)), lambda x, y: F.when(y.isNull(), x).otherwise(combine(x, y)))

    passes = F.greatest(F.ceil(F.log2(F.size(numbers))).cast("int"), F.lit(0))
    return F.aggregate(F.sequence(F.lit(0), passes), numbers, reach)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str, needed: str | None = None) -> Column:
    """All matches of ``pattern``, leftmost first and without overlap: ``start``, ``end`` in code points and ``body``.

    Texts in which ``needed`` (by default the pattern) is not found are left alone.
    """
    marked = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit(OTHER)), pattern, f"{MARK}$0{MARK}")
    none = F.array().cast("array<struct<start: int, end: int, body: string>>")

    def place(parts: Column) -> Column:  # every second part is a match
        ends = _running(F.transform(parts, F.char_length), lambda x, y: x + y)
        placed = F.zip_with(parts, ends, lambda part, end: F.struct(
            (end - F.char_length(part)).alias("start"), end.alias("end"), part.alias("body")))
        return F.filter(placed, lambda _, i: i % 2 == 1)

    return F.when(text.rlike(needed or pattern), _with(F.split(marked, MARK), place)).otherwise(none)


def _count(token: Column, symbols: str) -> Column:
    return F.char_length(F.regexp_replace(token, f"[^{symbols}]", "")).cast("double")


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (a logistic approximation)."""
    return _with(F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0)),
                 lambda z: 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z)))


def _randomness(token: Column, groups: dict[str, int], half: str) -> Column:
    """Chance that a random token of this alphabet looks so uneven; the least of three tests, times three."""
    n, size, freedom = F.char_length(token).cast("double"), sum(groups.values()), len(groups) - 1
    chi = reduce(Column.__add__, [(_count(token, g) - n * k / size) ** 2 / (n * k / size) for g, k in groups.items()])
    uneven = _upper_tail(((chi / freedom) ** (1 / 3) - (1 - 2 / (9 * freedom))) / (2 / (9 * freedom)) ** 0.5)
    runs = F.char_length(F.regexp_replace(F.regexp_replace(token, f"[{half}]+", " "), "[^ ]+", "x")).cast("double")

    def clustering(low: Column) -> Column:
        expected = 2 * low * (n - low) / n + 1
        return F.abs(runs - expected) / F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.01)))

    clustered = 2 * _upper_tail(_with(_count(token, half), clustering))
    add = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)

    def correlation(off: Column) -> Column:
        lagged = F.zip_with(F.slice(off, 1, F.size(off) - 1), F.slice(off, 2, F.size(off) - 1), lambda a, b: a * b)
        return add(lagged) / F.greatest(add(F.transform(off, lambda c: c * c)), F.lit(1.0))

    centred = _with(F.transform(F.split(token, ""), lambda c: F.ascii(c).cast("double")),
                    lambda codes: _with(add(codes) / n, lambda mean: F.transform(codes, lambda c: c - mean)))
    serial = 2 * _upper_tail(F.abs(_with(centred, correlation)) * F.sqrt(n))
    return F.least(3 * F.least(uneven, clustered, serial), F.lit(1.0))


def _tested(text: Column) -> Column:
    """Tokens with an encoding: ``start``, ``end``, ``size`` (their length class) and ``bin`` of the tests' p-value."""
    def test(token: Column) -> Column:
        p = reduce(lambda rest, e: F.when(token["body"].rlike(f"^{e[0]}$"), _randomness(token["body"], *e[1:])).otherwise(rest),
                   reversed(ENCODINGS), F.lit(None).cast("double"))
        size = reduce(Column.__add__, [(token["end"] - token["start"] >= n).cast("int") for n in LENGTH_CLASSES])
        bin_ = F.least(F.floor(-20 * F.log10(F.greatest(p, F.lit(1e-30)))), F.lit(BINS)).cast("int")
        return F.struct(token["start"].alias("start"), token["end"].alias("end"), size.alias("size"), bin_.alias("bin"))

    return F.filter(F.transform(matches(text, TOKEN), test), lambda t: t["bin"].isNotNull())


def text_bins(docs: DataFrame, text: str = "text") -> dict[int, int]:
    """For each length class, the lowest bin of p-values that counts as text (Benjamini and Hochberg's rule)."""
    # The outer form tests each text once; the plain one would test it again to leave texts without tokens out.
    tokens = docs.select(F.explode_outer(_tested(F.coalesce(F.col(text), F.lit("")))).alias("t")).where("t is not null")
    counts: dict[int, dict[int, int]] = {}
    for size, bin_, n in tokens.groupBy("t.size", "t.bin").count().collect():  # a few hundred rows at most
        counts.setdefault(size, {})[bin_] = n
    cutoffs = {}
    for size, by_bin in counts.items():
        every, smaller, cutoffs[size] = sum(by_bin.values()), 0, BINS + 1
        for bin_ in sorted(by_bin, reverse=True):
            smaller += by_bin[bin_]
            if 10 ** (-bin_ / 20) * every <= FALSE_SHARE * smaller:
                cutoffs[size] = bin_
    return cutoffs


def secret_spans(text: Column, cutoffs: dict[int, int]) -> Column:
    """Spans of ``text`` that hold secrets, by start and kind: ``start``, ``rank`` of the kind, ``end``, ``kind``."""
    def named(found: Column, rank: int, kind: str) -> Column:
        return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"),
                                                     x["end"].alias("end"), F.lit(kind).alias("kind")))

    long_enough = ASSIGN[:-2] + f"{{{SHORTEST_VALUE},}})"
    found = {kind: matches(text, form, long_enough if kind == "assign" else None) for kind, form in FORMS.items()}
    found["assign"] = F.filter(found["assign"], lambda x: F.char_length(F.regexp_extract(x["body"], ASSIGN, 2)) >= SHORTEST_VALUE)
    forms = F.concat(*[named(x, i, kind) for i, (kind, x) in enumerate(found.items())])
    if not cutoffs:
        return F.array_sort(forms)
    limit = F.create_map(*[F.lit(x) for pair in cutoffs.items() for x in pair])
    random = F.filter(_tested(text), lambda t: t["bin"] < F.coalesce(limit[t["size"]], F.lit(0)))
    return _with(F.array_sort(F.concat(forms, named(random, len(FORMS), "random"))), _without_doubles)


def _without_doubles(spans: Column) -> Column:
    """Sorted ``spans`` without the random ones that overlap a known form."""
    known = lambda x: x["rank"] < len(FORMS)
    before = _running(F.transform(spans, lambda x: F.when(known(x), x["end"]).otherwise(0)), F.greatest)
    after = F.reverse(_running(F.reverse(F.transform(
        spans, lambda x: F.when(known(x), x["start"]).otherwise(2 ** 31 - 1))), F.least))
    near = F.zip_with(before, after, lambda b, a: F.struct(b.alias("before"), a.alias("after")))
    return F.array_compact(F.zip_with(spans, near, lambda x, n: F.when(
        known(x) | ((n["before"] <= x["start"]) & (n["after"] >= x["end"])), x)))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``secrets`` of every row of ``docs``: where they are, in code points, and of which kind.

    A null, empty or very short text has none. Repeated rows have equal results,
    and rows without a key are searched like others. Other columns of ``docs``
    are not read. An empty table gives an empty result.
    """
    return docs.select(key, secret_spans(F.coalesce(F.col(text), F.lit("")), text_bins(docs, text)).alias("secrets"))


def redact_secrets(docs: DataFrame, text: str = "text", put: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``put``. Other texts, null ones included, and columns stay."""
    spans = secret_spans(F.coalesce(F.col(text), F.lit("")), text_bins(docs, text))
    return docs.withColumn(text, _with(spans, lambda s: F.when(F.size(s) == 0, F.col(text)).otherwise(_replaced(F.col(text), s, put))))


def _replaced(text: Column, spans: Column, put: str) -> Column:
    """``text`` with ``put`` in place of each of the sorted ``spans``; those that overlap are replaced as one.

    Finding a place means walking there from the start of a string, so the text is first cut into stretches
    of ``STRETCH`` spans.
    """
    def cut(body: Column, origin: Column, begin: Column, end: Column) -> Column:
        return F.substr(body, begin - origin + 1, end - begin)

    def rebuild(gaps: Column) -> Column:
        def stretch(i: Column) -> Column:
            return _with(F.slice(gaps, i * STRETCH + 1, F.lit(STRETCH)), lambda part: _with(
                F.struct(part[0]["begin"].alias("at"), cut(
                    text, F.lit(0), part[0]["begin"], F.element_at(part, -1)["end"]).alias("body")),
                lambda b: F.array_join(F.transform(part, lambda g: F.concat(
                    cut(b["body"], b["at"], g["begin"], g["end"]), F.lit(put))), "")))

        return F.array_join(F.transform(F.sequence(F.lit(0), F.floor((F.size(gaps) - 1) / STRETCH).cast("int")), stretch), "")

    def whole(ends: Column) -> Column:
        begins = F.concat(F.array(F.lit(0)), ends)  # one more than there are spans
        gaps = F.filter(F.zip_with(F.slice(begins, 1, F.size(ends)), spans, lambda b, x: F.struct(
            b.alias("begin"), x["start"].alias("end"))), lambda g: g["begin"] <= g["end"])
        return F.concat(_with(gaps, rebuild), F.substr(text, F.element_at(ends, -1) + 1))

    return _with(_running(F.transform(spans, lambda x: x["end"]), F.greatest), whole)


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def write(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    forms = F.filter("secrets", lambda x: x["kind"] != "random")
    return found.select("doc_id", *map(count, FORMS), F.sha2(write(forms), 256).alias("base_sha256"),
                        write(F.col("secrets")).alias("spans"))

"""Personal data in texts: fixed formats first, then what stands in the same contexts.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their format. These seeds induce lexical patterns: the word before a seed.
Other tokens with digits are unlabelled instances. Patterns and instances form
a graph, scored in turns: the more known instances a pattern surrounds, and the
fewer others, the higher its confidence. Trusted patterns mark the unseen
identifiers in their places, which then count as known for other patterns. The
turns end when no further pattern becomes trusted.

Texts are read once; the graph has one edge per distinct (pattern, instance),
so a pattern that a third of all rows share is small before it is shuffled.
Only SQL functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servstar.session import materialise, scratch_folder

#: Formats by kind, in output order. Possessive repeats and the look-behinds
#: find the same spans as plain repeats, in linear time on long runs.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(FORMATS)
#: Tokens with a digit, six characters or more: what a context may reveal.
TOKEN = r"(?<![A-Za-z0-9._%+@-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+(?![@.][A-Za-z0-9])"
#: Groups of digits joined by spaces, dots, brackets or hyphens, with six digits or more: the same for written-out numbers.
NUMBER = (r"(?<![A-Za-z0-9._%+@(-])(?=(?:[ .()-]{0,3}[0-9]){6})\(?[0-9]++(?:[ .()-]{1,3}[0-9]{2,}+)++"
          r"(?![A-Za-z_@%-]|[.:,][0-9])")
CANDIDATES = {"number": NUMBER, "token": TOKEN}

#: Least confidence and least number of different seeds of a trusted pattern, and how much an
#: instance of no known kind counts against it (one of another kind counts 1): large patterns
#: may surround twice as many unseen instances as known ones.
CONFIDENCE = 0.8
SUPPORT = 5
UNSEEN = 0.125
#: Spans that are gone through together. A step over an array copies what it has so far, so
#: texts with very many spans are done in blocks.
BLOCK = 250


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, base, found) for every row of ``documents`` (doc_id, text).

    Both are arrays of (kind, start, end) in code points, end exclusive, ordered
    by kind and start: ``base`` by format alone, ``found`` with what contexts
    add (never overlapping a base span). Null and empty texts have none. Rows
    that repeat a doc_id get the same additions where their texts are equal.
    Other columns are ignored.
    """
    folder = scratch_folder(documents.sparkSession, "personal-data")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    patterns = FORMATS | CANDIDATES
    matched = texts.select("*", F.xxhash64("text").alias("version"), *[
        F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in patterns.items()])
    placed = matched.select("doc_id", "version", "text", *[
        F.when(F.size(k) > 0, _spans(k, patterns[k])).otherwise(F.array().cast(_SPANS)).alias(k)
        for k in patterns])
    valid = placed.select("doc_id", "version", "text", F.concat(*[F.filter(k, _check(k)) for k in KINDS]).alias("base"), *CANDIDATES)
    mentions = valid.withColumn("number", _free("number", F.col("base"))).withColumn(
        "token", _free("token", F.concat("base", "number")))
    stored = materialise(mentions.select(
        "doc_id", "version", _plain(F.col("base")).alias("base"), _contexts(F.concat("base", *CANDIDATES)).alias("mentions")),
        f"{folder}/mentions")

    seen = stored.select("doc_id", "version", F.explode("mentions").alias("m")).select("doc_id", "version", "m.*")
    patterns = materialise(_score(seen, folder), f"{folder}/patterns")
    new = (seen.where(F.col("kind").isin(*CANDIDATES)).drop("kind").join(patterns, "pattern").groupBy("doc_id", "version")
           .agg(F.collect_set(F.struct("kind", "start", "end")).alias("new")))
    new = materialise(new, f"{folder}/new")
    ranked = lambda spans: F.concat(*[F.array_sort(of_kind(spans, k)) for k in KINDS])
    joined = stored.select("doc_id", "version", "base").join(new, ["doc_id", "version"], "left")
    return joined.select("doc_id", "base", F.when(F.col("new").isNull(), F.col("base"))
                         .otherwise(ranked(F.concat("base", "new"))).alias("found"))


def of_kind(spans: Column | str, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(spans, lambda s: s["kind"] == kind)


_SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


def _bind(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _blocks(items: Column | str) -> Column:
    """An array cut into arrays of up to ``BLOCK`` elements."""
    return F.when(F.size(items) <= BLOCK, F.array(items)).otherwise(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")), lambda i: F.slice(items, i * BLOCK + 1, BLOCK)))


def _free(spans: str, taken: Column) -> Column:
    """The ``spans``, in order of position, that overlap none of ``taken``."""
    overlap = lambda one, other: (one["start"] < other["end"]) & (other["start"] < one["end"])

    def block(own: Column) -> Column:
        reach = F.struct(F.get(own, F.lit(0))["start"].alias("start"), F.element_at(own, -1)["end"].alias("end"))
        near = _bind(reach, lambda whole: F.filter(taken, lambda t: overlap(t, whole)))
        return _bind(near, lambda close: F.filter(own, lambda s: ~F.exists(close, lambda t: overlap(s, t))))

    return F.when((F.size(spans) == 0) | (F.size(taken) == 0), F.col(spans)).otherwise(F.flatten(F.transform(_blocks(spans), block)))


def _spans(kind: str, pattern: str) -> Column:
    """Positions of the matches of a column, from the lengths of the pieces between them."""
    pieces = F.split("text", pattern, -1)
    pairs = F.filter(F.arrays_zip(pieces.alias("piece"), F.col(kind).alias("match")), lambda p: p["match"].isNotNull())

    def step(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.length(pair["piece"])
        end = begin + F.length(pair["match"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["match"].alias("value"),
                        _last_word(pair["piece"]).alias("before"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

    def next_block(acc: Column, block: Column) -> Column:
        done = F.aggregate(block, F.struct(acc["at"].alias("at"), F.array().cast(_SPANS).alias("out")), step)
        return _bind(done, lambda d: F.struct(d["at"].alias("at"), F.concat(acc["blocks"], F.array(d["out"])).alias("blocks")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("blocks"))
    return F.flatten(_bind(pairs, lambda p: F.aggregate(_blocks(p), start, next_block))["blocks"])


def _last_word(piece: Column) -> Column:
    """The last word of a text with the white space after it; the end of the text is tried first, as words are mostly short."""
    near = F.regexp_extract(F.right(piece, F.lit(60)), r"(?<=\s)\S++\s*+$", 0)
    return F.when(near != "", near).otherwise(F.regexp_extract(piece, r"(?<!\S)\S++\s*+$", 0))


def _check(kind: str):
    """What a match of each format must also satisfy."""
    digits = lambda span: F.regexp_replace(span["value"], "[^0-9]", "")
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{part}\.{part}\.{part}\.{part}$"),
        "card": lambda s: F.length(digits(s)).between(13, 19) & F.call_function("luhn_check", digits(s)),
        "phone": lambda s: F.length(digits(s)).between(9, 15),
    }[kind]


def _plain(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _contexts(spans: Column) -> Column:
    """Spans with a hash of their value and the word before them, lower-cased, as the pattern."""
    return F.transform(spans, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(s["value"]).alias("instance"),
        F.lower(s["before"]).alias("pattern")))


def _score(seen: DataFrame, folder: str) -> DataFrame:
    """(pattern, kind) of the patterns to trust."""
    seeds = [F.max((F.col("kind") == k).cast("int")).alias(k) for k in KINDS]
    edges = seen.where("pattern <> ''").groupBy("pattern", "instance").agg(*seeds)
    edges = materialise(edges, f"{folder}/edges")
    total = lambda: reduce(Column.__add__, [F.col(k) for k in KINDS])
    supported = edges.groupBy("pattern").agg(*[F.sum(k).alias(k) for k in KINDS]).where(total() >= SUPPORT).select("pattern")
    known = edges.where(total() > 0).groupBy("instance").agg(*[F.max(k).alias(k) for k in KINDS])
    edges = materialise(edges.select("pattern", "instance").join(supported, "pattern", "left_semi"), f"{folder}/supported")
    spark = edges.sparkSession
    trusted = spark.createDataFrame([], "pattern string, kind string")
    best = F.greatest(*KINDS)
    unseen = F.col("n") - F.col("n_known")
    turn = 0
    while True:
        known = materialise(known, f"{folder}/known-{turn}")
        counts = edges.join(known, "instance", "left").groupBy("pattern").agg(
            F.count(F.lit(1)).alias("n"), F.count(KINDS[0]).alias("n_known"), *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in KINDS])
        sure = counts.where(best / (1 + F.col("n_known") + UNSEEN * unseen) >= CONFIDENCE).select(
            "pattern", F.coalesce(*[F.when(F.col(k) == best, F.lit(k)) for k in KINDS]).alias("kind"))
        new = materialise(sure.join(trusted, "pattern", "left_anti"), f"{folder}/trusted-{turn}")
        if new.isEmpty():
            return trusted
        trusted = trusted.unionByName(new)
        marked = edges.join(new, "pattern").select("instance", *[(F.col("kind") == k).cast("int").alias(k) for k in KINDS])
        # an instance keeps the kind by which it became known first
        known = known.unionByName(marked.groupBy("instance").agg(*[F.max(k).alias(k) for k in KINDS]).join(known, "instance", "left_anti"))
        turn += 1

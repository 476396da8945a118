"""The language of web pages, by Bayesian fusion of independent evidence.

Four things speak for a language: the text (letter trigrams), the language that
the markup declares, the suffix or language folder of the address, and what
other pages of the host are written in. The host's prior is smoothed towards
its parent domain and that towards all pages; the counts come from grouped
aggregates, so a host with a third of all pages is one small row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servstar.session import materialise, scratch_folder

#: Labelled documents per language that the trigram model is fitted on.
SAMPLE = 500
BUCKETS = 1 << 15
#: A trigram weighs less than its likelihood says, because neighbours overlap.
TEMPER = 0.3
#: Pages that a parent's distribution counts for in its child's.
SMOOTHING = 10.0
#: How often declared languages and addresses are taken to be right.
TRUST_MARKUP, TRUST_ADDRESS = 0.8, 0.7


def fit_trigrams(labelled: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and the log likelihood of each trigram bucket under them.

    ``labelled`` has doc_id, text and lang. The ``sample`` documents per language
    with the smallest hash are used; rows without a text or language are not.
    """
    named = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("doc_id", "lang").alias("h"))
    languages = sorted(row.lang for row in named.select("lang").distinct().collect())
    counts = np.full((len(languages), BUCKETS), 0.1)
    for i, language in enumerate(languages):
        for row in named.where(F.col("lang") == language).orderBy("h", "text").limit(sample).select("text").toLocalIterator():
            counts[i] += np.bincount(_trigrams(row.text), minlength=BUCKETS)
    return languages, np.log(counts / counts.sum(1, keepdims=True))


def identify(pages: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """(page_id, lang, probability, text_lang, declared, address) for every row of ``pages``.

    ``pages`` has page_id, url and html. Null or empty parts are no evidence; a
    page without any gets the most common language. Ties go to the first
    language in alphabetical order. Other columns are ignored.
    """
    languages, table = model
    if not languages:
        raise ValueError("no labelled documents to learn languages from")
    folder = scratch_folder(pages.sparkSession, "languages")
    shared = pages.sparkSession.sparkContext.broadcast(table)
    kinds = F.array(*map(F.lit, languages))
    one_of = lambda code: F.when(F.array_contains(kinds, code), code)
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    parts = pages.select(
        "page_id", F.coalesce(host, F.lit("")).alias("host"), text.alias("text"),
        one_of(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*?\blang\s*=\s*[\"']?([a-z]{2})", 1))).alias("declared"),
        F.coalesce(one_of(F.lower(F.regexp_extract("url", r"//[^/]+/([a-zA-Z]{2})(?:[/?#]|$)", 1))),
                   one_of(F.regexp_extract(host, r"\.([a-z]{2})$", 1))).alias("address"))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["scores"] = [(TEMPER * shared.value[:, _trigrams(text or "")].sum(1)).tolist() for text in batch.pop("text")]
            yield batch

    kind = dict(pages.dtypes)["page_id"]
    found = materialise(parts.mapInPandas(
        scored, f"page_id {kind}, host string, declared string, address string, scores array<double>"), f"{folder}/scores")
    n = len(languages)
    log_trust = lambda column, p: F.transform(kinds, lambda k: F.when(F.col(column).isNull(), 0.0).when(
        F.col(column) == k, float(np.log(p))).otherwise(float(np.log((1 - p) / max(1, n - 1)))))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    evidence = found.select("*", add(add(F.col("scores"), log_trust("declared", TRUST_MARKUP)), log_trust("address", TRUST_ADDRESS)).alias("evidence"))
    placed = evidence.withColumns({"parent": F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1),
                                   "vote": F.when(F.array_min("evidence") < F.array_max("evidence"),  # else no evidence
                                                  F.array_position("evidence", F.array_max("evidence")).cast("int"))})
    priors = materialise(_host_priors(placed, n), f"{folder}/priors")
    final = placed.join(priors, "host").withColumn("total", add(F.col("evidence"), F.transform("prior", lambda p: F.log(p))))
    top = F.array_max("total")
    at = F.array_position("total", top).cast("int")
    mass = F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    return final.select("page_id", F.element_at(kinds, at).alias("lang"), (1 / mass).alias("probability"),
                        F.element_at(kinds, F.array_position("scores", F.array_max("scores")).cast("int")).alias("text_lang"),
                        "declared", "address")


def _host_priors(placed: DataFrame, n: int) -> DataFrame:
    """(host, prior): each host's distribution of languages, smoothed by its parent's and that by everyone's."""
    votes = [F.sum(F.col("vote").eqNullSafe(i + 1).cast("double")).alias(f"v{i}") for i in range(n)]
    hosts = placed.groupBy("host", "parent").agg(*votes)
    again = [F.sum(f"v{i}").alias(f"p{i}") for i in range(n)]
    parents = hosts.groupBy("parent").agg(*again)
    overall = parents.agg(*[F.sum(f"p{i}").alias(f"a{i}") for i in range(n)])
    total = lambda c: sum((F.col(f"{c}{i}") for i in range(1, n)), F.col(f"{c}0"))
    everyone = [(F.col(f"a{i}") + 1) / (total("a") + n) for i in range(n)]
    parent = [(F.col(f"p{i}") + SMOOTHING * everyone[i]) / (total("p") + SMOOTHING) for i in range(n)]
    own = [(F.col(f"v{i}") + SMOOTHING * parent[i]) / (total("v") + SMOOTHING) for i in range(n)]
    # ``overall`` is a single row, joined to every host.
    return hosts.join(parents, "parent").join(F.broadcast(overall), F.lit(True)).select("host", F.array(*own).alias("prior"))


def _trigrams(text: str) -> np.ndarray:
    """Bucket numbers of the letter trigrams of a text."""
    points = np.frombuffer("".join(c if c.isalpha() else " " for c in text.lower()).encode("utf-32-le"), "<u4").astype(np.int64)
    return ((points[:-2] * 961 + points[1:-1] * 31 + points[2:]) * 0x9E3779B1 >> 7) % BUCKETS if len(points) > 2 else np.array([], np.int64)

"""Phrases whose words keep company more often than chance, counted over a whole corpus.

Frequent phrases are found in two passes. The first hashes every run of one to
``longest`` words and sends counts of hashes to hash partitions. Each partition keeps
a Misra-Gries summary: when it outgrows its capacity, the same amount is taken from
all counters and empty ones go. With more counters than occurrences divided by the
threshold, all that is ever taken stays below the threshold, so every frequent phrase
survives, whatever else the corpus holds. The survivors become a bit filter of fixed
size. The second pass counts, by their words, all phrases that the filter lets through;
what passes by chance only costs time, as those counts are exact too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servstar.session import materialise, scratch_folder, shuffles_freed

#: Bytes that end a piece of text (``.,;:!?`` and line ends) and bytes between words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
#: Text is worked on in runs of about this many bytes, cut where a piece ends.
RUN_BYTES = 2 << 20
#: Hashes gathered before they are counted and sent.
HASHES = 1 << 21
#: Phrase counts gathered in a task before they are added up, and sent if more than half are different phrases.
PHRASES = 1 << 19
#: Size of the filter of frequent phrases, in bits. More phrases than that make it let more through.
FILTER_BITS = 1 << 28
#: Words per hash partition, about; their summary has five counters for every ``threshold`` words.
PARTITION_WORDS = 1 << 26

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_KIND = np.zeros(256, np.uint8)
_KIND[list(BLANKS)] = 1
_KIND[list(PIECE_ENDS)] = 2
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Run:
    """The words of a stretch of text: a number for each different word of a language, and pieces."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, langs: np.ndarray, names: list[str]):
        kind = _KIND[data]
        word = kind == 0
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        inner = starts[(starts > 0) & (starts < len(data))]
        first[inner] = word[inner]
        last[inner - 1] = word[inner - 1]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        offsets = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int32)
        letters = pa.py_buffer(_FOLD[data[word]])
        words = pa.Array.from_buffers(pa.string(), len(begin), [None, pa.py_buffer(offsets), letters]).dictionary_encode()
        document = np.searchsorted(starts, begin, side="right") - 1
        self.names, self.words = names, words.dictionary
        self.tokens = words.indices.to_numpy().astype(np.int64) + langs[document] * len(self.words)
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[begin] + document

    def hashes(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length: where phrases of it start, and their hashes."""
        known = [xxhash.xxh3_64_intdigest(word) for word in self.words.to_pylist()]
        seeds = [xxhash.xxh3_64_intdigest(name, 1) for name in self.names]
        table = np.add.outer(np.array(seeds, np.uint64), np.array(known, np.uint64)).ravel()
        single = (table ^ (table >> np.uint64(31))) * _MIX
        single = (single ^ (single >> np.uint64(29)))[self.tokens]
        at, value = np.arange(len(single)), single
        for n in range(1, longest + 1):
            if n > 1:
                inside = at + n - 1 < len(single)
                at, value = at[inside], value[inside]
                inside = self.piece[at] == self.piece[at + n - 1]
                at, value = at[inside], value[inside]
                value = value * _MIX + single[at + n - 1]
            yield at, value


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[_Run]:
    for batch in batches:
        if not batch.num_rows:
            continue
        lang = pc.fill_null(batch["lang"], "und").dictionary_encode()
        text = pc.fill_null(batch["text"], "")
        ends = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        starts = ends[:-1] - ends[0]
        langs, names = lang.indices.to_numpy().astype(np.int64), lang.dictionary.to_pylist()
        cuts = np.unique(np.concatenate([starts, np.flatnonzero(_KIND[data] == 2) + 1, [len(data)]]))
        begin = 0
        while begin < len(data):
            ahead = np.searchsorted(cuts, begin + RUN_BYTES, side="right") - 1
            end = int(cuts[ahead]) if cuts[ahead] > begin else int(cuts[ahead + 1])
            own = slice(np.searchsorted(starts, begin, side="right") - 1, np.searchsorted(starts, end))
            yield _Run(data[begin:end], np.maximum(starts[own] - begin, 0), langs[own], names)
            begin = end


def _place(value: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash partition and 32-bit key of hashes; both grow with the hash's upper and lower half."""
    return ((value >> np.uint64(32)) * np.uint64(partitions)) >> np.uint64(32), value.astype(np.uint32)


def _count_hashes(longest: int, partitions: int):
    """Counts of hashes for each hash partition, preceded by how many occurrences it gets."""
    names = ["part", "summary", "mass", "once", "often", "counts"]

    def rows(values: list[np.ndarray]) -> pa.RecordBatch:
        ordered = np.concatenate(values) if values else np.empty(0, np.uint64)
        values.clear()
        ordered.sort()
        new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
        counts = np.diff(np.append(new, len(ordered)))
        parts, keys = _place(ordered[new], partitions)
        found, edges = np.unique(parts, return_index=True)
        out = []
        for part, start, end in zip(found, edges, np.append(edges[1:], len(parts))):
            count, key = counts[start:end], keys[start:end]
            out.append((int(part), False, int(count.sum()), None, None, None))
            out.append((int(part), True, 0, key[count == 1].tobytes(), key[count > 1].tobytes(),
                        count[count > 1].astype(np.uint32).tobytes()))
        kinds = [pa.int32(), pa.bool_(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*out) if out else [[]] * 6, kinds)], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, size = [], 0
        for words in _runs(batches):
            for _, value in words.hashes(longest):
                values.append(value)
                size += len(value)
            if size >= HASHES:
                yield rows(values)
                size = 0
        yield rows(values)

    return run


class Summary:
    """A Misra-Gries summary of keys with more counters than ``mass / threshold``.

    Summaries of parts of the data may be added in any order. ``frequent`` has every
    key that occurred at least ``threshold`` times among at most ``mass`` occurrences.
    """

    def __init__(self, mass: int, threshold: int):
        self.capacity, self.threshold = mass // threshold + 1, threshold
        self.taken = 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > max(self.capacity, 1 << 21):
            self._merge()

    def _merge(self) -> None:
        keys, counts = (np.concatenate(c) for c in zip((self.keys, self.counts), *self.waiting))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        keys, counts = keys[new], np.add.reduceat(counts, new) if len(new) else counts
        if len(keys) > self.capacity:
            least = len(keys) - self.capacity - 1
            taken = int(np.partition(counts, least)[least])
            self.taken += taken
            keys, counts = keys[counts > taken], counts[counts > taken] - taken
        self.keys, self.counts, self.waiting, self.size = keys, counts, [], 0

    def frequent(self) -> np.ndarray:
        self._merge()
        return self.keys[self.counts >= self.threshold - self.taken]


def _frequent_bits(threshold: int, bits: int):
    """The bits of each hash partition's frequent keys. Rows come sorted: a partition's masses, then its counts."""

    def finished(part: int, summary: Summary) -> pa.RecordBatch:
        region = np.zeros(bits, bool)
        region[(summary.frequent().astype(np.uint64) * np.uint64(bits)) >> np.uint64(32)] = True
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(region).tobytes()])], ["part", "bits"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, mass, summary = None, 0, None
        for batch in batches:
            for i in range(batch.num_rows):
                part = batch["part"][i].as_py()
                if part != current:
                    if summary is not None:
                        yield finished(current, summary)
                    current, mass, summary = part, 0, None
                if not batch["summary"][i].as_py():
                    mass += batch["mass"][i].as_py()
                    continue
                summary = summary or Summary(mass, threshold)
                once, often, counts = (np.frombuffer(batch[c][i].as_buffer(), np.uint32) for c in ("once", "often", "counts"))
                summary.add(np.concatenate([once, often]), np.concatenate([np.ones(len(once), np.int64), counts.astype(np.int64)]))
        if summary is not None:
            yield finished(current, summary)

    return run


def _count_phrases(shared, longest: int, partitions: int, bits: int):
    """Exact counts, by words, of all phrases that the filter lets through, added up over many runs of text."""

    def passes(value: np.ndarray) -> np.ndarray:
        part, key = _place(value, partitions)
        at = (key.astype(np.uint64) * np.uint64(bits)) >> np.uint64(32)
        return (shared.value[part, at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1

    def rows(words: _Run) -> Iterator[pa.RecordBatch]:
        size = len(words.words)
        totals = np.bincount(words.tokens // max(size, 1), minlength=len(words.names))
        yield counted(words, np.arange(len(totals)), pa.array([""] * len(totals)), 0, totals)
        known = np.full(len(words.tokens), -1)  # the number of the phrase so far that starts at each word
        lang = phrases = None
        for n, (at, value) in enumerate(words.hashes(longest), 1):
            before = known[at]
            at = at[passes(value) & ((n == 1) | (before >= 0))]
            last = words.tokens[at + n - 1]
            pair = last if n == 1 else known[at] * (size * len(words.names)) + last
            different, number, counts = np.unique(pair, return_inverse=True, return_counts=True)
            known[:] = -1
            known[at] = number
            start, end = np.divmod(different, size * len(words.names)) if n > 1 else (None, different)
            ending = words.words.take(pa.array(end % size))
            lang = end // size if n == 1 else lang[start]
            phrases = ending if n == 1 else pc.binary_join_element_wise(phrases.take(pa.array(start)), ending, " ")
            yield counted(words, lang, phrases, n, counts)

    def counted(words: _Run, lang, phrases, n: int, counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array(words.names, pa.string()).take(pa.array(lang)), phrases.cast(pa.string()), pa.array(np.full(len(counts), n, np.int32)),
            pa.array(counts.astype(np.int64))], ["lang", "phrase", "words", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added_up(batch for words in _runs(batches) if len(words.tokens) for batch in rows(words))

    return run


def added_up(batches: Iterable[pa.RecordBatch], most: int | None = None) -> Iterator[pa.RecordBatch]:
    """Counts ``n`` of equal phrases added up, ``most`` rows at a time: a phrase found in every text is sent rarely."""
    most = most or PHRASES

    def total() -> pa.Table:
        sums = pa.Table.from_batches(waiting).group_by(["lang", "phrase", "words"], use_threads=False).aggregate([("n", "sum")])
        return sums.select(["lang", "phrase", "words", "n_sum"]).rename_columns(["lang", "phrase", "words", "n"])

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= most:
            sums = total()
            waiting, size = sums.to_batches(), sums.num_rows
            if size > most // 2:
                yield from waiting
                waiting, size = [], 0
    if waiting:
        yield from total().to_batches()


def frequent_phrases(documents: DataFrame, threshold: int = 100, longest: int = 5) -> DataFrame:
    """Exact counts of every phrase of up to ``longest`` words that occurs at least ``threshold`` times in a language.

    Takes (text, lang) and returns lang, phrase, words (its length) and n. A row with an
    empty phrase and length 0 gives each language's number of words. Text is split into
    pieces at ``.,;:!?`` and line ends, and those into words at spaces and tabs; A-Z are
    lower-cased. Null texts are empty, and a null language is ``und``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (6 * PARTITION_WORDS) + 1)
    bits = max(8, FILTER_BITS // partitions // 8 * 8)
    counted = texts.mapInArrow(_count_hashes(longest, partitions),
                               "part int, summary boolean, mass bigint, once binary, often binary, counts binary")
    found = counted.repartition(partitions, "part").sortWithinPartitions("part", "summary").mapInArrow(
        _frequent_bits(threshold, bits), "part int, bits binary")
    region = np.zeros((partitions, bits // 8), np.uint8)
    for row in found.collect():  # FILTER_BITS in all
        region[row.part] = np.frombuffer(row.bits, np.uint8)
    shared = spark.sparkContext.broadcast(region)
    exact = texts.mapInArrow(_count_phrases(shared, longest, partitions, bits), "lang string, phrase string, words int, n bigint")
    return exact.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= threshold) | (F.col("words") == 0))


def collocations(documents: DataFrame, threshold: int = 100, longest: int = 5, most: int = 2000, within: int = 100) -> DataFrame:
    """Each language's ``most`` strongest phrases of two or more words that occur ``threshold`` times.

    A phrase found ``a`` times is cut in two at each place. With ``l`` and ``r`` the counts of
    its parts and ``n`` the language's words, the cut scores 1000 * a * n / (l * r), rounded
    down; the weakest cut counts, the first if equal. A phrase is left out if a longer frequent
    phrase around it has at least ``within`` per cent of its occurrences. Returns lang, rank,
    phrase, a, l, r, n and score; equal scores are ordered by ``a``, then by the phrase's bytes.
    """
    spark = documents.sparkSession
    with shuffles_freed(spark):
        counts = materialise(frequent_phrases(documents, threshold, longest), scratch_folder(spark, "phrases"))
    phrases = counts.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"))
    # a phrase inside a longer one is also inside one that is a single word longer, which is at least as frequent
    around = phrases.where("words >= 3").select("lang", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = phrases.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * within)).drop("longer")
    cuts = free.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("cut")).select(
        "*", F.expr("substring_index(phrase, ' ', cut)").alias("left"), F.expr("substring_index(phrase, ' ', cut - words)").alias("right"))
    parts = counts.where("words >= 1")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.join(counts.where("words = 0").select("lang", "n"), "lang")
    score = F.expr("(CAST(1000 AS DECIMAL(4, 0)) * CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0))) "
                   "div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(18, 0)))")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "at.l", "at.r", "n", "at.score")

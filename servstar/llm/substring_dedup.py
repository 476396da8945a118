"""Fuzzy passages that documents share: partners by word runs, then alignment of whole texts.

Every run of four words leads to the first document that holds it. A passage of
50 words with ten changed still has seven such runs, so partners with fewer near
any common run are passed over without loss. A passage may consist of runs that
earlier documents hold singly; longer runs, thinned so that 50 equal words always
have one, lead to the first document that holds those together.

The words of both partners are then compared in full. Equal stretches are chained
in order; a Fenwick tree over positions finds the best chain behind each stretch,
less a cost for the gap. The words in the gaps are aligned too, and each chain is
cut into the longest parts that are similar enough.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servstar.session import materialise, scratch_folder, shuffles_freed

MIN_WORDS, SIMILARITY = 50, 0.8
SHINGLE = 4
#: Runs of four words that MIN_WORDS words with the most changes allowed still share.
LEAST_SHARED = 7
#: Longer runs and how many neighbours each is the smallest of: 19 and 50 equal words always share one.
RUNS = {12: 8, 41: 10}
#: Passages of any length have LEAST_SHARED such runs within this many words.
WINDOW = 2 * MIN_WORDS
#: What a word between two chained stretches costs, where an equal word earns 1.
GAP_COST = 0.1
#: Long equal stretches are chained in parts, so that an overlap costs a part only.
PART = 16
CACHE_SIZE = 1_000_000
#: Word runs or matches held at a time.
CHUNK = 2_000_000
#: Word runs that one task looks up, about. Partitions grow in number with the texts, not in size.
PARTITION_RUNS = 2_000_000
PACKED = "bucket int, h binary, doc binary, pos binary"
FOUND = {"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32(), "source_id": pa.int64(),
         "source_start": pa.int32(), "source_end": pa.int32(), "similarity": pa.float64()}


def shared_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, start, end, source_id, source_start, source_end, similarity) per passage found.

    ``documents`` has doc_id (a whole number) and text. Positions count words
    (runs without ASCII white space; A-Z is lower-cased), end exclusive. The
    source is a document with a smaller doc_id. Null texts and ids have no
    passages; rows that repeat a doc_id never match each other; other columns
    are ignored.
    """
    spark = documents.sparkSession
    folder = scratch_folder(spark, "passages")
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    with shuffles_freed(spark):
        words = materialise(texts.mapInArrow(_words, "doc_id bigint, words binary").distinct(), f"{folder}/words")
        size = words.agg(F.sum(F.octet_length("words"))).first()[0] or 0
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (2 * PARTITION_RUNS) + 1)
        runs = words.mapInArrow(lambda batches: _runs(batches, 4 * partitions), PACKED)
        held = runs.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(
            _first_holders, "doc_id bigint, source_id bigint, pos int")
        pairs = materialise(held.repartition("doc_id").sortWithinPartitions("doc_id", "pos").mapInArrow(
            _partners, "doc_id bigint, source_id bigint"), f"{folder}/pairs")
        return _compared(words, pairs, size, folder)


def _compared(words: DataFrame, pairs: DataFrame, size: int, folder: str) -> DataFrame:
    """The passages of all ``pairs``, found in rounds that each send about ``size`` bytes of words, once the corpus."""
    spark = words.sparkSession
    lengths = words.select("doc_id", F.octet_length("words").alias("n"))
    rounds = (pairs.join(lengths, "doc_id").agg(F.sum("n")).first()[0] or 0) // max(size, 1) + 1
    sources = words.select(F.col("doc_id").alias("source_id"), F.col("words").alias("source_words"))
    kinds = "doc_id bigint, start int, end int, source_id bigint, source_start int, source_end int, similarity double"
    for number in range(rounds):
        own = pairs.where(F.pmod(F.xxhash64("doc_id", "source_id"), F.lit(rounds)) == number)
        both = own.join(words, "doc_id").join(sources, "source_id").select("doc_id", "words", "source_id", "source_words")
        both.mapInArrow(_passages, kinds).write.parquet(f"{folder}/passages/round={number}")
    return spark.read.schema(kinds).parquet(*[f"{folder}/passages/round={number}" for number in range(rounds)]).distinct()


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as two bytes of hash per word."""
    known: dict[bytes, int] = {}
    for batch in batches:
        if len(known) > CACHE_SIZE:
            known.clear()
        docs, packed = [], []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            words = (text or b"").lower().split()
            if len(words) < SIMILARITY * MIN_WORDS:
                continue
            for word in set(words):
                if word not in known:
                    known[word] = xxhash.xxh64_intdigest(word) & 0xFFFF
            docs.append(doc)
            packed.append(np.array([known[word] for word in words], "<u2").tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "words"])


def _shingles(words: np.ndarray) -> np.ndarray:
    """Every run of four words as one number."""
    wide = words.astype(np.uint64)
    n = len(words) - SHINGLE + 1
    return wide[:n] | wide[1:n + 1] << np.uint64(16) | wide[2:n + 2] << np.uint64(32) | wide[3:n + 3] << np.uint64(48)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ numbers >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return numbers ^ numbers >> np.uint64(29)


def _long_runs(shingles: np.ndarray, length: int, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the runs of ``length`` words that are the smallest among their neighbours."""
    n = len(shingles) + SHINGLE - length
    if n < neighbours:
        return shingles[:0], np.arange(0)
    hashes = np.full(n, length, np.uint64)
    for k in [*range(0, length - SHINGLE, SHINGLE), length - SHINGLE]:
        hashes = _mixed(hashes ^ shingles[k:k + n])
    near = np.lib.stride_tricks.sliding_window_view(hashes, neighbours)
    at = np.unique(near.argmin(1) + np.arange(len(near)))
    return hashes[at], at


def _runs(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Word runs dealt out by hash; those of more than four words have negative positions."""
    held, size = [], 0
    for batch in batches:
        for doc, packed in zip(batch["doc_id"].to_pylist(), batch["words"].to_pylist()):
            shingles = _shingles(np.frombuffer(packed, "<u2"))
            kinds = [(_mixed(shingles), np.arange(len(shingles)))]
            kinds += [(h, -1 - at) for h, at in (_long_runs(shingles, *run) for run in RUNS.items())]
            h, at = (np.concatenate(x) for x in zip(*kinds))
            held.append((h, np.full(len(h), doc), at))
            size += len(h)
            if size >= CHUNK:
                yield _runs_batch(held, buckets)
                held, size = [], 0
    if held:
        yield _runs_batch(held, buckets)


def _runs_batch(held: list[tuple], buckets: int) -> pa.RecordBatch:
    """One row per bucket, with the bytes of its columns."""
    h, doc, pos = (np.concatenate(x) for x in zip(*held))
    bucket = (h >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    names, starts = np.unique(bucket[order], return_index=True)
    h, doc, pos = h.astype("<u4")[order], doc[order], pos[order]
    rows = [(h[a:b].tobytes(), _steps(doc[a:b]), _steps(pos[a:b])) for a, b in zip(starts, [*starts[1:], len(bucket)])]
    return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), *[pa.array(column, pa.binary()) for column in zip(*rows)]],
                                      ["bucket", "h", "doc", "pos"])


def _steps(numbers: np.ndarray) -> bytes:
    """The differences between neighbours, compressed with all lowest bytes first."""
    return zstandard.compress(np.diff(numbers, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _from_steps(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view("<i8").ravel())


def _first_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run's place with the first document that holds the run; the rows of a bucket follow each other."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for _, group in itertools.groupby(rows, key=lambda row: row[0]):
        _, *columns = zip(*group)
        h = np.frombuffer(b"".join(columns[0]), "<u4")
        doc, pos = (np.concatenate([_from_steps(packed) for packed in column]) for column in columns[1:])
        order = np.argsort(h, kind="stable")
        h, doc, pos = h[order], doc[order], pos[order]
        starts = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
        first = np.repeat(np.minimum.reduceat(doc, starts), np.diff([*starts, len(h)]))
        later = first < doc
        yield pa.RecordBatch.from_arrays([pa.array(doc[later]), pa.array(first[later]), pa.array(pos[later].astype(np.int32))], ["doc_id", "source_id", "pos"])


def _partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of documents that may share a passage; the rows of a document follow each other."""
    rest = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)]
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            rest = [np.concatenate([old, new.to_numpy()]) for old, new in zip(rest, batch.columns)]
        doc, source, pos = rest
        starts = np.flatnonzero(np.diff(doc, prepend=doc[:1] - 1)).tolist()
        ends = starts[1:] + [len(doc)] * (batch is None and len(doc) > 0)
        docs, sources = [], []
        for a, b in zip(starts, ends):
            chosen = partners(source[a:b], pos[a:b])
            docs += [doc[a]] * len(chosen)
            sources += chosen
        rest = [column[starts[-1]:] if starts else column for column in rest]
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(sources, pa.int64())], ["doc_id", "source_id"])


def partners(source: np.ndarray, pos: np.ndarray) -> list[int]:
    """Documents to compare with one whose runs, by position, are first held by ``source``.

    What a partner shares is held first by itself or by an earlier document.
    """
    chosen = set(source[pos < 0].tolist())
    source, pos = source[pos >= 0], pos[pos >= 0]
    if len(pos) >= LEAST_SHARED:
        for one in set(source.tolist()) - chosen:
            shared, own = pos[source <= one], pos[source == one]
            if len(shared) >= LEAST_SHARED:
                near = np.searchsorted(shared, own + MIN_WORDS, "right") - np.searchsorted(shared, own - MIN_WORDS)
                if near.max() >= LEAST_SHARED:
                    chosen.add(one)
    return sorted(chosen)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for doc, words, source, source_words in zip(*[column.to_pylist() for column in batch.columns]):
            for start, end, source_start, source_end, similarity in compare(np.frombuffer(words, "<u2"), np.frombuffer(source_words, "<u2")):
                found.append((doc, start, end, source, source_start, source_end, similarity))
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(FOUND.values())], list(FOUND))


def compare(words: np.ndarray, source: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """(start, end, source start, source end, similarity) of the passages two texts share, each place in ``words`` once."""
    at, other, size = _stretches(_shingles(words), _shingles(source))
    if not len(at) or (size - SHINGLE + 1).sum() < LEAST_SHARED:
        return []
    longest = size.argmax()
    if size[longest] == len(words):
        return [(0, len(words), int(other[longest]), int(other[longest]) + len(words), 1.0)]
    parts = -(-size // PART)
    offset = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * PART
    a, b, n = np.repeat(at, parts) + offset, np.repeat(other, parts) + offset, np.minimum(np.repeat(size, parts) - offset, PART)
    order = np.lexsort((b, a))
    passages, covered = [], np.zeros(len(words), bool)
    for chain in _chains(*[x[order].tolist() for x in (a, b, n)]):
        if not _is_dense(chain) or covered[chain[0][0]:chain[-1][0] + chain[-1][2]].all():
            continue
        for passage in _similar_parts(chain, words, source):
            if not covered[passage[0]:passage[1]].all():
                covered[passage[0]:passage[1]] = True
                passages.append(passage)
    return sorted(passages)


def _stretches(mine: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in both texts and lengths in words of all longest equal stretches of four words or more."""
    order = np.argsort(theirs, kind="stable")
    ranked = theirs[order]
    low = np.searchsorted(ranked, mine)
    count = np.searchsorted(ranked, mine, "right") - low
    count[~_near_others(count > 0)] = 0
    total = np.cumsum(count)
    found, done = [], 0
    while done < len(mine):
        behind = total[done - 1] if done else 0
        end = max(done + 1, int(np.searchsorted(total, behind + CHUNK, "right")))
        n = count[done:end]
        at = np.repeat(np.arange(done, end), n)
        other = order[np.repeat(low[done:end] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        found.append(_joined(at, other, np.ones(len(at), np.int64)))
        done = end
    at, other, size = found[0] if len(found) == 1 else _joined(*[np.concatenate(x) for x in zip(*found)])
    return at, other, size + SHINGLE - 1


def _near_others(shared: np.ndarray) -> np.ndarray:
    """Which places lie in a window with enough shared runs for a passage."""
    behind = np.concatenate([[0], np.cumsum(shared), np.full(WINDOW, shared.sum())])
    dense = np.concatenate([[0], np.cumsum(behind[WINDOW:-1] - behind[:-WINDOW - 1] >= LEAST_SHARED)])
    ends = np.arange(1, len(shared) + 1)
    return dense[ends] > dense[np.maximum(ends - WINDOW, 0)]


def _is_dense(chain: list[tuple[int, int, int]]) -> bool:
    """Whether a window of the chain has enough shared runs for a passage."""
    first = runs = 0
    for a, _, n in chain:
        runs += max(n - SHINGLE + 1, 0)
        while chain[first][0] + chain[first][2] + WINDOW < a:
            runs -= max(chain[first][2] - SHINGLE + 1, 0)
            first += 1
        if runs >= LEAST_SHARED:
            return True
    return False


def _joined(at: np.ndarray, other: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches that follow each other in both texts, as one."""
    order = np.lexsort((at, at - other))
    at, other, size = at[order], other[order], size[order]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + size[:-1]) | (other[1:] != other[:-1] + size[:-1])
    starts = np.flatnonzero(new)
    return at[starts], other[starts], np.add.reduceat(size, starts) if len(starts) else size


def _chains(at: list[int], other: list[int], size: list[int]) -> Iterator[list[tuple[int, int, int]]]:
    """Stretches in the same order in both texts, the best chain first; each stretch is in one chain."""
    ends = sorted({b + n for b, n in zip(other, size)})
    floor = np.searchsorted(ends, other, "right").tolist()
    ranks = {end: i + 1 for i, end in enumerate(ends)}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ends) + 1)
    waiting = sorted(range(len(at)), key=lambda i: at[i] + size[i])
    scores, before, entered = [0.0] * len(at), [-1] * len(at), 0
    for i, (a, b, n) in enumerate(zip(at, other, size)):
        while at[waiting[entered]] + size[waiting[entered]] <= a:
            j = waiting[entered]
            entry, rank = (scores[j] + GAP_COST * (at[j] + other[j] + 2 * size[j]), j), ranks[other[j] + size[j]]
            while rank < len(tree):
                if entry > tree[rank]:
                    tree[rank] = entry
                rank += rank & -rank
            entered += 1
        best, rank = tree[0], floor[i]
        while rank:
            if tree[rank] > best:
                best = tree[rank]
            rank &= rank - 1
        gain = best[0] - GAP_COST * (a + b)
        scores[i] = n + max(gain, 0)
        before[i] = best[1] if gain > 0 else -1
    used = [False] * len(at)
    for i in sorted(range(len(at)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append((at[i], other[i], size[i]))
            i = before[i]
        if chain:
            yield chain[::-1]


def _similar_parts(chain: list[tuple[int, int, int]], words: np.ndarray, source: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """The longest parts of a chain that are passages, without loose equal words at their ends."""
    a, b, _ = chain[0]
    runs = _equal_runs(words, source, max(0, a - MIN_WORDS), a, max(0, b - MIN_WORDS), b)
    for (a, b, n), (c, d, _) in zip(chain, chain[1:]):
        runs += [(a, b, n), *_equal_runs(words, source, a + n, c, b + n, d)]
    c, d, m = chain[-1]
    runs += [(c, d, m), *_equal_runs(words, source, c + m, c + m + MIN_WORDS, d + m, d + m + MIN_WORDS)]
    if sum(n for _, _, n in runs) < SIMILARITY * MIN_WORDS:
        return []
    at, other, size = np.array(runs).T
    gaps = np.maximum(np.diff(at), np.diff(other)) - size[:-1]
    equal, length = np.cumsum(size), np.cumsum(size + np.concatenate([[0], gaps]))
    surplus, dense = equal - SIMILARITY * length, equal - length / 2
    passages, todo = [], [(0, len(at))]
    while todo:
        low, high = todo.pop()
        if low >= high:
            continue
        # The last run up to which a part from each run on is similar enough, by the greatest surplus still ahead.
        ahead = np.maximum.accumulate(surplus[low:high][::-1])[::-1]
        needed = surplus[low:high] - (1 - SIMILARITY) * size[low:high] - 1e-9
        last = low + np.searchsorted(-ahead, -needed, "right") - 1
        shared = equal[last] - equal[low:high] + size[low:high]
        i = int(shared.argmax())
        if shared[i] < SIMILARITY * MIN_WORDS:
            continue
        i, j = low + i, int(last[i])
        end = i + int(dense[i:j + 1].argmax())
        start = i + int((dense[i:end + 1] - size[i:end + 1] / 2).argmin())
        if equal[end] - equal[start] + size[start] >= SIMILARITY * MIN_WORDS:
            i, j = start, end
        n = int(equal[j] - equal[i] + size[i])
        passages.append((int(at[i]), int(at[j] + size[j]), int(other[i]), int(other[j] + size[j]), n / int(length[j] - length[i] + size[i])))
        todo += [(low, i), (j + 1, high)]
    return passages


def _equal_runs(words: np.ndarray, source: np.ndarray, start: int, end: int, source_start: int, source_end: int) -> list[tuple[int, int, int]]:
    """Equal words in the same order between two places of both texts."""
    mine, theirs = words[start:end].tolist(), source[source_start:source_end].tolist()
    if not set(mine) & set(theirs):
        return []
    blocks = SequenceMatcher(None, mine, theirs, autojunk=False).get_matching_blocks()
    return [(start + a, source_start + b, n) for a, b, n in blocks if n]

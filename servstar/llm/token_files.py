"""Token ids in compressed binary files.

Ids are written with a range coder. Three adaptive models, of orders 0 to 2 (no
earlier id, the last one, the last two), predict the next id; their predictions
are mixed by how well each has done so far. All arithmetic is on integers, so
any machine decodes what another has encoded.

A file row holds consecutive documents, cut into blocks that are coded
independently from a fresh model and carry a checksum: a damaged block costs
only itself. The blocks of a row advance in step, one numpy lane each. Rows are
cut inside tasks, in document order; no task holds more than its range.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from servstar.session import materialise

#: Ids per block, blocks per row, and bits of a context's place in its table.
BLOCK, LANES, SLOTS = 2048, 1024, 10
#: Times in a row that a context's guess was right, counted up to this.
SURE = 3
#: Order 0 knows ids by their number of binary digits; each number keeps at least this share of 65,536.
SIZES, LEAST = 17, 32
#: The distribution that each number of digits pulls towards when it occurs.
AIMS = np.array([[i * LEAST if i <= size else 65536 - (SIZES - i) * LEAST for i in range(SIZES + 1)]
                 for size in range(SIZES)], np.int32)
CACHE_SIZE = 1_000_000


class _Coder:
    """Predictions and range of many blocks, advancing together.

    The last id, and the last two, each recall the id that followed them before
    (orders 1 and 2); order 0 is a distribution over all ids. How much each
    counts in the mix depends on how sure both memories are, and is learnt.
    The range is 48 bits wide and moves on by 16.
    """

    def __init__(self, lanes: int):
        self.every = np.arange(lanes)
        self.memory = np.zeros((2, lanes << SLOTS), np.int32)
        self.trust = np.repeat(np.array([[1 << 10, 1 << 14, 1 << 15, 3 << 14]]).T, lanes * (SURE + 1), 1).reshape(-1)
        self.trust = np.stack([self.trust, self.trust.reshape(SURE + 1, SURE + 1, lanes).swapaxes(0, 1).reshape(-1)])
        self.sizes = np.tile(np.arange(SIZES + 1, dtype=np.int32) * 65536 // SIZES, (lanes, 1))
        self.places = np.stack([self.every << SLOTS] * 2)
        self.last = np.zeros(lanes, np.int64)
        self.low = np.zeros(lanes, np.int64)
        self.range = np.full(lanes, 1 << 48, np.int64)

    def guess(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids that orders 1 and 2 expect, and where the shares of order 2 and then order 1 end."""
        self.seen = np.stack([self.memory[0][self.places[0]], self.memory[1][self.places[1]]])
        sure = self.seen >> 16
        self.state = (sure[1] * (SURE + 1) + sure[0]) * len(self.every) + self.every
        second, first = self.trust[0][self.state], self.trust[1][self.state]
        return self.seen & 0xFFFF, second, second + ((65536 - second) * first >> 16)

    def learn(self, ids: np.ndarray, guesses: np.ndarray) -> None:
        """Adapt memories and trust to the ids that came, and move on to their contexts."""
        right = guesses == ids
        for order, share in ((1, self.trust[0]), (0, self.trust[1])):
            at = self.state if order else self.state[~right[1]]
            hit = right[1] if order else right[0][~right[1]]
            old = share[at]
            share[at] = np.clip(old + ((hit * 65536 - old) >> 4), 256, 65280)
        sure = np.where(right, np.minimum((self.seen >> 16) + 1, SURE), 1)
        for order in (0, 1):
            self.memory[order][self.places[order]] = sure[order] << 16 | ids
        mixed = np.stack([ids * 0x9E3779B1, ids * 0x9E3779B1 + self.last * 0x2545F491 + 1])
        self.places = (self.every << SLOTS) + (mixed >> 15 & (1 << SLOTS) - 1)
        self.last = ids

    def learn_size(self, lanes: np.ndarray, size: np.ndarray) -> None:
        old = self.sizes[lanes]
        self.sizes[lanes] = old + ((AIMS[size] - old) >> 5)

    def narrow(self, lanes: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Keep the part from ``start`` to ``end`` of 65,536; returns the (lanes, words) that this settles."""
        step = self.range[lanes] >> 16
        low, width = self.low[lanes] + step * start, step * (end - start)
        self.low[lanes], self.range[lanes] = low, width
        settled = []
        while True:
            same = (low ^ (low + width)) < 1 << 32
            moving = np.nonzero(same | (width < 1 << 16))[0]
            if not len(moving):
                return settled
            lanes, low, width, same = lanes[moving], low[moving], width[moving], same[moving]
            # A range too small that still straddles two words is cut off where the second begins.
            width = np.where(same, width, -low & 0xFFFF) << 16
            settled.append((lanes, low >> 32))
            low = (low & 0xFFFFFFFF) << 16
            self.low[lanes], self.range[lanes] = low, width


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Code ids below 65,535 as blocks: a CRC-32 of the ids, then the coded words."""
    lanes = -(-len(ids) // BLOCK)
    padded = np.zeros(lanes * BLOCK, np.int64)
    padded[:len(ids)] = ids
    grid = np.ascontiguousarray(padded.reshape(lanes, BLOCK).T)
    coder, count = _Coder(lanes), np.zeros(lanes, np.int64)
    out = np.zeros((lanes, 3 * BLOCK + 8), "<u2")

    def put(settled: list[tuple[np.ndarray, np.ndarray]]) -> None:
        for at, words in settled:
            out[at, count[at]] = words
            count[at] += 1

    for value in grid[:min(BLOCK, len(ids))]:
        guesses, second, first = coder.guess()
        by_second, by_first = guesses[1] == value, guesses[0] == value
        put(coder.narrow(coder.every, np.where(by_second, 0, np.where(by_first, second, first)),
                         np.where(by_second, second, np.where(by_first, first, 65536))))
        new = np.nonzero(~(by_second | by_first))[0]
        number = value[new] + 1
        size = np.frexp(number)[1].astype(np.int64) - 1
        put(coder.narrow(new, coder.sizes[new, size], coder.sizes[new, size + 1]))
        coder.learn_size(new, size)
        rest = (number << 16 - size) - 65536
        put(coder.narrow(new, rest, rest + (65536 >> size)))
        coder.learn(value, guesses)
    for shift in (32, 16, 0):
        put([(coder.every, coder.low >> shift & 0xFFFF)])
    checks = [zlib.crc32(ids[start:start + BLOCK].astype("<u4").tobytes()) for start in range(0, len(ids), BLOCK)]
    return [check.to_bytes(4, "little") + out[lane, :count[lane]].tobytes() for lane, check in enumerate(checks)]


def decode_blocks(blocks: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of the blocks, as little-endian unsigned 32-bit integers; a wrong checksum is an error."""
    lanes = len(blocks)
    data = np.zeros((lanes, max(map(len, blocks), default=0) // 2 + 4), np.int64)
    for lane, block in enumerate(blocks):
        data[lane, :len(block) // 2 - 2] = np.frombuffer(block, "<u2", offset=4, count=len(block) // 2 - 2)
    coder = _Coder(lanes)
    code, place = data[:, 0] << 32 | data[:, 1] << 16 | data[:, 2], np.full(lanes, 3)
    grid = np.zeros((BLOCK, lanes), np.int64)

    def target(at: np.ndarray) -> np.ndarray:
        return np.clip((code[at] - coder.low[at]) // (coder.range[at] >> 16), 0, 65535)

    def take(settled: list[tuple[np.ndarray, np.ndarray]]) -> None:
        for at, _ in settled:
            code[at] = (code[at] & 0xFFFFFFFF) << 16 | data[at, np.minimum(place[at], data.shape[1] - 1)]
            place[at] += 1

    for value in grid[:min(BLOCK, n)]:
        guesses, second, first = coder.guess()
        aim = target(coder.every)
        by_second, by_first = aim < second, aim < first
        take(coder.narrow(coder.every, np.where(by_second, 0, np.where(by_first, second, first)),
                          np.where(by_second, second, np.where(by_first, first, 65536))))
        value[:] = np.where(by_second, guesses[1], guesses[0])
        new = np.nonzero(~by_first)[0]
        size = (coder.sizes[new, 1:] <= target(new)[:, None]).sum(1)
        size = np.minimum(size, SIZES - 1)
        take(coder.narrow(new, coder.sizes[new, size], coder.sizes[new, size + 1]))
        coder.learn_size(new, size)
        rest = target(new) >> 16 - size << 16 - size
        take(coder.narrow(new, rest, rest + (65536 >> size)))
        value[new] = (rest + 65536 >> 16 - size) - 1
        coder.learn(value, guesses)
    ids = grid.T.reshape(-1)[:n].astype("<u4")
    for lane, block in enumerate(blocks):
        if zlib.crc32(ids[lane * BLOCK:(lane + 1) * BLOCK].tobytes()) != int.from_bytes(block[:4], "little"):
            raise ValueError(f"block {lane} is damaged")
    return ids


def tokenize(documents: DataFrame, tokenizer_json: str, end_id: int = 1) -> DataFrame:
    """(doc_id, ids) for every row of ``documents`` (doc_id, text): 16-bit ids as bytes, ``end_id`` last.

    The tokenizer must split at white space, as vocabularies with word ends do;
    each different word is then encoded once. Null texts are empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.encode_special_tokens = True
        known: dict[bytes, bytes] = {}
        end = np.array([end_id], "<u2").tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [(text or b"").split() for text in part["text"].to_pylist()]
                if len(known) > CACHE_SIZE:
                    known.clear()
                new = list({word for text in texts for word in text if word not in known})
                for word, found in zip(new, tokenizer.encode_batch([w.decode() for w in new], add_special_tokens=False)):
                    known[word] = np.array(found.ids, "<u2").tobytes()
                ids = [b"".join([known[word] for word in text]) + end for text in texts]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(encoded, f"doc_id {kind}, ids binary")


def write_token_files(tokens: DataFrame, folder: str) -> DataFrame:
    """Write (doc_id, ids) in ascending doc_id order to ``folder`` (null ids first); returns the files as a table.

    Each row has its range and place in it, the documents' ids and lengths, and the coded blocks.
    """
    kind = dict(tokens.dtypes)["doc_id"]
    columns = f"part int, row int, doc_ids array<{kind}>, lengths array<bigint>, blocks array<binary>"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, docs, ids, size = 0, 0, [], [], 0

        def flush() -> pa.RecordBatch:
            joined = np.frombuffer(b"".join(ids), "<u2")
            blocks = encode_blocks(joined)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([row], pa.int32()), pa.array([docs], pa.list_(doc_type)),
                 pa.array([[len(x) // 2 for x in ids]], pa.list_(pa.int64())), pa.array([blocks], pa.list_(pa.binary()))],
                ["part", "row", "doc_ids", "lengths", "blocks"])

        for batch in batches:
            doc_type = batch["doc_id"].type
            for part, doc, own in zip(batch["part"].to_pylist(), batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                docs.append(doc)
                ids.append(own)
                size += len(own) // 2
                if size >= BLOCK * LANES:
                    yield flush()
                    row, docs, ids, size = row + 1, [], [], 0
        if docs:
            yield flush()

    n = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = tokens.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    return materialise(ordered.select(F.spark_partition_id().alias("part"), "doc_id", "ids").mapInArrow(packed, columns), folder)


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) per document: its ids as 32-bit integers, and how many ids all earlier ones have."""
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    rows = files.select("part", "row", length.alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part", "row").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.join(rows.select("part", "row", before.alias("first")), ["part", "row"])

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths = np.array(batch["lengths"][i].as_py(), np.int64)
                ends = np.cumsum(lengths)
                ids = decode_blocks(batch["blocks"][i].as_py(), int(lengths.sum()))
                own = [ids[end - n:end].tobytes() for end, n in zip(ends, lengths)]
                starts = pa.array(ends - lengths + batch["first"][i].as_py())
                yield pa.RecordBatch.from_arrays([batch["doc_ids"][i].values, starts, pa.array(own, pa.binary())],
                                                 ["doc_id", "start", "ids"])

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.select("doc_ids", "lengths", "blocks", "first").mapInArrow(unpacked, f"doc_id {kind}, start bigint, ids binary")

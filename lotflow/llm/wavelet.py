"""Token files as wavelet matrices.

A file holds the token ids of consecutive documents as succinct bit planes:
one bit per token and level, with counts every 512 bits. Without unpacking, a
reader can fetch the token at a position, count a token in a range and find
its k-th occurrence. A plane holds one bit of each id, most significant first;
before the next plane, ids with a 0 move stably in front of those with a 1.

Layout, little-endian: magic, then three 64-bit integers (tokens, levels,
documents), documents' ids, documents' ends, zeros per
level, counts of ones before each block, and the planes.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.llm.store import file_system, new_folder, staged
from lotflow.llm.tokens import encoder

MAGIC = b"LFWMAT01"
BLOCK = 512


class WaveletMatrix:
    """Token ids under rank and select."""

    def __init__(self, length: int, zeros: np.ndarray, before: np.ndarray, planes: np.ndarray):
        self.length, self.zeros, self.before, self.planes = length, zeros, before, planes
        self.levels = len(zeros)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """From unsigned integers below 2**32; as many levels as the largest needs."""
        levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        now = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        blocks = len(ids) // BLOCK + 1
        zeros, before = np.empty(levels, np.int64), np.zeros((levels, blocks), np.uint32)
        planes = np.zeros((levels, blocks * BLOCK // 8), np.uint8)
        for level in range(levels):
            ones = (now & (1 << (levels - 1 - level))) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[level, : len(packed)] = packed
            per_block = np.bitwise_count(planes[level].view(np.uint64)).reshape(blocks, -1).sum(1, dtype=np.uint32)
            before[level, 1:] = np.cumsum(per_block)[:-1]
            zeros[level] = len(ids) - int(per_block.sum())
            now = np.concatenate([now[~ones], now[ones]])
        return cls(len(ids), zeros, before, planes)

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level, at >> 3]) >> (at & 7) & 1

    def _ones(self, level: int, at: int) -> int:
        """Ones of a plane before position ``at``."""
        block = at // BLOCK
        own = np.unpackbits(self.planes[level, block * BLOCK // 8 : (at + 7) // 8], bitorder="little")
        return int(self.before[level, block]) + int(own[: at - block * BLOCK].sum())

    def _down(self, level: int, at: int, bit: int) -> int:
        ones = self._ones(level, at)
        return int(self.zeros[level]) + ones if bit else at - ones

    def __getitem__(self, at: int) -> int:
        """The token at position ``at``."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for level in range(self.levels):
            bit = self._bit(level, at)
            value, at = value << 1 | bit, self._down(level, at, bit)
        return value

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` stands in [start, end)."""
        end = self.length if end is None else end
        if token >> self.levels:
            return 0
        for level in range(self.levels):
            bit = token >> (self.levels - 1 - level) & 1
            start, end = self._down(level, start, bit), self._down(level, end, bit)
        return end - start

    def find(self, token: int, k: int) -> int | None:
        """Position of occurrence ``k`` (from 0) of ``token``; None if there are fewer."""
        if not 0 <= k < self.count(token):
            return None
        at = 0
        for level in range(self.levels):
            at = self._down(level, at, token >> (self.levels - 1 - level) & 1)
        at += k
        for level in reversed(range(self.levels)):
            bit = token >> (self.levels - 1 - level) & 1
            at = self._select(level, bit, at - (int(self.zeros[level]) if bit else 0))
        return at

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) 1 or 0 of a plane."""
        before = self.before[level].astype(np.int64)
        before = before if bit else np.arange(len(before)) * BLOCK - before
        block = int(np.searchsorted(before, k, "right")) - 1
        own = np.unpackbits(self.planes[level, block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(own == bit)[k - int(before[block])])

    def tokens(self) -> np.ndarray:
        """All tokens in order, by undoing the moves from the last plane to the first."""
        now = np.zeros(self.length, np.uint16 if self.levels <= 16 else np.uint32)
        for level in reversed(range(self.levels)):
            ones = np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)
            out = np.empty_like(now)
            out[~ones], out[ones] = now[: self.zeros[level]], now[self.zeros[level] :]
            out |= ones.astype(now.dtype) << (self.levels - 1 - level)
            now = out
        return now


def to_bytes(doc_ids: list[int | None], ends: np.ndarray, tokens: np.ndarray) -> bytes:
    """A file's content. A null document id is written as the smallest 64-bit integer."""
    matrix = WaveletMatrix.build(tokens)
    ids = np.array([np.iinfo(np.int64).min if i is None else i for i in doc_ids], np.int64)
    head = np.array([matrix.length, matrix.levels, len(ids)], np.int64)
    return b"".join([MAGIC, *(a.tobytes() for a in (head, ids, ends.astype(np.int64), matrix.zeros, matrix.before, matrix.planes))])


def from_bytes(data: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Document ids, their ends among the tokens, and the matrix."""
    if data[:8] != MAGIC:
        raise ValueError("not a token file")
    length, levels, docs = np.frombuffer(data, np.int64, 3, 8)
    at, blocks = 32, int(length) // BLOCK + 1
    parts = []
    for kind, count in ((np.int64, docs), (np.int64, docs), (np.int64, levels), (np.uint32, levels * blocks), (np.uint8, levels * blocks * BLOCK // 8)):
        parts.append(np.frombuffer(data, kind, int(count), at))
        at += parts[-1].nbytes
    ids, ends, zeros, before, planes = parts
    matrix = WaveletMatrix(int(length), zeros, before.reshape(levels, blocks), planes.reshape(levels, -1))
    return [None if i == np.iinfo(np.int64).min else int(i) for i in ids], ends, matrix


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 2, tokens_per_file: int = 1 << 24) -> DataFrame:
    """Writes the tokens of ``docs`` (doc_id, text) in ascending doc_id order; returns the list of files.

    Null texts are empty; every document ends with ``end_id``. Null ids come
    first; rows that share an id follow each other. The result has one row per
    file: its path, tokens, and ``start``, the number of tokens before it.
    """
    folder = new_folder(docs.sparkSession, "tokens")

    def write(batches):
        part = int(_partition())
        ids, rows, held, number = [], [], 0, 0

        def close():
            name = f"{folder}/{part:06d}-{number:05d}-{uuid.uuid4().hex}.wm"
            system, path = file_system(name)
            system.create_dir(path.rpartition("/")[0], recursive=True)
            with system.open_output_stream(path) as out:
                out.write(to_bytes(ids, np.cumsum([len(r) for r in rows]), np.concatenate(rows)))
            return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "path": [name], "n_tokens": [held]})

        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for name, tokens in zip(names, encoder(tokenizer, "leading").encode(batch.column("text").to_pylist()), strict=True):
                ids.append(name)
                rows.append(np.append(tokens, np.uint32(end_id)))
                held += len(tokens) + 1
                if held >= tokens_per_file:
                    yield close()
                    ids, rows, held, number = [], [], 0, number + 1
        if ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = staged(ordered.mapInArrow(write, "part long, number long, path string, n_tokens long"), "token_files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _partition() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def read_documents(files: DataFrame) -> DataFrame:
    """Per document of the listed files: doc_id, start among all tokens, tokens as little-endian unsigned 32-bit integers."""

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                system, own = file_system(path)
                with system.open_input_stream(own) as f:
                    ids, ends, matrix = from_bytes(f.read())
                tokens = matrix.tokens().astype("<u4")
                starts = np.append(0, ends[:-1])
                for at in range(0, len(ids), 1000):
                    some = slice(at, at + 1000)
                    data = [tokens[a:b].tobytes() for a, b in zip(starts[some], ends[some], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[some], pa.int64()), pa.array(start + starts[some], pa.int64()), pa.array(data, pa.binary())],
                        names=["doc_id", "start", "tokens"],
                    )

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "start").repartition(tasks).mapInArrow(read, "doc_id long, start long, tokens binary")


def token_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all ``documents`` as token files, reads them back and describes each document's tokens.

    ``tokenizer`` is the path of a byte-level BPE file, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    read = read_documents(write_token_files(docs, tokenizer))
    return read.select("doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))

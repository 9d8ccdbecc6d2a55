"""Packing documents into training sequences with related neighbours.

Each sequence begins with a seed document. A BM25 index over the tokens returns
its nearest unused neighbours, which fill the sequence in turn; the one that no
longer fits is cut and its rest seeds the next sequence. The index is sharded:
documents are dealt by the token with the greatest id, which byte-pair encoding
gives to its rarest merges, so that those with the same one meet, and each shard is packed on its own. Token statistics are those of the whole corpus.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.store import staged
from lotflow.llm.tokens import encoder

K1, B = 1.2, 0.75
#: Tokens indexed and packed together.
SHARD_TOKENS = 1 << 20


def _counts(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct tokens and how often each occurs."""
    ordered = np.sort(tokens)
    at = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.empty(0, np.int64)
    return ordered[at], np.diff(np.append(at, len(ordered)))


class Index:
    """Postings of a shard's documents, with BM25 weights."""

    def __init__(self, documents: list[np.ndarray], worth: np.ndarray, mean_length: float):
        found = [_counts(d) for d in documents]
        self.terms = [t[worth[t] > 0] for t, _ in found]
        terms = np.concatenate([t for t, _ in found])
        often = np.concatenate([c for _, c in found])
        owner = np.repeat(np.arange(len(found)), [len(t) for t, _ in found])
        useful = worth[terms] > 0  # tokens in over half of all documents tell nothing
        terms, often, owner = terms[useful], often[useful], owner[useful]
        length = np.array([len(d) for d in documents])[owner]
        weight = worth[terms] * often * (K1 + 1) / (often + K1 * (1 - B + B * length / mean_length))
        order = np.argsort(terms, kind="stable")
        self.owner, self.weight, self.size = owner[order], weight[order], len(documents)
        self.edges = np.searchsorted(terms[order], np.arange(len(worth) + 1))

    def scores(self, document: int) -> np.ndarray:
        """How well each document of the shard matches the terms of one of them."""
        starts = self.edges[self.terms[document]]
        sizes = self.edges[self.terms[document] + 1] - starts
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.owner[at], self.weight[at], self.size).astype(np.float64)


def pack_shard(documents: list[np.ndarray], worth: np.ndarray, mean_length: float, window: int):
    """Yields sequences as lists of (document, start, length). All but the last ones are full.

    Long documents fill sequences of their own first. What is left at the end of
    the shard is cut into sequences whose lengths are powers of two.
    """
    start = [0] * len(documents)
    for k, tokens in enumerate(documents):
        while len(tokens) - start[k] >= window:
            yield [(k, start[k], window)]
            start[k] += window
    rest = np.array([len(d) - s for d, s in zip(documents, start, strict=True)])
    index = Index(documents, worth, mean_length)
    unused, seed, nxt = rest > 0, None, 0
    while True:
        while seed is None and nxt < len(documents):
            seed, nxt = (nxt, nxt + 1) if unused[nxt] else (None, nxt + 1)
        if seed is None:
            return
        score = index.scores(seed)
        score[seed] = np.inf
        left = np.flatnonzero(unused)
        # In order of score; those without a common term follow in shard order.
        sequence, room, seed = [], window, None
        for k in left[np.argsort(-score[left], kind="stable")].tolist():
            take = min(room, int(rest[k]))
            sequence.append((k, start[k], take))
            start[k] += take
            rest[k] -= take
            room -= take
            unused[k] = rest[k] > 0
            if unused[k]:
                seed = k
            if not room:
                break
        if not room:
            yield sequence
        else:
            yield from _powers(sequence, window - room)


def _powers(pieces: list[tuple[int, int, int]], total: int):
    """``pieces`` of ``total`` tokens as sequences whose lengths are powers of two, the longest first."""
    pieces = pieces[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        sequence = []
        while room:
            doc, start, length = pieces.pop()
            take = min(room, length)
            sequence.append((doc, start, take))
            room -= take
            if take < length:
                pieces.append((doc, start + take, length - take))
        yield sequence


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Packs all ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    Returns one row per piece: doc_id, start and length within its document,
    tokens (little-endian unsigned 32-bit integers), doc_tokens, sequence_id and
    offset in the sequence. Every document ends with ``end_id``; null texts
    are empty. Rows that share a doc_id, or have none, are packed as they are.
    Other columns are not used.
    """

    def tokenize(batches):
        for batch in batches:
            keys, data = [], []
            for t in encoder(tokenizer, "dropped").encode(batch.column("text").to_pylist()):
                keys.append(int(t.max(initial=0)))
                data.append(np.append(t, np.uint32(end_id)).astype(kind).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), batch.column("doc_id"), pa.array(data, pa.binary())], names=["key", "doc_id", "tokens"])

    vocabulary = encoder(tokenizer, "dropped").tokenizer.get_vocab_size()
    kind = np.uint16 if vocabulary <= 1 << 16 else np.uint32
    tokens = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(tokenize, "key long, doc_id long, tokens binary"), "tokens")

    def arrays(column):
        return [np.frombuffer(t, kind) for t in column.to_pylist()]

    def count(batches):
        in_docs = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for t in arrays(batch.column("tokens")):
                in_docs[_counts(t)[0]] += 1
        at = np.flatnonzero(in_docs)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(in_docs[at])], names=["token", "n"])

    in_docs = np.zeros(vocabulary)  # bounded by the tokenizer's vocabulary
    for row in tokens.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():
        in_docs[row.token] = row.n
    all_docs, all_bytes = tokens.agg(F.count("*"), F.sum(F.length("tokens"))).first()
    worth = np.maximum(0, np.log((all_docs - in_docs + 0.5) / (in_docs + 0.5)))
    worth[[end_id, *np.flatnonzero(in_docs == 0)]] = 0
    mean_length = (all_bytes or 1) / kind().itemsize / max(1, all_docs)

    def sequences(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 36
        ids, held, size = [], [], 0

        def close():
            nonlocal number
            rows = []
            for sequence in pack_shard(held, worth, mean_length, window):
                offset = 0
                for k, start, length in sequence:
                    rows.append((ids[k], start, length, held[k][start : start + length].astype("<u4").tobytes(), len(held[k]), number, offset))
                    offset += length
                number += 1
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), PIECE, strict=True)], schema=PIECE)

        for batch in batches:
            for doc, t in zip(batch.column("doc_id").to_pylist(), arrays(batch.column("tokens")), strict=True):
                ids.append(doc)
                held.append(t)
                size += len(t)
                if size >= SHARD_TOKENS:
                    yield close()
                    ids, held, size = [], [], 0
        if ids:
            yield close()

    dealt = tokens.repartitionByRange("key", F.xxhash64("doc_id")).sortWithinPartitions("key", "doc_id", "tokens")
    return dealt.select("doc_id", "tokens").mapInArrow(sequences, "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")


PIECE = pa.schema([(c, pa.binary() if c == "tokens" else pa.int64()) for c in ("doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset")])


def packed_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Packs ``docs`` and gives a checksum of each piece's tokens in place of them.

    ``tokenizer`` is the path of a file whose tokenizer drops white space, by
    default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, tokenizer).select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all ``documents``."""
    return packed_pieces(spark.read.parquet(f"{root}/documents.parquet"))

"""Quality rules: which documents to keep.

Base rules reject texts with too few words or too many repeated passages. For
the rest, a linear-chain conditional random field reads a document as a
sequence of lines and Viterbi decoding marks each line as content or
boilerplate. A document is kept if enough of its text is in content lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lotflow.llm.store import sliced
from lotflow.llm.words import WHITE, grouped, windows, word_codes

#: What is found out about each document.
VERDICT = pa.struct([
    *((c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    ("base_failed", pa.bool_()), ("content_share", pa.float64()), ("kept", pa.bool_()),
])
#: Labelled documents that the model is fitted on at most, and lines that each of them has at most.
FIT_DOCS, FIT_LINES = 2_000, 2_000
_KINDS = 7


def _kinds() -> np.ndarray:
    """Kind of each character up to U+024F: 0 white space, 1 letter, 2 capital, 3 digit, 4 symbol, 5 other mark, 6 stop."""

    def kind(c: str) -> int:
        if c in WHITE:
            return 0
        if c in "#*$%&|<>":
            return 4
        if c in ".,;:":
            return 6
        return 2 if c.isupper() else 1 if c.isalpha() else 3 if c.isdigit() else 5

    return np.array([*map(kind, map(chr, range(0x250))), 1], np.uint8)


_KIND = _kinds()


def line_counts(text: str) -> np.ndarray:
    """Per line of ``text``: characters of each kind, then words."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    line = np.cumsum(codes == 10)
    lines = int(line[-1]) + 1 if len(line) else 1
    kind = _KIND[np.minimum(codes, 0x250)]
    white = kind == 0
    starts = ~white
    starts[1:] &= white[:-1]
    chars = np.bincount(line * _KINDS + kind, minlength=lines * _KINDS).reshape(lines, _KINDS)
    return np.column_stack([chars, np.bincount(line[starts], minlength=lines)])


def line_features(counts: np.ndarray) -> np.ndarray:
    """What the model sees of each line that has a word."""
    chars = counts[:, 1:_KINDS].sum(1)
    letters, capitals = counts[:, 1] + counts[:, 2], counts[:, 2]
    words = counts[:, _KINDS]
    share = lambda part, whole: part / np.maximum(whole, 1)
    return np.column_stack([
        np.ones(len(counts)), share(capitals, letters), np.minimum(4 * share(counts[:, 4], words), 4), np.minimum(4 * share(counts[:, 5], words), 4),
        share(counts[:, 3], chars), np.minimum(share(counts[:, 6], words), 2), np.log1p(words) / 4, np.minimum(share(chars, words) / 8, 4),
    ])


@dataclass
class LineModel:
    """Weights of a two-state chain: state 1 is content, state 0 boilerplate."""

    line: np.ndarray
    step: np.ndarray

    @classmethod
    def fit(cls, documents: list[np.ndarray], good: list[bool], rounds: int = 200, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
        """By gradient ascent on the likelihood; every line takes its document's label."""
        order = sorted(range(len(documents)), key=lambda k: -len(documents[k]))
        lengths = np.array([len(documents[k]) for k in order])
        label = np.array([int(good[k]) for k in order])
        # Documents shrink in length, so at each position the ones still running come first.
        running = [int((lengths > t).sum()) for t in range(lengths[0])]
        flat = np.concatenate([np.array([documents[k][t] for k in order[:n]]) for t, n in enumerate(running)])
        at = np.append(0, np.cumsum(running))
        truth = np.concatenate([label[:n] for n in running])
        weight = np.concatenate([1 / lengths[:n] for n in running])  # each document counts once
        line, step = np.zeros((flat.shape[1], 2)), np.zeros((2, 2))
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (line, step)]
        for turn in range(1, rounds + 1):
            score = flat @ line
            ahead = [score[: running[0]]]
            for t in range(1, len(running)):
                past = ahead[-1][: running[t], :, None] + step
                ahead.append(np.logaddexp(past[:, 0], past[:, 1]) + score[at[t] : at[t + 1]])
            back, pairs = np.zeros((running[-1], 2)), np.zeros((2, 2))
            state = np.empty_like(score)
            for t in reversed(range(len(running))):
                n = running[t]
                if t + 1 < len(running):
                    later = running[t + 1]
                    come = (score[at[t + 1] : at[t + 2]] + back)[:, None, :] + step
                    joint = ahead[t][:later, :, None] + come
                    joint = np.exp(joint - joint.max((1, 2), keepdims=True))
                    joint /= joint.sum((1, 2), keepdims=True)
                    seen = np.zeros_like(joint)
                    seen[np.arange(later), label[:later], label[:later]] = 1
                    pairs += ((seen - joint) / lengths[:later, None, None]).sum(0)
                    back = np.concatenate([np.logaddexp(come[:, :, 0], come[:, :, 1]), np.zeros((n - later, 2))])
                both = ahead[t] + back
                both = np.exp(both - both.max(1, keepdims=True))
                state[at[t] : at[t + 1]] = both / both.sum(1, keepdims=True)
            off = (np.eye(2)[truth] - state) * weight[:, None]
            for p, g, (m, v) in zip((line, step), (flat.T @ off, pairs), moments, strict=True):
                g = g / len(documents) - decay * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p += rate * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)
        return cls(line, step)

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The likeliest marks of a document's lines: true for content."""
        gain = features @ self.line
        best, came = gain[0], np.empty((len(gain), 2), np.int8)
        for t in range(1, len(gain)):
            past = best[:, None] + self.step
            came[t] = past.argmax(0)
            best = past.max(0) + gain[t]
        marks = np.empty(len(gain), bool)
        now = int(best.argmax())
        for t in reversed(range(len(gain))):
            marks[t] = now
            now = int(came[t, now]) if t else now
        return marks


def _repeat_words(codes: np.ndarray) -> int:
    """Words inside five-word windows that occur at least twice."""
    found = windows(codes, 5)
    ordered = np.sort(found)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(codes) + 1, np.int64)
    at = np.flatnonzero(np.isin(found, twice))
    edges[at] += 1
    edges[at + 5] -= 1
    return int((np.cumsum(edges) > 0).sum())


def judge(texts: list[str | None], model: LineModel | None, least_content: float):
    """Yields per text its counts, whether the base rules reject it, its content share and the verdict."""
    for group in grouped(texts):
        codes, _, ends = word_codes(group)
        start = 0
        for text, end in zip(group, ends.tolist(), strict=True):
            counts = line_counts(text)
            lines = [line for line in text.split("\n") if line.strip(WHITE)]
            words, repeats = end - start, _repeat_words(codes[start:end])
            failed = words < 10 or 100 * repeats > 20 * words
            share = None
            if not failed and model:
                worded = counts[counts[:, _KINDS] > 0]
                chars = worded[:, 1:_KINDS].sum(1)
                share = float(chars[model.decode(line_features(worded))].sum() / chars.sum())
            yield {
                "n_words": words, "word_chars": int(counts[:, 1:_KINDS].sum()), "n_symbols": int(counts[:, 4].sum()),
                "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeats, "base_failed": failed,
                "content_share": share, "kept": not failed and (share is None or share >= least_content),
            }
            start = end


def fit_line_model(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS, fit_lines: int = FIT_LINES) -> LineModel | None:
    """Fits the line model on up to ``fit_docs`` labelled documents, chosen by a hash of doc_id.

    The driver fits it, so what it gets is bounded: chosen documents of over
    ``fit_lines`` lines are left out, and of rows that share a doc_id only the
    one whose text comes first is used.
    ``labels`` has doc_id and quality (1 good, 0 bad); null labels and texts
    without words are left out. Without examples of both kinds there is no model (None).
    """
    marked = labels.filter("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_docs)

    def features(batches):
        for batch in batches:
            counts = [line_counts(t or "") for t in batch.column("text").to_pylist()]
            data = [line_features(c[c[:, _KINDS] > 0]).astype("<f8").tobytes() for c in counts]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(data, pa.binary())], names=["quality", "lines"])

    quality = F.col("quality").cast("int").alias("quality")
    short = docs.select("doc_id", "text").filter(F.regexp_count("text", F.lit("\n")) < fit_lines)
    once = short.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", quality).agg(F.min("text").alias("text"))
    rows = sorted(once.select("quality", "text").mapInArrow(features, "quality int, lines binary").collect())
    width = line_features(line_counts("a")).shape[1]
    known = [(np.frombuffer(r.lines, "<f8").reshape(-1, width), r.quality == 1) for r in rows if r.lines]
    if len({good for _, good in known}) < 2:
        return None
    return LineModel.fit([x for x, _ in known], [good for _, good in known])


def judged(docs: DataFrame, model: LineModel | None, least_content: float = 0.8, into: str = "quality_rules") -> DataFrame:
    """``docs`` with a struct column ``into`` (replaced if it exists): counts, base_failed, content_share and kept.

    A null or empty text has no words and fails the base rules. ``content_share``
    is null where the base rules decide, or where there is no model; then what
    passes the base rules is kept.
    """
    kept = [c for c in docs.columns if c != into]

    def run(batches):
        for batch in sliced(batches):
            found = pa.array(judge(batch.column("text").to_pylist(), model, least_content), VERDICT)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, into])

    schema = docs.select(*kept).schema.add(into, from_arrow_type(VERDICT))
    return docs.select(*kept).mapInArrow(run, schema)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judges every row of ``documents``, with a line model fitted on ``labels``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_line_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return judged(docs.select("doc_id", "text"), model).select("doc_id", "quality_rules.*")

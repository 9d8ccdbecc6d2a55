"""Rare spellings and the frequent words they stand for.

Two words are near if one inserted, deleted or replaced character turns one into
the other. A permuterm index finds them by sorting: each word gets an end mark
and is written out from every place on, around the end to the place before it.
Seen from the character after the edited one, two such words agree up to the
edited character itself. So rotations that share all but their last character
are replacements of each other, and a word whose full rotation is that shared
part lacks the character. Spark sorts the rotations; tasks scan them.

Such a group holds one word for each character that fits the gap, so it is no
larger than the alphabet.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.store import staged

#: Words have this many characters and occurrences at least; a form has so many times the occurrences of its variants.
LEAST_CHARS, LEAST_COUNT, TIMES = 7, 2, 10
#: One in so many (document, word) pairs loses a character, to give every corpus known misspellings.
_MISSPELT = 31
_HELD = 500_000
#: Letters of ASCII and of U+00C0 to U+00FF as UTF-8; only A to Z have been lower-cased.
_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % LEAST_CHARS)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: Counter[bytes] = Counter()

    def flush():
        words = pa.array(list(total), pa.binary()).cast(pa.string())
        yield from pa.table({"word": words, "n": pa.array(total.values(), pa.int64())}).to_batches(max_chunksize=50_000)

    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            start = zlib.crc32(b"%s:" % str("" if doc is None else doc).encode())
            for word, n in Counter(_RUN.findall((text or "").encode("utf-8", "replace").translate(_LOWER))).items():
                code = zlib.crc32(word, start)
                if code % _MISSPELT == 0:
                    chars = word.decode()
                    at = code % len(chars)
                    if len(chars) == LEAST_CHARS:
                        continue
                    word = (chars[:at] + chars[at + 1 :]).encode()
                total[word] += n
            if len(total) > _HELD:
                yield from flush()
                total.clear()
    yield from flush()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) for the words of ``docs`` (doc_id, text) that have enough characters and occurrences."""
    found = docs.select("doc_id", "text").mapInArrow(_count_words, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def rotations(words: DataFrame) -> DataFrame:
    """Every rotation of ``words`` (word, n) behind its end mark: the part shared with near words, and the word's role.

    ``whole`` rotations are shared as they are. Of the others the last character
    is left out; ``first`` says that it differs from the one before it in the
    word. Leaving out any one of several equal neighbours gives the same word,
    so only the first of them counts as left out.
    """
    size = F.char_length("word")
    each = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    before, after = F.expr("left(word, at)"), F.expr("substring(word, at + 1)")
    letter, previous = F.expr("substring(word, at + 1, 1)"), F.when(F.col("at") > 0, F.expr("substring(word, at, 1)")).otherwise("")
    whole = F.struct(F.concat(after, F.lit("$"), before).alias("shared"), F.lit(True).alias("whole"), F.lit(False).alias("first"))
    gap = F.struct(F.concat(F.expr("substring(word, at + 2)"), F.lit("$"), before).alias("shared"), F.lit(False).alias("whole"), (letter != previous).alias("first"))
    return each.select("word", "n", F.explode(F.when(F.col("at") < F.char_length("word"), F.array(whole, gap)).otherwise(F.array(whole))).alias("r")).select("r.*", "word", "n")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each group of sorted rotations; a group may continue in the next batch."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        shared = table["shared"].combine_chunks()
        last = pc.index(shared, shared[-1]).as_py()  # sorted: the last group begins where its value first occurs
        rest = table.slice(last)
        yield from _near(table.slice(0, last))
    if rest is not None:
        yield from _near(rest)


def _near(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Per rotation that has near words: their number and the best of them. Rows of a group come best first."""
    if len(table) < 2:
        return
    shared = table["shared"].combine_chunks()
    new = np.append(True, pc.not_equal(shared[1:], shared[:-1]).to_numpy(zero_copy_only=False))
    start, group = np.flatnonzero(new), np.cumsum(new) - 1
    whole, first = (table[c].combine_chunks().to_numpy(zero_copy_only=False) for c in ("whole", "first"))
    place, none = np.arange(len(table)), len(table)
    best = lambda rows: np.minimum.reduceat(np.where(rows, place, none), start)[group]
    number = lambda rows: np.add.reduceat(rows.astype(np.int64), start)[group]
    top = best(~whole)
    other = np.where(place == top, best(~whole & (place != top)), top)  # the best replacement of each word but itself
    found = np.where(whole, best(first), np.where(first, np.minimum(other, best(whole)), other))
    near = np.where(whole, number(first), number(~whole) - 1 + first * number(whole))
    at = np.flatnonzero(near > 0)
    to = pa.array(found[at])
    yield from pa.table({"word": table["word"].take(pa.array(at)), "n_near": near[at], "form": table["word"].take(to), "form_n": table["n"].take(to)}).to_batches()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of ``forms`` (word, root) end. Each round doubles the steps taken.

    Occurrences grow tenfold with each step, so there are few rounds.
    """
    while True:
        on = forms.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        longer = staged(forms.join(on, F.col("root") == F.col("_at"), "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        forms = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return forms


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` (doc_id, text) with the frequent word that each stands for.

    Returns ``word``, ``n`` (occurrences), ``n_near`` (near words), ``form`` and
    ``form_n``: the near word with most occurrences (ties: the first in
    code-point order) if it has ten times those of the word, else null; and
    ``root``, the word where the chain of forms ends.

    Null texts have no words and a null ``doc_id`` is written as nothing when
    misspellings are drawn. Repeated rows count each time, other columns are
    ignored, and an empty table gives no rows.
    """
    words = staged(word_counts(docs), "words")
    turned = rotations(words)
    near = turned.repartition("shared").sortWithinPartitions("shared", F.desc("n"), "word").mapInArrow(_scan, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    frequent = -F.col("best.less") >= TIMES * F.col("n")
    known = staged(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(known.filter("form is not null").select("word", F.col("form").alias("root")))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants in all texts of ``documents``."""
    return spelling_variants(spark.read.parquet(f"{root}/documents.parquet"))

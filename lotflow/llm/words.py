"""Words of many texts at once, as numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Characters between words; every other character belongs to one.
WHITE = " \t\n\x0b\x0c\r"
_GROUP_CHARS = 4_000_000


def grouped(texts: list[str | None]) -> Iterator[list[str]]:
    """``texts`` in order, null as empty, in groups of a few million characters."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size > _GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def word_codes(texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """A number for every word of ``texts`` in a row, the word of each number, and where each text ends."""
    plain = []
    for text in texts:
        for mark in WHITE[1:]:
            text = text.replace(mark, " ")
        plain.append(text)
    split = pc.split_pattern(pa.array(plain, pa.large_string()), " ")
    coded = pc.list_flatten(split).dictionary_encode()
    codes, words = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
    if "" in words:
        real = codes != words.index("")
        ends = np.append(0, np.cumsum(real))[ends]
        codes = codes[real]
    return codes, words, ends


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of ``texts``, the same in every task, and where each text ends."""
    codes, words, ends = word_codes(texts)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))
    return hashes[codes] if len(words) else np.empty(0, np.uint64), ends


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` neighbouring values; none if there are fewer."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    count, out = len(values) - size + 1, np.zeros(len(values) - size + 1, np.uint64)
    for k in range(size):
        out = mixed(out + values[k : k + count].astype(np.uint64))
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers one to one over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))

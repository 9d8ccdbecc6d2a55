"""Token ids of whole texts, by a file of the ``tokenizers`` library.

Words repeat, so each task remembers the ids of the pieces it has seen and
sends only new pieces to the library. Texts are cut only where the tokenizer
itself always cuts, so the ids are those of the whole text.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A code point that is no character; texts that hold it go through the library whole.
_CUT = "\uffff"
_RUN = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")
#: Letters that every step before the model leaves as they are, but for case and byte spelling, then marks that it cuts off together.
_PLAIN = re.compile("( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*#$%&|]*)")


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE spells each byte as one character: printable ones as themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


def _spelled(word: str) -> str:
    return word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)


class PieceEncoder:
    """Encodes texts, remembering the ids of up to about ``most_pieces`` pieces.

    ``spaces`` says what the tokenizer does with white space: "dropped" (and
    letters are lowered), or "leading", where one space belongs to the word
    after it (byte-level BPE). A full memory is emptied and filled anew.
    Tokens added to the tokenizer, such as <|endoftext|>, have their own id
    wherever a text spells them, as in the library.
    """

    def __init__(self, path: str, spaces: str, most_pieces: int = 1_000_000, group_chars: int = 4_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.at_added = re.compile(f"({'|'.join(map(re.escape, self.added))})")
        self.model = self.tokenizer.model
        self.spaces, self.most_pieces, self.group_chars = spaces, most_pieces, group_chars
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)
        self.marks: dict[str, list[int]] = {}

    def _marked(self, text: str) -> str:
        """``text`` with a mark wherever the tokenizer is sure to cut."""
        if any(token in text for token in self.added):
            # Added tokens stand at odd places; what lies between them is encoded as texts of their own.
            return _CUT.join(part if k % 2 else self._marked(part) for k, part in enumerate(self.at_added.split(text)))
        if self.spaces == "dropped":
            return text.replace("\n", " ").replace(" ", _CUT)
        if _RUN.search(text):
            return _LONE_SPACE.sub(_CUT, text)
        return text.replace(" ", f"{_CUT} ").replace("\n", f"{_CUT}\n{_CUT}")

    def _parts(self, text: str):
        """``text`` in parts of about ``group_chars``, cut before single spaces."""
        at = 0
        while len(text) - at > self.group_chars:
            cut = _LONE_SPACE.search(text, at + self.group_chars)
            if not cut:
                break
            yield text[at : cut.start()]
            at = cut.start()
        yield text[at:]

    def _learn(self, pieces: list[str]) -> None:
        """Remembers the ids of new pieces: plain words from the model itself, others through all steps."""
        ids, lengths, plain, rest = array("I"), array("q"), [], []
        tokenize, marks, lower, space = self.model.tokenize, self.marks, self.spaces == "dropped", "" if self.spaces == "dropped" else "Ġ"
        for piece in pieces:
            found = _PLAIN.fullmatch(piece)
            if not found:
                rest.append(piece)
                continue
            lead, word, after = found.groups()
            word = _spelled(word.lower() if lower else word)
            before = len(ids)
            ids.extend([t.id for t in tokenize(space + word if lead else word)])
            if after:
                if after not in marks:
                    marks[after] = [t.id for t in tokenize(after)]
                ids.extend(marks[after])
            plain.append(piece)
            lengths.append(len(ids) - before)
        for found in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False):
            ids.extend(found.ids)
            lengths.append(len(found.ids))
        self.known.update(zip(chain(plain, rest), range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.frombuffer(lengths, np.int64))])
        self.ids = np.concatenate([self.ids, np.frombuffer(ids, np.uint32)])

    def _encode_group(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in a row, and how many each text has."""
        if len(self.known) > self.most_pieces:
            self._forget()
        split = pc.split_pattern(pa.array([self._marked(t) for t in texts], pa.large_string()), _CUT)
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        coded = pc.list_flatten(split).dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        fresh = [p for p in pieces if p not in self.known]
        if fresh:
            self._learn(fresh)
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[coded.indices.to_numpy()]
        lengths = self.ends[at + 1] - self.ends[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[at] - ends + lengths, lengths)]
        return ids, np.diff(ends[np.cumsum(counts) - 1], prepend=0)

    def encode(self, texts: list[str | None]):
        """Yields the ids of each text as an array of unsigned 32-bit integers; null counts as empty."""
        group, size = [], 0
        for text in texts:
            text = text or ""
            if _CUT in text or len(text) > self.group_chars:
                yield from self._flush(group)
                if _CUT in text:
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                else:
                    yield np.concatenate([self._encode_group([part])[0] for part in self._parts(text)])
                group, size = [], 0
                continue
            group.append(text)
            size += len(text)
            if size > self.group_chars:
                yield from self._flush(group)
                group, size = [], 0
        yield from self._flush(group)

    def _flush(self, group: list[str]):
        if group:
            ids, counts = self._encode_group(group)
            yield from np.split(ids, np.cumsum(counts)[:-1])


@lru_cache(maxsize=2)
def encoder(path: str, spaces: str) -> PieceEncoder:
    """The encoder of this Python process, kept from task to task."""
    return PieceEncoder(path, spaces)

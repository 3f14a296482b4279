"""Packing documents into training sequences of several context sizes.

A document's token ids, ended by one end id, are first cut into full windows
of the largest size.  What is left of it is routed to the smallest context
size that holds it, and each size is packed for itself: a window opened by one
remainder is filled with the largest remainders of smaller sizes that still
fit, and the last gap is closed by cutting one.  So every window is full.
Windows of one size are dealt to steps with the same number of tokens each.

Every task packs the rows of its own partition as they stream by, with a
bounded pool of remainders; nothing is shuffled.  What is left at the end of a
partition is laid into windows of powers of two, so nothing is padded.  A
NULL or empty text is a document of only the end id; repeated rows are packed
each for itself.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Context sizes in tokens, powers of two.
WINDOWS = (256, 512, 1024, 2048)
#: Tokens of a training step: windows of one size that go together.
STEP_TOKENS = 1 << 16
#: Remainders a task holds before it packs them.
POOL = 8192
#: Distinct words whose ids a Python worker remembers, about 90 bytes each.
REMEMBERED = 600_000

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, window int, step long"
)


#: Signs between a letter or digit and a blank: a word of their own to the
#: tokenizer, set apart here so that fewer distinct words remain.
_SIGNS = re.compile(rb"(?<=[a-z0-9])([!-/:-@\[-`{-~]+)(?=\s|\Z)")


def _byte_letters() -> dict[int, str]:
    """How byte-level tokenizers write each byte: printable Latin-1 characters
    as they are, all others as the characters from 256 on."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(others)}


class _WordIds(dict):
    """Word -> its ids as little-endian 32-bit numbers, found when first asked.

    The tokenizer lower-cases and joins nothing across white space, so a text's
    ids are those of its words one after the other.  Only its added tokens may
    be spelled with other letters or signs: texts that hold one are encoded
    whole."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self._letters = _byte_letters()
        self._encode, self._merge = tokenizer.encode, tokenizer.model.tokenize
        added = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile(b"|".join(map(re.escape, added)) or rb"(?!)", re.I)

    def of_text(self, text: bytes | None) -> bytes:
        if not text:
            return b""
        if self._added.search(text):
            return array("I", self._encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, _SIGNS.sub(rb" \1", text.lower()).split()))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            # only letters, already in the tokenizer's form: nothing is left to split
            ids = [t.id for t in self._merge(word.decode("latin-1").translate(self._letters))]
        else:
            ids = self._encode(text, add_special_tokens=False).ids
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = array("I", ids).tobytes()
        return found


@lru_cache(maxsize=2)
def _word_ids(path: str) -> _WordIds:
    return _WordIds(path)


def _tokenised(batches: Iterator[pd.DataFrame], path: str, end_id: int) -> Iterator[tuple[int, bytes]]:
    """(doc_id, ids) of each row."""
    ids, end = _word_ids(path).of_text, array("I", [end_id]).tobytes()
    for batch in batches:
        for doc, text in zip(batch["doc_id"], batch["text"]):
            yield doc, ids(text) + end


class _Packer:
    """The windows of one task.  A remainder is (length, order, doc, start,
    ids, doc_tokens); remainders are kept sorted by length."""

    def __init__(self, task: int, windows: tuple[int, ...], step_tokens: int):
        self._windows, self._step_tokens = windows, step_tokens
        self._sequence = self._step = task << 32
        self._in_step: dict[int, tuple[int, int]] = {}
        self._order = 0
        self.rest: list[tuple] = []
        self.rows: list[tuple] = []

    def add(self, doc, start: int, ids: bytes, doc_tokens: int) -> None:
        self._order += 1
        insort(self.rest, (len(ids) // 4, self._order, doc, start, ids, doc_tokens))

    def emit(self, window: int, pieces: list[tuple]) -> None:
        step, used = self._in_step.get(window, (0, self._step_tokens))
        if used + window > self._step_tokens:
            step, used = self._step, 0
            self._step += 1
        self._in_step[window] = (step, used + window)
        offset = 0
        for length, _, doc, start, ids, doc_tokens in pieces:
            self.rows.append((doc, start, length, ids, doc_tokens, self._sequence, offset, window, step))
            offset += length
        self._sequence += 1

    def _take(self, room: int) -> tuple:
        """The largest remainder of at most ``room`` tokens, else that many of
        the smallest."""
        at = bisect_right(self.rest, room, key=lambda r: r[0])
        if at:
            return self.rest.pop(at - 1)
        _, order, doc, start, ids, doc_tokens = self.rest.pop(0)
        self.add(doc, start + room, ids[4 * room:], doc_tokens)
        return room, order, doc, start, ids[:4 * room], doc_tokens

    def pack(self, at_end: bool = False) -> None:
        """Fill windows, the largest size first, while there are tokens for
        them; at the end of the task, all."""
        left = sum(r[0] for r in self.rest)
        while self.rest:
            longest = self.rest[-1][0]
            window = next((w for w in self._windows if w >= longest), self._windows[-1])
            if window > left:
                if not at_end:
                    return
                window = 1 << (left.bit_length() - 1)
            pieces, room = [], window
            if longest <= room:
                pieces.append(self.rest.pop())
                room -= longest
            while room:
                pieces.append(self._take(room))
                room -= pieces[-1][0]
            self.emit(window, pieces)
            left -= window

    def flush(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])


def pack(
    docs: DataFrame, tokenizer_path: str, end_id: int = 1,
    windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Pieces of the documents of ``docs`` (doc_id, text), each with its ids
    (little-endian unsigned 32-bit), its place in the document and in its
    sequence, and the sequence's window size and step.

    ``tokenizer_path`` names the tokenizer file on every executor."""
    windows, largest = tuple(sorted(windows)), max(windows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = _Packer(TaskContext.get().partitionId(), windows, step_tokens)
        for doc, ids in _tokenised(batches, tokenizer_path, end_id):
            tokens = len(ids) // 4
            for start in range(0, tokens - largest + 1, largest):
                packer.emit(largest, [(largest, 0, doc, start, ids[4 * start:4 * (start + largest)], tokens)])
            if tokens % largest:
                start = tokens - tokens % largest
                packer.add(doc, start, ids[4 * start:], tokens)
            if len(packer.rest) >= POOL:
                packer.pack()
            if len(packer.rows) >= POOL:
                yield packer.flush()
        packer.pack(at_end=True)
        yield packer.flush()

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(run, PIECES)

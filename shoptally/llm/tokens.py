"""Token ids of whole texts, with each distinct piece of text encoded once per task.

Byte-pair tokenizers that split at white space give a text the same ids when it
is cut before white space that follows other characters.  Running text repeats
its words, so encoding each distinct cut piece once saves most of the work.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np

from shoptally.llm.texts import SPACE, Part, span_hashes

_BYTES = np.arange(1, 257, dtype=np.uint64)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, to be sent to the tasks (a vocabulary: a few megabytes)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


# Punctuation before which a text can be cut after an ASCII letter: never inside a special token's string.
_MARK = np.isin(np.arange(256), np.frombuffer(b".,;:!?*#$%&", np.uint8))
_LETTER = np.isin(np.arange(256) | 32, np.arange(97, 123)) & (np.arange(256) < 128)


def _cuts(part: Part) -> np.ndarray:
    """Where pieces begin: at every row, at white space after a character that surely isn't white, and at
    common punctuation after a letter.

    Characters of the byte ranges that hold the white space beyond ASCII are left
    inside their piece, whatever they are.
    """
    data = part.data
    white = SPACE[data]
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = white[1:] & ~white[:-1]
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    cut[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
    cut[part.bounds[:-1][part.bounds[1:] > part.bounds[:-1]]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes the texts of a part; keeps the ids of at most ``most`` distinct pieces."""

    def __init__(self, definition: str, most: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # A special token's string between pieces keeps them apart, so that many are encoded in one call.
        special = [x for x in json.loads(definition).get("added_tokens") or [] if x["special"] and not x["normalized"]
                   and not x["lstrip"] and not x["rstrip"]]
        self.between, self.between_id = (special[-1]["content"], special[-1]["id"]) if special else (None, None)
        self.most = most
        self._clear()

    def _clear(self):
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)  # of each slot's ids; slot 0 is empty

    def _encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All pieces' ids, one after another, and the number of each piece's."""
        if self.between is None or any(self.between in x for x in pieces):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            return np.concatenate([np.array(x, np.uint32) for x in found]), np.array([len(x) for x in found])
        joined = [self.between.join([*pieces[i:i + 256], ""]) for i in range(0, len(pieces), 256)]
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in
                              self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
        ends = ids == self.between_id
        return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1

    def _add(self, keys: list[int], pieces: list[str]) -> None:
        ids, lengths = self._encoded(pieces)
        first, n = len(self.slots) + 1, len(keys)
        ends = self.ends[first - 1] + np.cumsum(lengths)
        while first + n > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.ends[first - 1]:ends[-1]] = ids
        self.ends[first:first + n] = ends
        self.slots.update(zip(keys, range(first, first + n)))

    def _slots(self, part: Part) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each piece, and the index of each row's first piece."""
        if len(self.slots) > self.most:
            self._clear()
        starts = _cuts(part)
        ends = np.append(starts[1:], len(part.data))
        hashes, at, inverse = np.unique(span_hashes(part.data, starts, ends, _BYTES), return_index=True,
                                        return_inverse=True)
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.slots]
        if new:
            data = part.data.tobytes()
            self._add([keys[i] for i in new], [data[a:b].decode("utf-8", "replace") for a, b in
                                               zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
        slots = np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))
        return slots[inverse], np.searchsorted(starts, part.bounds)

    def counts(self, part: Part) -> np.ndarray:
        """The number of tokens of each row."""
        slots, firsts = self._slots(part)
        total = np.concatenate(([0], np.cumsum(self.ends[slots] - self.ends[slots - 1])))
        return np.diff(total[firsts])

    def encode(self, part: Part) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids, one after another, and where each row's begin (and the last's end)."""
        slots, firsts = self._slots(part)
        begins = self.ends[slots - 1]
        lengths = self.ends[slots] - begins
        total = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[np.arange(total[-1]) + np.repeat(begins - total[:-1], lengths)], total[firsts]


@functools.lru_cache(maxsize=1)
def piece_encoder(definition: str) -> PieceEncoder:
    """The encoder that the tasks of a Python worker share, one after another."""
    return PieceEncoder(definition)

"""Token ids of whole texts, encoded once per distinct word.

A tokenizer spends most of its time on words that it has met before.  Texts are
therefore cut at places where the vocabulary's split pattern always cuts (white
space, and between an ASCII letter or digit and other ASCII marks), each
distinct piece is encoded once per worker, and the ids of a text are gathered
from that table with numpy.  Texts that hold one of the vocabulary's special
strings are encoded whole.

This holds for the word-level BPE vocabulary ``word_bpe_49k.json``, which lower-cases
texts and drops white space.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa

from .blocks import EXACT, LOWER, NOT_SPACE, Block, ranges, span_hashes

VOCABULARY = "word_bpe_49k.json"
#: Distinct pieces that a worker remembers before it starts afresh.
CACHED_PIECES = 1_500_000

_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: ASCII marks and control characters other than white space and the apostrophe, which can begin a contraction.
_MARK = NOT_SPACE & ~_ALNUM
_MARK[0x80:] = False
_MARK[0x27] = False
_PLAIN_WORD = re.compile(rb"[a-z]+")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default in that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class Encoder:
    """Encodes blocks of texts; remembers the ids of every piece it has met.

    With ``plain``, special strings in texts are encoded as ordinary characters, so that no text holds a special id.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.model = self.tokenizer.model
        special = {t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.special = re.compile(b"|".join(map(re.escape, sorted(special))) or b"(?!)")
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.starts = self.lengths = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_piece(self, raw: bytes) -> list[int]:
        if _PLAIN_WORD.fullmatch(raw):
            return [t.id for t in self.model.tokenize(raw.decode())]
        return self.encode(raw.decode())

    def _learn(self, keys: np.ndarray, raw: list[bytes]) -> None:
        """Encode new pieces and merge them into the sorted table."""
        ids = [self._encode_piece(r) for r in raw]
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum()))])
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.starts = np.insert(self.starts, place, starts)
        self.lengths = np.insert(self.lengths, place, lengths)

    def encode_block(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, one after the other, and their count per text."""
        if len(self.keys) > CACHED_PIECES:
            self.forget()
        data, bounds = block.data, block.bounds
        size = len(data)
        solid, alnum, mark = NOT_SPACE[data], _ALNUM[data], _MARK[data]
        cut = np.ones(size + 1, dtype=bool)
        if size:
            cut[1:size] = ~solid[:-1] | (alnum[:-1] & mark[1:]) | (mark[:-1] & alnum[1:])
        cut[bounds] = True
        starts = np.flatnonzero(cut[:size] & solid)
        last = np.flatnonzero(solid & (cut[1:] | np.concatenate([~solid[1:], [True]])[:size]))
        ends = last + 1
        lower = LOWER[data]
        joined = np.flatnonzero(data[1:] >= 0x80)
        lower[joined] = data[joined]  # a letter may combine with an accent that follows, in one case only
        hashes = span_hashes(lower, starts, ends, EXACT)
        keys, first, piece = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == keys[inside]
        if not known.all():
            new = first[~known]
            self._learn(keys[~known], [lower[a:b].tobytes() for a, b in zip(starts[new], ends[new])])
            place = np.searchsorted(self.keys, keys)
        at = place[piece]
        lengths = self.lengths[at]
        ids = self.ids[ranges(self.starts[at], lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)])
        counts = np.diff(before[np.searchsorted(starts, bounds)])
        return self._special_texts(block, ids, counts)

    def _special_texts(self, block: Block, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts with special strings whole, in place of their pieces."""
        found = [m.start() for m in self.special.finditer(LOWER[block.data].tobytes())]
        rows = np.unique(np.searchsorted(block.bounds, found, side="right") - 1)
        if not len(rows):
            return ids, counts
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for row in rows:
            parts[row] = np.array(self.encode(block.text(row).decode()), dtype=np.uint32)
        return np.concatenate(parts), np.array([len(p) for p in parts], dtype=np.int64)


@functools.lru_cache(maxsize=2)
def encoder(path: str, plain: bool = False) -> Encoder:
    """The worker's encoder for a vocabulary file; it outlives the task."""
    return Encoder(path, plain)


def end_texts(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text."""
    return np.insert(ids, np.cumsum(counts), np.uint32(end_id)), counts + 1


def id_lists(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Binary values of little-endian unsigned 32-bit ids, one for each length."""
    raw = np.ascontiguousarray(ids, dtype="<u4")
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64) * 4
    values = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(raw)]
    )
    return values.cast(pa.binary())

"""Byte-level BPE encoding and decoding of text columns with a fixed vocabulary file.

Texts are split into pretokens, and each distinct pretoken is merged once: the symbols of many
words lie in one flat array, and every round finds the lowest-ranked pair of each word by binary
search over the sorted pair keys and merges it everywhere in that word.  Encoded words are kept
per worker process, up to a bound, so frequent words cost one dictionary lookup.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pretoken pattern of byte-level BPE: contractions, then letters, digits or other signs with at
# most one leading space, then white space.
PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

VOCAB_FILE = "byte_bpe_50k.json"
MAX_KEPT_PIECES = 500_000
CHUNK_CHARS = 1_000_000
_SHIFT = 32
_DONE = np.iinfo(np.int64).max
# First character of pieces that no space precedes, and of special strings; any other piece stands
# for a space and itself.  Texts that hold these characters get the first one before every piece.
_BARE, _SPECIAL = "\ue000", "\ue001"


def default_vocab_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCAB_FILE)


def byte_characters() -> dict[str, int]:
    """Character standing for each byte in a byte-level vocabulary file.

    Printable bytes stand for themselves; the others take code points from 256 on, in byte order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocab:
    """A vocabulary: bytes of every id, merge rules sorted by pair key, and special strings."""

    name: str
    token_bytes: list[bytes]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    specials: dict[str, int]


def read_vocab(path: str) -> Vocab:
    """Read a byte-level BPE vocabulary in the JSON form of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ids = spec["model"]["vocab"]
    specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    of_char = byte_characters()
    token_bytes = [b""] * (1 + max([*ids.values(), *specials.values()]))
    for token, i in ids.items():
        token_bytes[i] = bytes(of_char[c] for c in token)
    for token, i in specials.items():
        token_bytes[i] = token.encode()
    byte_ids = np.zeros(256, np.int64)
    for char, b in of_char.items():
        byte_ids[b] = ids[char]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    keys = np.array([(ids[a] << _SHIFT) | ids[b] for a, b in pairs], np.int64)
    order = np.argsort(keys, kind="stable")
    merged = np.array([ids[a + b] for a, b in pairs], np.int64)
    return Vocab(os.path.abspath(path), token_bytes, byte_ids, keys[order], order.astype(np.int64), merged, specials)


class Encoder:
    """Encodes texts to ids; keeps the ids of up to ``max_pieces`` distinct pieces."""

    def __init__(self, vocab: Vocab, max_pieces: int = MAX_KEPT_PIECES):
        import regex

        self.vocab, self.max_pieces = vocab, max_pieces
        self.kept: dict[str, bytes] = {}
        self.split = regex.compile(PRETOKEN).findall
        known = sorted(filter(None, vocab.specials), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, known)) + ")") if known else None

    def pieces(self, text: str) -> list[str]:
        """Parts of a text whose ids can be joined; each starts with its own white space.

        A space or newline between two visible characters always starts a pretoken, so a text
        with single ones only is cut there by string operations; others go through the pattern.
        """
        spaces = text.count(" ") + text.count("\n")
        if spaces and len(text.split()) == spaces + 1 and _BARE not in text and _SPECIAL not in text:
            first, *rest = text.replace("\n", " \n").split(" ")
            return [_BARE + first, *rest]
        return [_BARE + w for w in self.split(text)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        out: list[bytes] = []
        chunk: list[str] = []
        size = 0
        for text in texts:
            chunk.append(text)
            size += len(text)
            if size >= CHUNK_CHARS:
                out += self._encode_chunk(chunk)
                chunk, size = [], 0
        return out + self._encode_chunk(chunk)

    def _encode_chunk(self, texts: list[str]) -> list[bytes]:
        if len(self.kept) > self.max_pieces:
            self.kept = {}
        split: list[list[str]] = []
        for text in texts:
            if self.special and self.special.search(text):
                parts = enumerate(self.special.split(text))
                split.append([w for i, p in parts for w in ([_SPECIAL + p] if i % 2 else self.pieces(p))])
            else:
                split.append(self.pieces(text))
        found = [list(map(self.kept.get, pieces)) for pieces in split]
        new = {p for pieces, ids in zip(split, found, strict=True) if None in ids for p, i in zip(pieces, ids, strict=True) if i is None}
        if new:
            self._learn(list(new))
            found = [list(map(self.kept.get, pieces)) if None in ids else ids for pieces, ids in zip(split, found, strict=True)]
        return [b"".join(ids) for ids in found]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that are not kept yet, each distinct pretoken once."""
        words = [self._words(p) for p in pieces]
        distinct = list(set().union(*words))
        ids = dict(zip(distinct, self._merge([w.encode() for w in distinct]), strict=True))
        for special, i in self.vocab.specials.items():
            self.kept[_SPECIAL + special] = np.array([i], "<i4").tobytes()
        self.kept.update((p, b"".join(map(ids.__getitem__, w))) for p, w in zip(pieces, words, strict=True) if p[:1] != _SPECIAL)

    def _words(self, piece: str) -> list[str]:
        """Pretokens of a piece, with the space that its form stands for."""
        if piece[:1] == _SPECIAL:
            return []
        if piece[:1] in (_BARE, "\n"):
            return self.split(piece.removeprefix(_BARE))
        return self.split(" " + piece)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, by binary search; _DONE where no rule merges it."""
        v = self.vocab
        keys = (left << _SHIFT) | right
        at = np.minimum(np.searchsorted(v.pair_keys, keys), len(v.pair_keys) - 1)
        return np.where(v.pair_keys[at] == keys, v.pair_ranks[at], _DONE)

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each non-empty word."""
        symbols = self.vocab.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        if not len(self.vocab.pair_keys):
            return _cut(symbols, lengths)
        which = np.arange(len(words))
        owner = np.repeat(which, lengths)
        ranks = np.full(len(symbols), _DONE)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        finished: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(which):
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(ranks, starts)
            over = lowest == _DONE
            if over.any():
                gone = np.repeat(over, lengths)
                finished.append((which[over], lengths[over], symbols[gone]))
                symbols, ranks = symbols[~gone], ranks[~gone]
                which, lengths, lowest = which[~over], lengths[~over], lowest[~over]
                if not len(which):
                    break
            hit = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            # In a run of overlapping hits (aaaa) every second one merges, from the left.
            first = np.concatenate(([True], np.diff(hit) != 1))
            run_start = hit[np.maximum.accumulate(np.where(first, np.arange(len(hit)), 0))]
            hit = hit[(hit - run_start) % 2 == 0]
            symbols[hit] = self.vocab.merged_ids[ranks[hit]]
            ranks[hit] = ranks[hit + 1]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            owner = np.repeat(np.arange(len(which)), lengths)
            lengths = lengths - np.bincount(owner[hit], minlength=len(which))
            owner, symbols, ranks = owner[keep], symbols[keep], ranks[keep]
            at = hit - np.arange(len(hit))  # places of the merged symbols after the removal
            touched = np.concatenate((at, at - 1))
            touched = touched[(touched >= 0) & (touched < len(symbols) - 1)]
            same = owner[touched] == owner[touched + 1]
            ranks[touched[~same]] = _DONE
            touched = touched[same]
            ranks[touched] = self._ranks(symbols[touched], symbols[touched + 1])
            if len(at) and at[-1] == len(symbols) - 1:
                ranks[-1] = _DONE
        out: list[bytes] = [b""] * len(words)
        for words_done, counts, ids in finished:
            for i, one in zip(words_done.tolist(), _cut(ids, counts), strict=True):
                out[i] = one
        return out


def _cut(ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    data, ends = ids.astype("<i4").tobytes(), (4 * np.cumsum(counts)).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


_ENCODERS: dict[str, Encoder] = {}


def encoder(vocab: Vocab) -> Encoder:
    """This worker process's encoder for a vocabulary."""
    if vocab.name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[vocab.name] = Encoder(vocab)
    return _ENCODERS[vocab.name]


def _lists(parts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def encode_column(text: Column | str, vocab: Vocab) -> Column:
    """``array<int>`` of the ids of a text.

    Special strings of the vocabulary inside a text become their own id, as in the ``tokenizers``
    library.  A null text encodes like an empty one, to an empty array.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(vocab)
        for batch in batches:
            yield _lists(own.encode([t or "" for t in batch.to_pylist()]))

    return encode(F.col(text) if isinstance(text, str) else text)


def decode_column(ids: Column | str, vocab: Vocab) -> Column:
    """Text of an ``array<int>`` of ids, special tokens included.

    Bytes that form no valid UTF-8 become U+FFFD.  A null array gives a null text; null ids are
    skipped; an id outside the vocabulary is an error.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.array([*vocab.token_bytes, b""], object)
        for batch in batches:
            values = batch.flatten()
            flat = values.fill_null(len(table) - 1).to_numpy(zero_copy_only=False)
            if len(flat) and (flat.min() < 0 or flat.max() >= len(table)):
                raise ValueError("token id outside the vocabulary")
            counts = batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.cumsum(counts).tolist()
            texts = [b"".join(table[flat[a:b]]).decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]
            yield pa.array(texts, pa.string(), mask=np.asarray(batch.is_null()))

    return decode(F.col(ids) if isinstance(ids, str) else ids)

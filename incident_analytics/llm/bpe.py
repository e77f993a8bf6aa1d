"""Byte-level BPE: texts to token ids and back, many words at a time.

The symbols of all words lie in one flat array.  In each merge round every word
looks up the ranks of its neighbouring symbols by binary search over the sorted
keys of all mergeable pairs, and merges its lowest-ranked pair; words without
one are done.  Only words not met before go through the rounds.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import columns, id_and_text, pieces, record_batch
from .words import stretch_hasher

# Distinct words whose ids a task keeps; beyond that it starts anew.
KEPT_WORDS = 300_000

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings split off after an apostrophe, by their letters.
_ONE_LETTER_ENDINGS = [ord(c) for c in "stmd"]
_TWO_LETTER_ENDINGS = ["re", "ve", "ll"]

_TOKENS = columns("doc_id long, ids ints, decoded string")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` that begin at ``starts``, one after the other."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return flat[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


class BytePairCodec:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file (JSON)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        alphabet, vocab = byte_alphabet(), spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.size = max([*vocab.values(), *added.values()]) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.byte_ids = np.zeros(256, np.int64)
        tokens = [b""] * self.size
        for token, i in vocab.items():
            tokens[i] = bytes(alphabet[c] for c in token)
            if len(token) == 1:
                self.byte_ids[alphabet[token]] = i
        for token, i in added.items():
            tokens[i] = token.encode()
        self.token_lengths = np.array([len(t) for t in tokens])
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.added = {token.encode(): i for token, i in added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = b"(" + b"|".join(map(re.escape, longest_first)) + b")" if added else None
        kinds = {"L": _LETTER, "N": _NUMBER}
        self.kinds = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.uint8)
        self.kinds[_WHITE_SPACE] = _SPACE
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.known_ids = [np.zeros(0, np.int32)]
        self.known_lengths = [np.zeros(0, np.int64)]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word."""
        lengths = np.array([len(w) for w in words])
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_words = [], []
        no_rank = len(self.pair_ranks)
        while len(symbols):
            # Rank of each symbol with the next one of its word.
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), no_rank - 1)
            ranks = np.full(len(symbols), no_rank)
            ranks[:-1] = np.where((self.pair_keys[at] == keys) & (word[1:] == word[:-1]), self.pair_ranks[at], no_rank)
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(word))))
            finished = lowest == no_rank
            done_symbols.append(symbols[finished])
            done_words.append(word[finished])
            merging = (ranks == lowest) & ~finished
            # In a run such as "aaa" the pairs overlap: take every second one.
            first = merging & ~np.concatenate(([False], merging[:-1]))
            place = np.arange(len(symbols))
            run_start = np.maximum.accumulate(np.where(first, place, 0))
            merging &= (place - run_start) % 2 == 0
            symbols = np.where(merging, self.merged[np.minimum(ranks, no_rank - 1)], symbols)
            stays = ~finished & ~np.concatenate(([False], merging[:-1]))
            symbols, word = symbols[stays], word[stays]
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        return symbols[np.argsort(word, kind="stable")].astype(np.int32), np.bincount(word, minlength=len(words))

    def word_starts(self, points: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Where words begin in code points; ``begins`` marks the first of each text.

        A word is a run of letters, of numbers or of other characters, with one
        space before it if there is one; an ending such as ``'s``; or what is
        left of a run of white space.
        """
        kind = self.kinds[points]
        run = begins.copy()
        run[1:] |= kind[1:] != kind[:-1]
        starts = run.copy()
        after_space = np.flatnonzero(run[1:] & ~begins[1:] & (kind[:-1] == _SPACE)) + 1
        starts[after_space - 1] = True
        starts[after_space] = points[after_space - 1] != 0x20
        # Room for two letters after the last apostrophe.
        points = np.append(points, [0, 0])
        begins = np.append(begins, [True, True])
        mark = np.flatnonzero(starts & run & (points[:-2] == ord("'")))
        one = np.isin(points[mark + 1], _ONE_LETTER_ENDINGS) & ~begins[mark + 1]
        two = np.zeros(len(mark), bool)
        for a, b in _TWO_LETTER_ENDINGS:
            two |= (points[mark + 1] == ord(a)) & (points[mark + 2] == ord(b))
        two &= ~begins[mark + 1] & ~begins[mark + 2]
        starts = np.append(starts, True)
        starts[mark[one | two] + 1] = False
        starts[mark[one] + 2] = True
        starts[mark[two] + 3] = True
        return np.flatnonzero(starts[:-1])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        parts, owner = [], []
        for i, text in enumerate(texts):
            split = re.split(self.added_pattern, text) if self.added_pattern else [text]
            parts += split
            owner += [i] * len(split)
        joined = b"".join(parts)
        if not joined:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        sizes = np.array([len(p) for p in parts])
        part_starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(joined, np.uint8)
        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32)
        begins_byte = np.zeros(len(data) + 1, bool)
        begins_byte[part_starts] = True
        starts = char_starts[self.word_starts(points, begins_byte[char_starts])]
        special = {int(part_starts[i]): self.added[p] for i, p in enumerate(parts) if p in self.added}
        if special:  # an added token is one word, whatever it is made of
            inside = np.zeros(len(data) + 1, np.int64)
            for at, token in special.items():
                inside[at + 1] += 1
                inside[at + self.token_lengths[token]] -= 1
            starts = starts[np.cumsum(inside)[starts] == 0]
        ends = np.append(starts[1:], len(data))
        _, first, inverse = np.unique(stretch_hasher(data)(starts, ends), return_index=True, return_inverse=True)
        distinct = [joined[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        if len(self.known) > KEPT_WORDS:
            self._forget()
        if new := [w for w in distinct if w not in self.known]:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            ids, lengths = self.merge(new)
            whole = [(i, self.added[w]) for i, w in enumerate(new) if w in self.added]
            for i, token in reversed(whole):
                at = int(lengths[:i].sum())
                ids = np.concatenate((ids[:at], [token], ids[at + lengths[i] :])).astype(np.int32)
                lengths[i] = 1
            self.known_ids = [np.concatenate((*self.known_ids, ids))]
            self.known_lengths = [np.concatenate((*self.known_lengths, lengths))]
        flat, lengths = self.known_ids[0], self.known_lengths[0]
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[inverse]
        ids = _gather(flat, (np.cumsum(lengths) - lengths)[number], lengths[number])
        text_starts = part_starts[np.searchsorted(owner, np.arange(len(texts)))]
        word_text = np.searchsorted(text_starts, starts, side="right") - 1
        return ids, np.bincount(word_text, weights=lengths[number], minlength=len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of ids laid out as :meth:`encode` returns them."""
        lengths = self.token_lengths[ids]
        data = _gather(self.token_bytes, self.token_starts[ids], lengths).tobytes()
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))].tolist()
        return [data[a:b].decode(errors="replace") for a, b in zip(ends, ends[1:])]


def _token_batches(batches: Iterable[pa.RecordBatch], codec: BytePairCodec) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        ids, counts = codec.encode(piece.column(1).to_pylist())
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))
        yield record_batch(_TOKENS, piece.column(0), lists, codec.decode(ids, counts))


def tokenized(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row: the token ids of its text, and the text they give.

    ``tokenizer_json`` is the content of a tokenizer file with a byte-level BPE
    model.  A text that holds an added token's string gets that token there.
    NULL and empty texts have no ids and decode to the empty text.
    """
    codec = BytePairCodec(tokenizer_json)
    return id_and_text(docs, id_col, text_col).mapInArrow(partial(_token_batches, codec=codec), _TOKENS)

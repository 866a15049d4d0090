"""Token ids of many texts at once, each distinct piece of text encoded only once.

Texts are cut where every token must end: before white space that follows
something else, and before plain marks that follow a Latin letter. A piece then
has the same ids wherever it stands, so a task keeps the ids of the pieces it
has met and puts them together with NumPy. The table is emptied when it holds
``TABLE_PIECES`` pieces, which bounds memory and changes no result.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kmerflow.llm.text_arrays import span_hashes

TABLE_PIECES = 2_500_000
MARKS = ".,;:!?"
SPACE_MARK = "▁"
#: Ids of a piece that the tokenizer can't give back byte by byte.
LOST = -1

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _after_text(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends before each position surely isn't white space in Unicode."""
    one, two, three = (data[np.maximum(at - i, 0)] for i in (1, 2, 3))
    blank = (((three == 0xE1) & (two == 0x9A)) | ((three == 0xE2) & ((two == 0x80) | (two == 0x81)))
             | ((three == 0xE3) & (two == 0x80)))
    plain = (one > 0x20) & (one < 0x7F)
    return plain | ((one >= 0x80) & (((two >= 0xC3) & (two < 0xE0)) | ((three >= 0xE0) & (three < 0xF0) & ~blank)))


def piece_starts(data: np.ndarray, bounds: np.ndarray, blanks: bytes = b" \t\n\v\f\r", marks: bytes = b"") -> np.ndarray:
    """Starts of the pieces of all texts ``data[bounds[i]:bounds[i + 1]]``, in order.

    A piece starts with its text, at one of ``blanks`` after something else than
    white space, or at one of ``marks`` after a Latin letter.
    """
    blank, mark = np.zeros(256, bool), np.zeros(256, bool)
    blank[list(blanks)] = True
    mark[list(marks)] = True
    at = np.flatnonzero(blank[data])
    at = at[(at > 0) & _after_text(data, at)]
    after = np.flatnonzero(mark[data[1:]] & _LETTER[data[:-1]]) + 1 if marks else at[:0]
    start = np.zeros(len(data), bool)
    start[bounds[:-1][np.diff(bounds) > 0]] = start[at] = start[after] = True
    return np.flatnonzero(start)


def packed(numbers: np.ndarray, counts: np.ndarray, kind: str) -> pa.Array:
    """Numbers as binary values, ``counts[i]`` of them in the ``i``-th, which travel and compress better than lists."""
    numbers = np.ascontiguousarray(numbers, kind)
    offsets = np.append(0, np.cumsum(counts) * numbers.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(numbers)])


def unpacked(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all binary values, one after another, and how many each value holds."""
    size = np.dtype(kind).itemsize
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, kind), np.zeros(len(column), np.int64)
    offsets = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset).astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]].view(kind), np.diff(offsets) // size


#: The bytes of a part and the bounds of some pieces in it give the ids of each piece.
Encode = Callable[[np.ndarray, np.ndarray, np.ndarray], list[Sequence[int]]]


class TokenTable:
    """Distinct pieces and their ids."""

    def __init__(self, encode: Encode, most: int = TABLE_PIECES):
        self.encode = encode
        self.most = most
        self.clear()

    def clear(self) -> None:
        # Hashes in rising order and the row of each, which take far less memory than a dictionary.
        self.known = np.zeros(0, np.uint64)
        self.rows = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.firsts = self.counts = np.zeros(0, np.int64)

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces ``data[start:end]``, one after another, and their number for each piece."""
        if len(self.known) > self.most:
            self.clear()
        hashes = span_hashes(data, starts, ends)
        order = np.argsort(hashes)  # any piece may stand for its equals, so the faster, unstable sort will do
        hashes = hashes[order]
        change = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
        first, place = order[change], np.empty(len(order), np.int64)
        place[order] = np.cumsum(change) - 1
        keys = hashes[change]
        at = np.searchsorted(self.known, keys)
        # A hash behind the last known one is new, whatever stands there.
        new = np.flatnonzero((at == len(self.known)) | (np.append(self.known, np.uint64(0))[at] != keys))
        if len(new):
            found = self.encode(data, starts[first[new]], ends[first[new]])
            counts = np.fromiter(map(len, found), np.int64, len(found))
            self.known = np.insert(self.known, at[new], keys[new])
            self.rows = np.insert(self.rows, at[new], np.arange(len(self.counts), len(self.counts) + len(new)))
            self.firsts = np.concatenate((self.firsts, len(self.ids) + np.cumsum(counts) - counts))
            self.counts = np.concatenate((self.counts, counts))
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum()))))
            at = np.searchsorted(self.known, keys)
        row = self.rows[at][place]
        counts = self.counts[row]
        return self.ids[np.repeat(self.firsts[row] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())], counts


_TABLES: dict[tuple[type, str, bool], TokenTable] = {}


def kept_table(pieces: type, tokenizer: str | bytes, special_as_text: bool = False, most: int = TABLE_PIECES) -> TokenTable:
    """The table of a tokenizer. Spark gives later tasks to the same Python process, which goes on with its table."""
    name = hashlib.sha256(tokenizer.encode() if isinstance(tokenizer, str) else tokenizer).hexdigest()
    key = (pieces, name, special_as_text)
    if key not in _TABLES:
        _TABLES[key] = TokenTable(pieces(tokenizer, special_as_text), most)
    return _TABLES[key]


def drop_tables() -> None:
    """Free the memory of all tables, for steps that encode nothing."""
    _TABLES.clear()


def byte_alphabet() -> np.ndarray:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all others for the characters from 256 on.
    """
    characters = np.arange(256, dtype="<u4")
    hidden = [b for b in range(256) if not (0x21 <= b < 0x7F or 0xA1 <= b < 0xAD or 0xAE <= b)]
    characters[hidden] = np.arange(256, 256 + len(hidden))
    return characters


class ByteLevelPieces:
    """Encodes pieces with a byte-level tokenizer of the tokenizers library, given as its JSON text.

    With ``special_as_text`` the strings of special tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        steps = json.loads(tokenizer_json)
        split = steps["pre_tokenizer"] or {}
        if steps["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("only byte-level tokenizers that split words and change no text are supported")
        special = "" if special_as_text else "".join(t["content"] for t in steps["added_tokens"])
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in steps["added_tokens"]) or any(map(str.isspace, special)):
            raise ValueError("special tokens must neither hold nor take white space")
        # One thread for each task: Spark has shared out the cores already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        #: A mark in a special token may not be cut off.
        self.marks = "".join(m for m in MARKS if m not in special).encode()
        self.words = not any(t["content"].isalpha() for t in steps["added_tokens"])
        self.letters = byte_alphabet()

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[Sequence[int]]:
        # Letters with one space before them at most are one word, which needs no other step than its merges.
        letters = np.append(0, np.cumsum(_LETTER[data]))
        first = starts + (data[starts] == 0x20)
        word = (letters[ends] - letters[first] == ends - first) & (first < ends)
        raw, written = data.tobytes(), self.letters[data].tobytes().decode("utf-32-le")
        merge, found, rest, texts = self.tokenizer.model.tokenize, [], [], []
        for i, (plain, a, b, c) in enumerate(zip(word.tolist(), starts.tolist(), first.tolist(), ends.tolist(), strict=True)):
            if self.words and (plain or raw[b:c].decode().isalpha()):
                found.append([t.id for t in merge(written[a:c])])
            else:
                found.append(())
                rest.append(i)
                texts.append(raw[a:c].decode())
        for i, e in zip(rest, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            found[i] = e.ids
        return found

    def sizes(self) -> np.ndarray:
        """Bytes of text that each id stands for."""
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        size = np.zeros(1 + max(vocabulary.values()), np.int64)
        for piece, i in vocabulary.items():
            size[i] = len(piece)
        return size


class SentencePieces:
    """Encodes pieces that start with a space with a sentencepiece model, given as its bytes."""

    def __init__(self, model: bytes, special_as_text: bool = True):
        if not special_as_text:
            raise ValueError("sentencepiece models take special tokens for text")
        self.model = SentencePieceProcessor(model_proto=model)
        shown = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in shown):
            raise ValueError("no token may hold the start of another word")
        self.bytes_of = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                         for i, p in enumerate(shown)]

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[Sequence[int]]:
        """The model puts a space before every text, which stands for the one that is taken off here."""
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        found = self.model.encode([p[1:].decode() for p in pieces], num_threads=1)
        # A text that is only that space would have no ids, unlike a space at the end of a text.
        space = [self.model.piece_to_id(SPACE_MARK)]
        found = [space if p == b" " else ids for p, ids in zip(pieces, found, strict=True)]
        return [ids if b"".join(map(self.bytes_of.__getitem__, ids)) == p else [LOST]
                for p, ids in zip(pieces, found, strict=True)]

    def sizes(self) -> np.ndarray:
        return np.fromiter(map(len, self.bytes_of), np.int64, len(self.bytes_of))

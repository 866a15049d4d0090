"""Encode and decode texts with a byte-pair tokenizer through a distinct-word table.

Every task splits its texts into words at white space, encodes each distinct
word once and puts the ids back at the words' positions. Decoding looks up every
id in the table of pieces. No text leaves its task, so there is no shuffle and no
hot word.

This gives the ids of whole texts for tokenizers whose tokens never hold or
depend on white space; others are refused. The word table of a task is emptied
when it reaches ``TABLE_WORDS``, which bounds memory and changes no result.

Null and empty texts have no ids and decode to the empty string.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from kmerflow.llm.text_arrays import small_batches

TABLE_WORDS = 500_000
MARKS = ".,;:!?%&$*#"
ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}


class Encoded:
    """A text's ids, written out with one space between them, and the pieces they stand for."""

    __slots__ = ("ids_text", "pieces")

    def __init__(self, ids_text: str, pieces: dict[str, str]):
        self.ids_text = ids_text
        self.pieces = pieces

    @property
    def ids(self) -> list[int]:
        return list(map(int, self.ids_text.split()))

    @property
    def n_tokens(self) -> int:
        return self.ids_text.count(" ") + 1 if self.ids_text else 0

    @property
    def decoded(self) -> str:
        """The pieces of the ids, one space between them, as a file without a decoder asks for."""
        return " ".join(map(self.pieces.__getitem__, self.ids_text.split()))


class WordTable:
    """Distinct words and their ids under one tokenizer, given as its JSON text."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Ids as text: one string for each word takes little memory and joins fast.
        self.known: dict[str, str] = {}
        self.pieces = {str(i): piece for piece, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}

    def add(self, words: set[str]) -> None:
        """Encode the words that the table lacks.

        A word of Latin letters with marks behind it is the lower-cased word and
        the marks, which other words share.
        """
        if len(self.known) > TABLE_WORDS:
            self.known.clear()
        known, joined, new = self.known, [], set()
        for word in words:
            if word not in known:
                letters = word.rstrip(MARKS)
                if letters.isascii() and letters.isalpha():
                    parts = letters.lower(), word[len(letters):]
                    joined.append((word, *parts))
                    new.update(p for p in parts if p not in known)
                else:
                    new.add(word)
        # Lower-cased Latin letters are one word to the tokenizer and need no other step than its merges.
        plain = [w for w in new if w.isascii() and w.isalpha() and w.islower()]
        merge = self.tokenizer.model.tokenize
        for word in plain:
            known[word] = " ".join([str(t.id) for t in merge(word)])
        new = list(new.difference(plain))
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[word] = " ".join(map(str, found.ids))
        for word, letters, marks in joined:
            known[word] = f"{known[letters]} {known[marks]}" if marks else known[letters]

    def encode(self, texts: list[str]) -> list[Encoded]:
        """Encode every text from the table."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        self.add(set().union(*split))
        ids = self.known.__getitem__
        return [Encoded(" ".join(filter(None, map(ids, words))), self.pieces) for words in split]


def refuse_space(tokenizer_json: str) -> None:
    """Raise unless words can be encoded one by one and decoded ids are joined by spaces."""
    steps = json.loads(tokenizer_json)
    if steps.get("decoder") or steps.get("post_processor"):
        raise ValueError("only tokenizers without decoder and post-processor are supported")
    if any(t["lstrip"] or t["rstrip"] or " " in t["content"] or t["content"][-1] in MARKS or t["content"].isalpha() for t in steps["added_tokens"]):
        raise ValueError("special tokens must not take white space, be plain words or end in a mark")
    if not any(step["type"] == "Split" and step["behavior"] == "Removed" and step["invert"]
               and "\\s\\p{L}" in step["pattern"]["Regex"] for step in steps["pre_tokenizer"]["pretokenizers"]):
        raise ValueError("the tokenizer must drop white space between words")


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 derive: dict[str, tuple] | None = None) -> DataFrame:
    """``id_col``, ``ids`` and ``decoded`` for every document.

    ``derive`` replaces these two by columns of your own, each
    ``name: (type, function of an Encoded)`` with a type of ``ARROW_TYPES``, so that
    long arrays need not leave the task.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    refuse_space(tokenizer_json)
    derive = derive or {"ids": ("array<int>", lambda e: e.ids), "decoded": ("string", lambda e: e.decoded)}
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), F.coalesce(f"`{text_col}`", F.lit("")).alias("_text"))
    derived = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, (kind, _) in derive.items()))
    schema = StructType([rows.schema[id_col], *derived.fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One thread for each task: Spark has shared out the cores already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        table = WordTable(tokenizer_json)
        for batch in small_batches(batches):
            encoded = table.encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([f(e) for e in encoded], ARROW_TYPES[kind]) for kind, f in derive.values())],
                names=[id_col, *derive])

    return rows.mapInArrow(encode, schema)

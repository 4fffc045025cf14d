"""Packing of tokenized documents into training sequences of fixed length, by harmonic size classes."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How the vocabulary splits text before merging: contractions, words, numbers, symbols, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that the tokenizer's file writes as themselves; the others follow from character 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Pieces that the rest of a document, after its full sequences, is cut into at most.
REST_PIECES = 3
#: Tokens of finished sequences that a task holds before it passes them on.
HELD_TOKENS = 1_000_000


class Encoder:
    """Token ids of texts by a byte-level BPE tokenizer's JSON file, special tokens in a text included.

    The ids are those of the tokenizers library.  A faster one with the same
    vocabulary gives them, except for texts with more white space in a row than
    that can take.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as lines:
            content = json.load(lines)
        hidden = sorted(set(range(256)) - set(VISIBLE))
        byte = {chr(b): b for b in VISIBLE} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in token): rank for token, rank in content["model"]["vocab"].items()}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.file, self.fast = tokenizer_file, tiktoken.Encoding(tokenizer_file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(Tokenizer.from_file(self.file).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=1)
def load_encoder(tokenizer_file: str) -> Encoder:
    """The encoder of this file, read once by each Python worker."""
    return Encoder(tokenizer_file)


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces that a document of that many tokens is cut into.

    Full sequences come first.  The rest is cut at the largest class size
    (capacity divided by a whole number) that fits, so these pieces fill their
    sequences without a gap; what remains last is short, and wastes little in
    the class it falls into.
    """
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest and len(lengths) < tokens // capacity + REST_PIECES - 1:
        lengths.append(capacity // -(-capacity // rest))
        rest -= lengths[-1]
    return lengths + [rest] * (rest > 0)


class HarmonicPacker:
    """Fills sequences with pieces of one size class each: class k takes k pieces of at most capacity / k tokens.

    At most k - 1 pieces of each class wait for their sequence to fill, so memory
    depends on the capacity alone.
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.waiting: dict[int, list] = defaultdict(list)

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        """The pieces of one full sequence, each with its sequence and offset."""
        offset = 0
        for piece in pieces:
            yield *piece, self.next, offset
            offset += piece[2]
        self.next += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Take a piece (document, start, length, ...); gives the sequence that it completes, if any."""
        k = self.capacity // piece[2]
        self.waiting[k].append(piece)
        if len(self.waiting[k]) == k:
            yield from self.close(self.waiting.pop(k))

    def finish(self) -> Iterator[tuple]:
        """The sequences of all pieces that still wait, larger ones first, whatever their class."""
        rest = sorted((p for pieces in self.waiting.values() for p in pieces), key=lambda p: -p[2])
        self.waiting.clear()
        sequence, used = [], 0
        for piece in rest:
            if used + piece[2] > self.capacity:
                yield from self.close(sequence)
                sequence, used = [], 0
            sequence.append(piece)
            used += piece[2]
        if sequence:
            yield from self.close(sequence)


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_token: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents, placed in sequences of at most capacity tokens.

    Returns key, start (the document's tokens before the piece), length, tokens
    (the piece's ids, as little-endian unsigned 32-bit numbers), doc_tokens,
    sequence_id and offset.  Every document is its text's tokens and then
    end_token, so a null or empty text is that token alone.  Null and repeated
    keys are kept as they are.  An empty table gives no rows.

    Every task packs its own part of the table: nothing is shuffled, and a task
    that runs again makes the same sequences.
    """
    schema = pa.schema([(key, pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, out, held = load_encoder(tokenizer_file), HarmonicPacker(capacity, TaskContext.get().partitionId() << 40), [], 0
        for rows in batches:
            for doc, content in zip(rows.column(0).to_pylist(), rows.column(1)):
                ids = np.append(encoder.ids(content.as_py() or ""), np.uint32(end_token)).astype("<u4")
                start = 0
                for length in cut_lengths(len(ids), capacity):
                    out += packer.add((doc, start, length, ids[start : start + length].tobytes(), len(ids)))
                    start += length
                held += len(ids)
                if held > HELD_TOKENS and out:
                    yield batch(out)
                    out, held = [], 0
        out += packer.finish()
        if out:
            yield batch(out)

    return documents.select(F.col(key).cast("long"), text).mapInArrow(packed, f"{key} long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")

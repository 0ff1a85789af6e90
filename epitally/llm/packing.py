"""Cost-balanced packing of tokenised documents into training sequences."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm import byte_pairs
from epitally.session import table_path

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END = 0
#: Tokens of document rests that a task gathers before it packs them.
GROUP_TOKENS = 1 << 20
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_ids(text: str | None, vocabulary: str) -> np.ndarray:
    """The text's token ids, then the end id; a null text has the end id alone."""
    try:
        ids = _encoding(vocabulary).encode(text, allowed_special="all") if text else []
    except ValueError:
        # The library's pattern gives up on very long runs of white space.
        ids = []
        for special in SPECIAL:
            for number, part in enumerate(text.split(special)):
                ids += ([SPECIAL[special]] if number else []) + byte_pairs.text_ids(part, vocabulary).tolist()
    return np.array([*ids, END], dtype="<u4")


def balance(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Pack pieces shorter than ``capacity`` into as few sequences as can hold them.

    A piece costs its length plus its length squared over ``capacity``, which
    follows the linear and the quadratic part of attention.  Pieces go in
    descending order to the cheapest sequence with room for them; one that no
    sequence has room for is cut, and its rest goes on.  Returns (piece, start
    in it, length, sequence); all sequences but the last are full.
    """
    total = sum(lengths)
    room = np.full(-(-total // capacity), capacity)
    if total % capacity:
        room[-1] = total % capacity
    cost = np.zeros(len(room))
    placed = []
    waiting = sorted(((length, piece, 0) for piece, length in enumerate(lengths)), key=lambda x: (-x[0], x[1]))
    while waiting:
        cut = []
        for length, piece, start in waiting:
            into = int(np.argmin(np.where(room >= length, cost, np.inf)))
            fits = length if room[into] >= length else int(room[into := int(np.argmax(room))])
            placed.append((piece, start, fits, into))
            room[into] -= fits
            cost[into] += fits + fits * fits / capacity
            if fits < length:
                cut.append((length - fits, piece, start + fits))
        waiting = sorted(cut, key=lambda x: (-x[0], x[1]))
    return placed


def pack(docs: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """Pack whole documents, each ended by id 0, into sequences of ``capacity`` tokens.

    Returns one row per piece: its ``doc_id``, ``start`` in the document,
    ``length``, token ``ids`` (little-endian 32-bit), the document's
    ``doc_tokens``, and its ``sequence_id`` and ``offset`` there.  A document
    fills sequences of its own as long as it can; only the rests are balanced.
    Every task packs its own rows, so nothing is shuffled, and only a task's
    last sequence of a group may need padding.  Repeated rows are packed each;
    a null text is empty.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId() << 33
        sequences, rests, gathered, rows = 0, [], 0, []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequences, rests, gathered, rows
            at: dict[int, int] = {}
            for piece, start, length, sequence in balance([len(ids) - begin for _, ids, begin in rests], capacity):
                doc, ids, begin = rests[piece]
                offset = at.get(sequence, 0)
                at[sequence] = offset + length
                start += begin
                rows.append((doc, start, length, ids[start:start + length].tobytes(), len(ids),
                             partition + sequences + sequence, offset))
            sequences += len(at)
            rests, gathered = [], 0
            yield from batch()

        def batch() -> Iterator[pa.RecordBatch]:
            nonlocal rows
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)
            rows = []

        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for arrow in batches:
            kinds = [arrow.column("doc_id").type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            for doc, text in zip(arrow.column("doc_id").to_pylist(), arrow.column("text")):
                ids = token_ids(text.as_py(), vocabulary)
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    rows.append((doc, start, capacity, ids[start:start + capacity].tobytes(), len(ids),
                                 partition + sequences, 0))
                    sequences += 1
                if whole < len(ids):
                    rests.append((doc, ids, whole))
                    gathered += len(ids) - whole
                if gathered >= GROUP_TOKENS:
                    yield from flush()
                elif len(rows) >= 2000:
                    yield from batch()
        if rests or rows:
            yield from flush()

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {PIECES}")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into 1024-token sequences, with a checksum instead of the ids."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack(docs, default_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

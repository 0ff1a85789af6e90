"""Byte-level BPE: texts to token ids and back, by DuckDB queries inside each task."""

from __future__ import annotations

import base64
import bisect
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm.arrays import text_slices
from epitally.session import table_path

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Where no match of SPLIT goes over: runs without white space after one space or none, and white space up to them.
CHUNKS = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
#: Text that one set of queries works on.
SLICE_BYTES = 2 << 20
#: Distinct words, and distinct chunks, whose ids a task remembers.
KNOWN = 3 << 17

#: Words of more bytes contract every place of their best pair in one round.
LONG_WORD = 64

#: One row per token.  Every round joins neighbours with the merge table, and each word contracts the leftmost of
#: its pairs of least rank.  Words without a pair drop out; contracted tokens stay as null.
CONTRACT = """
WITH RECURSIVE state(place, word, token) USING KEY (place) AS (
    SELECT place, word, token FROM spelled
    UNION ALL (
        WITH tokens AS (
            SELECT place, word, token, lead(token) OVER following AS second, lead(place) OVER following AS second_place,
                lead(word) OVER following = word AS same_word
            FROM state WHERE token IS NOT NULL WINDOW following AS (ORDER BY place)
        ), best AS (
            SELECT word, min(merged) AS least, arg_min(place, merged << 32 | place) AS kept,
                arg_min(second_place, merged << 32 | place) AS gone
            FROM tokens JOIN merges ON merges.a = token AND merges.b = second
            WHERE same_word GROUP BY word
        )
        SELECT place, word, CASE place WHEN gone THEN NULL WHEN kept THEN least ELSE token END
        FROM tokens JOIN best USING (word)
    )
)
SELECT word, token FROM state WHERE token IS NOT NULL ORDER BY place
"""

#: The same for long words.  All places of a word's best pair go at once, from the left and without overlap, up to
#: the first whose merged token has a pair of still lower rank with a neighbour, as that pair has to come next.
CONTRACT_ALL = """
WITH RECURSIVE state(place, word, token) USING KEY (place) AS (
    SELECT place, word, token FROM spelled
    UNION ALL (
        WITH tokens AS (
            SELECT place, word, token, lead(token) OVER in_word AS second, lead(place) OVER in_word AS second_place,
                lag(token) OVER in_word AS before, lead(token, 2) OVER in_word AS behind
            FROM state WHERE token IS NOT NULL WINDOW in_word AS (PARTITION BY word ORDER BY place)
        ), pairs AS (
            SELECT word, place, second_place, before, behind, merged
            FROM tokens JOIN merges ON merges.a = token AND merges.b = second
        ), best AS (
            SELECT word, min(merged) AS merged FROM pairs GROUP BY word
        ), places AS (
            SELECT *, row_number() OVER in_word AS number, place IS DISTINCT FROM lag(second_place) OVER in_word AS apart
            FROM pairs JOIN best USING (word, merged) WINDOW in_word AS (PARTITION BY word ORDER BY place)
        ), runs AS (
            SELECT *, number - max(CASE WHEN apart THEN number END) OVER (PARTITION BY word ORDER BY place) AS in_run
            FROM places
        ), judged AS (
            SELECT runs.*, min(CASE WHEN least(l.merged, r.merged) < runs.merged THEN number END)
                OVER (PARTITION BY word) AS last_number
            FROM runs
            LEFT JOIN merges AS l ON l.a = CASE WHEN in_run > 0 THEN runs.merged ELSE before END AND l.b = runs.merged
            LEFT JOIN merges AS r ON r.a = runs.merged AND r.b = behind
            WHERE in_run % 2 = 0
        ), chosen AS (
            SELECT * FROM judged WHERE number <= coalesce(last_number, number)
        )
        SELECT tokens.place, tokens.word,
            CASE WHEN gone.place IS NULL THEN coalesce(chosen.merged, token) END
        FROM tokens JOIN best ON best.word = tokens.word
        LEFT JOIN chosen ON chosen.place = tokens.place
        LEFT JOIN chosen AS gone ON gone.second_place = tokens.place
    )
)
SELECT word, token FROM state WHERE token IS NOT NULL ORDER BY place
"""

DECODE = """
SELECT text, string_agg(piece, '' ORDER BY place) AS digits
FROM tokens JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _database(name: str, table: pa.Table) -> duckdb.DuckDBPyConnection:
    """A private in-memory database with one table."""
    db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
    db.register("given", table)
    db.execute(f"CREATE TABLE {name} AS FROM given")
    db.unregister("given")
    return db


class Encoder:
    """A vocabulary with its merge table, for the texts of one process."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.letters = np.array([ranks[bytes([byte])] for byte in range(256)], dtype=np.int32)
        self.words: dict[bytes, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        merges = [(ranks[a], ranks[b], rank) for token, rank in ranks.items()
                  for cut in range(1, len(token)) if (a := token[:cut]) in ranks and (b := token[cut:]) in ranks]
        a, b, merged = np.array(merges, dtype=np.int64).T
        self.db = _database("merges", pa.table({"a": a.astype(np.int32), "b": b.astype(np.int32), "merged": merged}))

    def spell(self, words: list[bytes], query: str = CONTRACT) -> list[bytes]:
        """The token ids of distinct words, none of which is empty."""
        sizes = np.array([len(word) for word in words])
        self.db.register("spelled", pa.table({
            "place": np.arange(sizes.sum()), "word": np.repeat(np.arange(len(words), dtype=np.int32), sizes),
            "token": self.letters[np.frombuffer(b"".join(words), np.uint8)]}))
        found = self.db.execute(query).fetchnumpy()
        self.db.unregister("spelled")
        ids = found["token"].astype("<u4").tobytes()
        cuts = [0, *(4 * np.searchsorted(found["word"], np.arange(1, len(words)))).tolist(), len(ids)]
        return [ids[start:end] for start, end in zip(cuts, cuts[1:])]

    def encode(self, chunks: list[str]) -> list[bytes]:
        """The token ids of each chunk; words and chunks met before are remembered."""
        if len(self.words) > KNOWN or len(self.chunks) > KNOWN:
            self.words, self.chunks = {}, {}
        split = {chunk: [word.encode() for word in SPLIT.findall(chunk)] for chunk in chunks if chunk not in self.chunks}
        new = {word for words in split.values() for word in words} - self.words.keys()
        for word in new & self.ranks.keys():
            self.words[word] = self.ranks[word].to_bytes(4, "little")
        new = sorted(new - self.ranks.keys(), key=len)
        long = bisect.bisect_right(new, LONG_WORD, key=len)
        for words, query in ((new[:long], CONTRACT), (new[long:], CONTRACT_ALL)):
            if words:
                self.words.update(zip(words, self.spell(words, query)))
        for chunk, words in split.items():
            self.chunks[chunk] = b"".join([self.words[word] for word in words])
        return [self.chunks[chunk] for chunk in chunks]


class Decoder:
    """A vocabulary's tokens by id, for the texts of one process."""

    def __init__(self, ranks: dict[bytes, int]):
        self.db = _database("vocabulary", pa.table({"token": pa.array(ranks.values(), pa.int32()),
                                                    "piece": [token.hex() for token in ranks]}))

    def decode(self, ids: pa.Array) -> list[bytes]:
        """The bytes that each row of little-endian 32-bit ids stands for."""
        rows = [np.frombuffer(row.as_py() or b"", "<u4").astype(np.int32) for row in ids]
        sizes = np.array([len(row) for row in rows])
        flat = np.concatenate([*rows, np.empty(0, np.int32)])
        self.db.register("tokens", pa.table({
            "text": np.repeat(np.arange(len(rows)), sizes), "place": np.arange(len(flat)), "token": flat}))
        found = dict(self.db.execute(DECODE).fetchall())
        self.db.unregister("tokens")
        return [bytes.fromhex(found.get(row, "")) for row in range(len(rows))]


@cache
def _encoder(path: str) -> Encoder:
    return Encoder(read_ranks(path))


@cache
def _decoder(path: str) -> Decoder:
    return Decoder(read_ranks(path))


def text_ids(text: str, vocabulary: str) -> np.ndarray:
    """The token ids of one text."""
    return np.frombuffer(b"".join(_encoder(vocabulary).encode(CHUNKS.findall(text))), "<u4")


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of whole texts under the rank file ``vocabulary``, without special tokens.

    Returns ``doc_id`` and ``ids`` (little-endian unsigned 32-bit) for every
    row; a null or empty text has no ids.  Texts are split into words, and only
    words that a task has not met before are looked up.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _encoder(vocabulary)
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            chunks = [CHUNKS.findall(text or "") for text in batch.column("text").to_pylist()]
            numbered = pa.array([chunk for text in chunks for chunk in text], pa.string()).dictionary_encode()
            spelled, at = table.encode(numbered.dictionary.to_pylist()), numbered.indices.to_pylist()
            ends = np.cumsum([len(text) for text in chunks]).tolist()
            ids = [b"".join([spelled[i] for i in at[end - len(text):end]]) for text, end in zip(chunks, ends)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """The texts, as UTF-8 bytes in ``decoded``, that rows of ``encode`` stand for; null ids have no bytes."""
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids", SLICE_BYTES // 2):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(_decoder(vocabulary).decode(batch.column("ids")), pa.binary())],
                names=["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")


def default_vocabulary() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text that they decode to."""
    path = default_vocabulary()
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return decode(encode(docs, path), path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

"""Similar documents by word shingles: prefix filters under several global token orders."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm import arrays
from epitally.llm.blocks import paired_blocks
from epitally.llm.components import connected_components
from epitally.session import checkpointed, table_path

ORDERS = 2
#: Most frequent shingles that all orders put last; this bounds what is broadcast.
FREQUENT = 1 << 17
BLOCK_ROWS = 512


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word runs of ``size``, and their ranges by text.

    A text with fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    data, offsets = arrays.flat_bytes(texts, lower=True)
    starts, ends, ranges = arrays.word_spans(data, offsets)
    words = arrays.span_hashes(data, starts, ends)
    runs = arrays.run_hashes(words, size)[arrays.whole_runs(ranges, size)]
    n_words = np.diff(ranges)
    counts = np.maximum(n_words - size + 1, n_words > 0)
    out_ranges = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(out_ranges[-1], dtype=np.uint64)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    whole = np.ones(len(out), dtype=bool)
    whole[out_ranges[short]] = False
    out[whole] = runs
    for text in short:
        own = words[ranges[text]:ranges[text + 1]]
        out[out_ranges[text]] = arrays.mixed(arrays.run_hashes(own, len(own)), len(own))[0]
    return out, out_ranges


def _frequent(docs: DataFrame, size: int) -> np.ndarray:
    """The most frequent shingles of the corpus, rarest first, as far as batches show them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.text_slices(batches):
            order = np.sort(_shingles(batch.column("text"), size)[0])
            first = np.flatnonzero(np.diff(order, prepend=~order[:1]))
            count = np.diff(np.append(first, len(order)))
            often = count > 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(order[first[often]].view(np.int64)), pa.array(count[often])], names=["token", "n"])

    rows = (docs.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "token").limit(FREQUENT).toPandas())
    return rows["token"].to_numpy(dtype=np.int64)[::-1].view(np.uint64)


def _needed(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` must share with any set it is linked with."""
    return -(-size * percent // 100)


def _sketch(tokens: np.ndarray) -> bytes:
    """A bit map of a set, with at least one bit for each member: which cells hold an odd number of them.

    Every cell in which two sketches differ holds a member that only one set
    has.  Half of a sketch XORed with the other half is the sketch of half the
    width.
    """
    width = max(64, 1 << max(len(tokens) - 1, 0).bit_length())
    cells = (arrays.mixed(tokens, 7) >> np.uint64(20)).astype(np.int64) & (width - 1)
    return np.packbits((np.bincount(cells, minlength=width) & 1).astype(np.uint8)).tobytes()


def _prefixes(sets: list[np.ndarray], frequent: tuple[np.ndarray, np.ndarray], order: int,
              percent: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each set's sorted prefix under a global order, and how many frequent shingles the set has.

    An order puts frequent shingles last and shuffles the others by a hash of
    its own.  Two sets that are similar enough share a shingle in the first
    ``n - needed + 1`` of each, whatever the order.
    """
    values, ranks = frequent
    tokens, ranges = np.concatenate(sets), np.cumsum([0, *map(len, sets)])
    late = np.zeros(len(tokens), dtype=np.uint64)
    known = arrays.members(tokens, values)
    late[known] = (ranks[np.searchsorted(values, tokens[known])] + np.uint64(1)) << np.uint64(45)
    keys = (late | arrays.mixed(tokens, order + 11) >> np.uint64(19)).astype(np.int64)
    cut = [len(own) - _needed(len(own), percent) + 1 if len(own) else 0 for own in sets]
    return [np.sort(keys[a:b])[:n] for a, b, n in zip(ranges[:-1], ranges[1:], cut)], arrays.sums((late > 0).astype(np.int64), ranges)


def shingle_prefixes(docs: DataFrame, size: int, percent: int, frequent: Broadcast) -> DataFrame:
    """Per document: ``n_shingles``, how many are frequent, a hash and a sketch of the set, its prefix under the first order."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.text_slices(batches):
            tokens, ranges = _shingles(batch.column("text"), size)
            sets = [np.unique(tokens[a:b]) for a, b in zip(ranges[:-1], ranges[1:])]
            prefixes, common = _prefixes(sets, frequent.value, 0, percent)
            hashes = np.array([arrays.mixed(own, 5).sum(dtype=np.uint64) for own in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(own) for own in sets], pa.int64()), pa.array(common),
                 pa.array(hashes.view(np.int64)), pa.array([_sketch(own) for own in sets], pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "common", "set_hash", "sketch", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, common long, set_hash long, sketch binary, prefix array<long>")


def _families(prefixes: DataFrame) -> DataFrame:
    """The families each document belongs to: ``doc_id``, ``family``.

    A family is named for one of the documents that have a prefix shingle in
    common: the one with most frequent shingles, then the smallest id.  The
    text that others were copied from has most, so its copies mostly meet in
    one family.  Any two documents with a common prefix shingle have a family
    in common; documents that share none drop out.
    """
    rows = prefixes.select("doc_id", "common", F.explode("prefix").alias("token"))
    shared = (rows.groupBy("token")
              .agg(F.max(F.struct("common", (-F.col("doc_id")).alias("id"))).alias("head"), F.count("*").alias("n"))
              .where("n > 1").select("token", (-F.col("head.id")).alias("family")))
    return rows.select("doc_id", "token").join(shared, "token").select("doc_id", "family").distinct()


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets of a block have in common."""
    n = len(sets)
    values, token = np.unique(np.concatenate(sets), return_inverse=True)
    member = np.repeat(np.arange(n), [len(s) for s in sets])
    often = np.bincount(token, minlength=len(values)) > 1
    column = (np.cumsum(often) - 1)[token[often[token]]]
    member = member[often[token]]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    shared = np.zeros((n, n), dtype=np.float32)
    for start in range(0, int(often.sum()), 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        part = np.zeros((n, min(2048, int(column[b - 1]) - start + 1)), dtype=np.float32)
        part[member[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    return shared.astype(np.int64)


def _like_sketches(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which two members can be similar enough, by their sizes and the cells in which their sketches differ."""
    n, width = len(sketches), min(map(len, sketches))
    rows = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint8).reshape(-1, width)) for s in sketches])
    differing = np.zeros((n, n), dtype=np.float64)
    for start in range(0, width, 512):
        signs = 1 - 2 * np.unpackbits(rows[:, start:start + 512], axis=1).astype(np.float32)
        differing += (signs.shape[1] - signs @ signs.T) / 2
    both = sizes[:, None] + sizes[None, :]
    least = np.maximum(differing, np.abs(sizes[:, None] - sizes[None, :]))
    return ((100 + percent) * least <= (100 - percent) * both) & ~np.eye(n, dtype=bool)


def _may_link(prefixes: list[list[np.ndarray]], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which two members can be similar enough, by their prefixes under every order.

    Up to the place where the shorter-reaching prefix ends, both sets are fully
    known; at most all that either has left after it can still be in common.
    """
    possible = ~np.eye(len(sizes), dtype=bool)
    for own in prefixes:
        last = np.array([keys[-1] for keys in own])
        left = sizes[:, None] - np.stack([np.searchsorted(keys, last, side="right") for keys in own])
        most = _shared_counts(own) + np.minimum(left, left.T)
        possible &= (100 + percent) * most >= percent * (sizes[:, None] + sizes[None, :])
    return possible


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """The first member that each member of a block reaches by links within it."""
    n = len(linked)
    root = np.arange(n)
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Shingles are runs of ``size`` words, with A-Z lower-cased.  Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that a
    document reaches by links, for every row.  Texts without words, nulls
    included, are linked with nothing, and so are rows without an id.

    Documents with equal sets count as one.  Those of the others with
    like sizes meet in families that share prefix shingles under the first
    order, in blocks of bounded size.  Small sketches rule most of them out
    there.  The sets of the rest are sent.  Pairs that may be linked by their
    prefixes under every order are then compared exactly.
    """
    docs = docs.select("doc_id", "text")
    often = _frequent(docs, size)
    by_value = np.argsort(often)
    frequent = docs.sparkSession.sparkContext.broadcast((often[by_value], by_value.astype(np.uint64)))
    prefixes = checkpointed(shingle_prefixes(docs, size, percent, frequent))
    slim = prefixes.select("doc_id", "n_shingles", "set_hash")
    filled = slim.where("doc_id is not null and n_shingles > 0")
    firsts = filled.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = filled.join(firsts, ["set_hash", "n_shingles"]).select("doc_id", "first")
    # Sets that are similar enough have like sizes: they stand in the same band or in neighbouring ones.
    # Every set also visits the band above its own; two visitors have met in the band below.
    band = F.floor(F.log("n_shingles") / (1.0001 * math.log(100 / percent))).cast("int")
    members = checkpointed(_families(prefixes.where("doc_id is not null"))
                           .join(firsts.select(F.col("first").alias("doc_id"), band.alias("band")), "doc_id")
                           .select("doc_id", "family", F.posexplode(F.array("band", F.col("band") + 1)).alias("visitor", "band")))
    block = ["family", "band", "block_i", "block_j"]

    def across(table: pa.Table) -> np.ndarray:
        """Pairs that this block is to compare."""
        part, visitor = table.column("part").to_numpy(), table.column("visitor").to_numpy()
        whole = table.column("block_i")[0] == table.column("block_j")[0]
        return ((part[:, None] != part[None, :]) | whole) & (visitor[:, None] + visitor[None, :] < 2)

    def like(table: pa.Table) -> pa.Table:
        possible = _like_sketches(table.column("sketch").to_pylist(), table.column("n_shingles").to_numpy(), percent)
        return table.filter(pa.array((possible & across(table)).any(axis=1))).select(["doc_id", "part", "visitor", *block])

    near = checkpointed(
        paired_blocks(members, ["family", "band"], "doc_id", BLOCK_ROWS)
        .join(prefixes.select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"]), "doc_id").groupBy(*block)
        .applyInArrow(like, "doc_id long, part int, visitor int, family long, band int, block_i int, block_j int"))

    # Families often leave the same documents to compare; one block of each such set is enough.
    member = F.xxhash64("doc_id", "part", "visitor").cast("decimal(38,0)")
    unlike = (near.groupBy(*block).agg(F.sum(member).alias("members"), F.count("*").alias("n"))
              .groupBy("members", "n", F.expr("block_i = block_j")).agg(F.min(F.struct(*block)).alias("kept")).select("kept.*"))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.text_slices(batches):
            tokens, ranges = _shingles(batch.column("text"), size)
            own = [np.unique(tokens[a:b]).tobytes() for a, b in zip(ranges[:-1], ranges[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("blocks"), pa.array(own, pa.binary())], names=["doc_id", "blocks", "tokens"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        own = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("tokens")]
        sizes = np.array([len(x) for x in own])
        possible = across(table) & _may_link([_prefixes(own, frequent.value, n, percent)[0] for n in range(ORDERS)], sizes, percent)
        rows = np.flatnonzero(possible.any(axis=1))
        linked = np.zeros(possible.shape, dtype=bool)
        if len(rows):
            shared, both = _shared_counts([own[i] for i in rows]), sizes[rows, None] + sizes[None, rows]
            linked[np.ix_(rows, rows)] = possible[np.ix_(rows, rows)] & (100 * shared >= percent * (both - shared))
        root, ids = _first_reached(linked), table.column("doc_id").to_numpy()
        moved = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    wanted = near.join(unlike, block).groupBy("doc_id").agg(F.collect_list(F.struct("part", "visitor", *block)).alias("blocks"))
    links = (docs.join(wanted, "doc_id")
             .mapInArrow(sets, f"doc_id long, blocks {wanted.schema['blocks'].dataType.simpleString()}, tokens binary")
             .select("doc_id", "tokens", F.inline("blocks")).groupBy(*block).applyInArrow(compare, "a long, b long"))
    components = connected_components(links.union(copies.where("doc_id != first")))
    return (slim.join(components, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return similar_documents(spark.read.parquet(table_path(tables_dir, "documents")), size=4, percent=85)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays."""
    groups = similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)

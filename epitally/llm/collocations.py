"""Frequent phrases and how firmly their words belong together.

Phrases are counted by multikey quicksort.  Every word starts a suffix of up to
four words.  Suffixes go to a group by their leading words; each group sorts
them by three-way partitioning, one word after the other, and the size of a
partition of equal words is the count of that phrase.  Partitions below the
least count are left unsorted.  Pairs of words are counted first, by hash, since
a frequent phrase holds none that is rare: suffixes end before such a pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.llm.arrays import flat_bytes, mixed, span_hashes, text_slices, word_spans
from epitally.session import checkpointed, table_path

MOST_WORDS = 4
BREAK = np.zeros(256, dtype=bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BETWEEN = BREAK.copy()
BETWEEN[[0x20, 0x09]] = True

#: Text whose equal pairs and suffixes are sent once; only their hashes are held together.
SLICE_BYTES = 16 << 20
#: Largest size of the bit map of frequent pairs, as a power of two.
FILTER_BITS = 27
#: Suffixes that a group holds on average.
GROUP_ROWS = 1 << 20
#: A word is common if it could fill a group and has more than this share of all words, which 65,535 words can have.
COMMON_SHARE = 1 / 65536


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, start, end, text and piece of every word of a batch."""
    data, offsets = flat_bytes(batch.column("text"), lower=True)
    starts, ends, ranges = word_spans(data, offsets, BETWEEN)
    text = np.repeat(np.arange(batch.num_rows), np.diff(ranges))
    return data, starts, ends, text, np.cumsum(BREAK[data])[starts] if len(starts) else starts


def _names(batch: pa.RecordBatch, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> np.ndarray:
    """A hash of every word together with its text's language."""
    langs, offsets = flat_bytes(batch.column("lang"))
    return mixed(span_hashes(data, starts, ends) ^ mixed(span_hashes(langs, offsets[:-1], offsets[1:]), 1)[text])


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=SLICE_BYTES // 4):
        data, starts, ends, text, _ = _words(batch)
        names, first, counts = np.unique(_names(batch, data, starts, ends, text), return_index=True, return_counts=True)
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(pa.array(text[first])), pa.array(names.view(np.int64)),
             pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts)], names=["lang", "name", "word", "n"])


def _word_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and one of every word with the next in its piece, 0 for a piece's last word."""
    data, starts, ends, text, piece = _words(batch)
    names = _names(batch, data, starts, ends, text)
    pairs = np.zeros(len(names), dtype=np.uint64)
    first = np.flatnonzero((text[1:] == text[:-1]) & (piece[1:] == piece[:-1]))
    pairs[first] = mixed(mixed(names[first]) ^ names[first + 1])
    return names, pairs


def frequent_pairs(docs: DataFrame, total: int, least: int) -> tuple[np.ndarray, int]:
    """A bit map that has the place of every pair of words with ``least`` occurrences, and of few others.

    The leading bits of a pair's hash are its place.  The map's size does not
    grow with the texts beyond ``FILTER_BITS``.  Also returns how often these
    pairs occur together, in texts of ``total`` words.
    """
    bits = min(FILTER_BITS, max(16, total.bit_length() + 3))
    # Each group counts the pairs of one stretch of the map.
    lead = min(bits - 3, max(1, (total // (4 * GROUP_ROWS)).bit_length()))

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            pairs = np.concatenate([_word_pairs(part)[1] for part in text_slices([batch])])
            pairs, counts = np.unique(pairs[pairs != 0], return_counts=True)
            group = (pairs >> np.uint64(64 - lead)).astype(np.int64)
            pairs = (pairs << np.uint64(lead) >> np.uint64(32)).astype(np.uint32)
            cuts = np.flatnonzero(np.diff(group, prepend=-1))
            for start, end in zip(cuts, [*cuts[1:], len(pairs)]):
                # Equal counts side by side take next to no space when compressed.
                order = start + np.argsort(counts[start:end], kind="stable")
                yield pa.RecordBatch.from_pydict({
                    "group": [int(group[start])], "pairs": [pairs[order].tobytes()],
                    "counts": [counts[order].astype(np.uint32).tobytes()]})

    def count(table: pa.Table) -> pa.Table:
        pairs, counts = (np.frombuffer(b"".join(table[name].to_pylist()), np.uint32) for name in ("pairs", "counts"))
        both = np.sort(pairs.astype(np.uint64) << np.uint64(32) | counts)
        pairs, counts = both >> np.uint64(32), (both & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))
        sums = np.add.reduceat(counts, first)
        slot = (pairs[first[sums >= least]] >> np.uint64(32 - bits + lead)).astype(np.int64)
        stretch = np.zeros(1 << (bits - lead - 3), dtype=np.uint8)
        np.bitwise_or.at(stretch, slot >> 3, (1 << (slot & 7)).astype(np.uint8))
        return pa.table({"group": table["group"][:1], "bits": pa.array([stretch.tobytes()], pa.binary()),
                         "n": [int(sums[sums >= least].sum())]})

    found = np.zeros((1 << lead, 1 << (bits - lead - 3)), dtype=np.uint8)
    n = 0
    for row in (docs.mapInArrow(route, "group long, pairs binary, counts binary")
                .groupBy("group").applyInArrow(count, "group long, bits binary, n long").collect()):
        found[row["group"]] = np.frombuffer(row["bits"], np.uint8)
        n += row["n"]
    return found.ravel(), n


def _suffixes(batch: pa.RecordBatch, frequent: np.ndarray) -> np.ndarray:
    """The hashes of up to four words from every word on, 0 after the last, where there are two or more.

    A suffix ends with its piece and before an infrequent pair, which no frequent phrase holds.
    """
    names, pairs = _word_pairs(batch)
    slot = (pairs >> np.uint64(64 - (8 * len(frequent) - 1).bit_length())).astype(np.int64)
    goes_on = (pairs != 0) & (frequent[slot >> 3] >> (slot & 7) & 1).astype(bool)
    starts = np.flatnonzero(goes_on)
    rows = np.zeros((len(starts), MOST_WORDS), dtype=np.uint64)
    rows[:, 0] = names[starts]
    longer = np.arange(len(starts))
    for ahead in range(1, MOST_WORDS):
        longer = longer[goes_on[starts[longer] + ahead - 1]]
        rows[longer, ahead] = names[starts[longer] + ahead]
    return rows


def _settled(present: np.ndarray, common: np.ndarray) -> np.ndarray:
    """How many leading words name a suffix's group: two, or more while all of them are common.

    One more than all words if every word is common.
    """
    rare = np.logical_or.accumulate(present & ~common, axis=1)[:, 1:]
    return np.where(rare.any(axis=1), rare.argmax(axis=1) + 2, MOST_WORDS + 1)


def phrase_counts(rows: np.ndarray, weights: np.ndarray, settled: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count the phrases that suffixes begin with, by three-way partitioning of pointers to them.

    ``rows`` holds whole numbers, 0 after a suffix's last word, and ``weights``
    how often each row occurs.  All partitions are split at once, each by the
    word in its middle.  Yields, for phrases of two words and more, one pointer
    to a suffix that begins with each and their counts, by length.  A phrase
    below ``least`` is left out only if it has ``settled`` words or more; shorter
    ones have suffixes in other groups too.
    """
    pointers, bounds, depth = np.arange(len(rows)), np.array([0, len(rows)]), np.zeros(1, dtype=np.int64)
    while len(pointers):
        sizes = np.diff(bounds)
        part = np.repeat(np.arange(len(sizes)), sizes)
        words = rows[pointers, depth[part]]
        pivots = words[(bounds[:-1] + bounds[1:]) // 2]
        side = (words > pivots[part]).astype(np.int8) - (words < pivots[part]) + 1
        # A stable counting sort by partition and side: less, equal, greater.
        counts = np.stack([np.add.reduceat(side == s, bounds[:-1], dtype=np.int64) for s in range(3)], axis=1)
        begins = (np.cumsum(counts.ravel()) - counts.ravel()).reshape(-1, 3)
        target = np.empty(len(pointers), dtype=np.int64)
        for s in range(3):
            rank = np.flatnonzero(side == s)
            owner = part[rank]
            before = np.cumsum(counts[:, s]) - counts[:, s]
            target[rank] = begins[owner, s] + np.arange(len(rank)) - before[owner]
        sorted_ = np.empty_like(pointers)
        sorted_[target] = pointers
        sizes, starts = counts.ravel(), begins.ravel()
        level = np.repeat(depth, 3)
        equal = np.tile([False, True, False], len(depth))
        filled = sizes > 0
        sizes, starts, level, equal = sizes[filled], starts[filled], level[filled], equal[filled]
        total = np.add.reduceat(weights[sorted_], starts)
        wait = np.maximum.reduceat(settled[sorted_], starts)
        ended = equal & (rows[sorted_[starts], level] == 0)
        level = level + equal
        for length in range(2, MOST_WORDS + 1):
            own = np.flatnonzero(equal & ~ended & (level == length))
            own = own[(total[own] >= least) | (settled[sorted_[starts[own]]] > length)]
            if len(own):
                yield np.column_stack([sorted_[starts[own]], np.full(len(own), length)]), total[own]
        keep = ~ended & (level < MOST_WORDS) & ((total >= least) | (wait > np.maximum(level + 1, 2)))
        pointers = sorted_[np.repeat(keep, sizes)]
        bounds, depth = np.concatenate([[0], np.cumsum(sizes[keep])]), level[keep]


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Phrases of two to four words that occur ``least`` times or more: ``names`` of their words and count ``f``.

    ``words`` has the ``name`` and count ``n`` of every word.  No group grows with one common
    phrase: suffixes whose first two words are common are dealt out by further words, and
    the parts' counts are added up.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    frequent, suffixes = frequent_pairs(docs, total, least)
    groups = -(-suffixes // GROUP_ROWS) or 1
    rows = words.where(F.col("n") > max(total * COMMON_SHARE, GROUP_ROWS)).select("name", "n").collect()
    common = np.array([row["name"] for row in rows], dtype=np.int64).view(np.uint64)
    order = np.argsort(common)
    common, spread = common[order], np.array([-(-row["n"] // GROUP_ROWS) for row in rows], dtype=np.uint64)[order]

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            rows = np.concatenate([_suffixes(part, frequent) for part in text_slices([batch])])
            settled = _settled(rows != 0, np.isin(rows, common))
            key = mixed(mixed(rows[:, 0]) ^ rows[:, 1])
            # Further words spread two common words over as many groups as the rarer one's count fills, not over all.
            wide = np.flatnonzero(settled > 2)
            further = mixed(rows[wide, 2], 1)
            further = np.where(settled[wide] > 3, mixed(further ^ rows[wide, 3], 2), further)
            key[wide] = mixed(key[wide] + further % spread[np.searchsorted(common, rows[wide, :2])].min(axis=1), 3)
            group = (key % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            group = group[order]
            cuts = np.flatnonzero(np.diff(group, prepend=-1))
            for start, end in zip(cuts, [*cuts[1:], len(rows)]):
                # A group's words are sent once each, and its distinct suffixes as places in that list.
                names, places = np.unique(rows[order[start:end]], return_inverse=True)
                small = np.uint16 if len(names) <= 1 << 16 else np.uint32
                # Four small places are one number, led by the first word's; sorted, they compress well by column.
                whole = np.uint64 if small is np.uint16 else [("", small)] * MOST_WORDS
                places = places.reshape(-1, MOST_WORDS)[:, ::-1].astype(small, order="C")
                places, counts = np.unique(places.view(whole).ravel(), return_counts=True)
                places = places.view(small).reshape(-1, MOST_WORDS)[:, ::-1]
                yield pa.RecordBatch.from_pydict({
                    "group": [int(group[start])], "names": [names.tobytes()], "places": [places.T.tobytes()],
                    "counts": [counts.astype(np.uint32).tobytes()]})

    def count(table: pa.Table) -> pa.Table:
        parts = []
        for row in table.select(["names", "places", "counts"]).to_pylist():
            names, counts = np.frombuffer(row["names"], np.uint64), np.frombuffer(row["counts"], np.uint32)
            small = np.uint16 if len(names) <= 1 << 16 else np.uint32
            parts.append((names, np.frombuffer(row["places"], small).reshape(MOST_WORDS, -1).T, counts))
        names = np.unique(np.concatenate([np.zeros(1, np.uint64), *(part[0] for part in parts)]))
        rows = np.concatenate([np.searchsorted(names, own).astype(np.int32)[places] for own, places, _ in parts])
        weights = np.concatenate([counts for _, _, counts in parts]).astype(np.int64)
        settled = _settled(rows != 0, np.isin(names, common)[rows])
        found = [(np.empty((0, 2), np.int64), np.empty(0, np.int64)), *phrase_counts(rows, weights, settled, least)]
        at, counts = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
        inside = np.arange(MOST_WORDS) < at[:, 1:]
        flat = names[rows[at[:, 0]][inside]].view(np.int64)
        offsets = np.concatenate([[0], np.cumsum(at[:, 1])]).astype(np.int32)
        return pa.table({"names": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), "f": counts})

    return (docs.mapInArrow(route, "group long, names binary, places binary, counts binary")
            .groupBy("group").applyInArrow(count, "names array<long>, f long")
            .groupBy("names").agg(F.sum("f").alias("f")).where(F.col("f") >= least))


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how firmly they hold together.

    A-Z are lower-cased; phrases do not go over ``.,;:!?`` or a line end.  A null
    text is empty, a null ``lang`` counts as ``und``.  A phrase's ``score`` is
    floor(2,000,000 * a / (l + r)) at its weakest cut, where ``a`` counts the
    phrase, ``l`` its part before the cut and ``r`` the rest.  Phrases inside a
    longer frequent one that has ``covered`` percent of their count or more are
    dropped.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``.  Words are told apart by 64-bit hashes.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = checkpointed(texts.mapInArrow(_count_words, "lang string, name long, word string, n long")
                         .groupBy("lang", "name", "word").agg(F.sum("n").alias("n")))
    phrases = checkpointed(frequent_phrases(texts, words, least))
    counts = phrases.union(words.where(F.col("n") >= least).select(F.array("name"), "n"))

    cuts = phrases.select("names", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("names") - 1)).alias("k")).select(
        "names", "a", "k", F.slice("names", F.lit(1), F.col("k")).alias("left"),
        F.slice("names", F.col("k") + 1, F.size("names") - F.col("k")).alias("right"))
    cuts = (cuts.join(counts.select(F.col("names").alias("left"), F.col("f").alias("l")), "left")
            .join(counts.select(F.col("names").alias("right"), F.col("f").alias("r")), "right")
            .withColumn("score", F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r) as long)")))
    weakest = cuts.groupBy("names").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("names", "cut.*")

    size = F.size("names")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda width: F.transform(
        F.sequence(F.lit(1), size - width + 1), lambda start: F.slice("names", start, width))))
    inside = phrases.where(size > 2).select("f", F.explode(inner).alias("names")).groupBy("names").agg(F.max("f").alias("longer"))
    kept = weakest.join(inside, "names", "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered))

    spelled = (kept.select("*", F.posexplode("names").alias("place", "name")).join(words.select("lang", "name", "word"), "name")
               .groupBy("names").agg(F.first("lang").alias("lang"), F.first(F.struct("a", "l", "r", "score")).alias("cut"),
                                     F.array_sort(F.collect_list(F.struct("place", "word"))).alias("parts"))
               .select("lang", "cut.*", F.array_join(F.transform("parts", lambda p: p["word"]), " ").alias("phrase")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of many parts of a language first, so that no task ranks all of its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of every language over all documents."""
    return collocations(spark.read.parquet(table_path(tables_dir, "documents")))

"""Exact Jaccard self-join of documents on their word shingles.

Two sets that are nearly equal differ in few elements.  Cut the space of
shingle hashes into more segments than two such sets can differ in, and they
must agree on a whole segment: that segment's hash is a key that both share.
The number of segments depends on the band of sizes a set belongs to, and a
set near the lower edge of a band is also keyed for the band below.

An empty segment says nothing and would join everything, so it gives no key,
and each set has spare segments to make up for a few.  A set with too many
empty ones pays for the dearer keys: half as many segments, each with all its
one-deletion neighbours, so that segments that differ by one element still
meet.

Only one document of each distinct set is keyed.  Sets with a key in common are
compared in two passes.  The first compares each set with two others per key,
which joins large groups of copies at once.  The second compares all sets that
share a key and are still in different groups.  Both drop pairs whose parities
differ too much, then verify on the whole sets.  A set's parity tells for each
of a number of places whether an odd number of its shingles falls there; two
sets differ in at least as many shingles as their parities differ in places.
Larger sets have more places, or all their parities would look alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewright.llm.components import connected_components
from casewright.llm.shingles import mix, shingle_sets
from casewright.llm.store import stored
from casewright.sources.tables import read_table

#: The size ratio between one band and the next; at least 1 / threshold.
BAND = 1.5
#: Places in the parity of a small set; others have at least two places per shingle.
PARITY_BITS = 2048
#: Bits of the map that thins rows out before a join: 16 MB, however many rows there are.
MAP_BITS = 1 << 27
#: In how many orders the first pass lines up sets; a large group meets in all of them.
ORDERS = 4
#: Sets under one key that are compared with each other in one task.
BLOCK = 1000


@dataclass(frozen=True)
class Threshold:
    """Two sets link when 100 * shared >= percent * union."""
    words: int
    percent: int

    def differ(self, size: np.ndarray | int) -> np.ndarray | int:
        """The most elements by which a set of this size differs from a larger one it links with."""
        return size * (100 - self.percent) // self.percent

    def segments(self, size: int) -> tuple[int, int]:
        """How many segments a set of this size is keyed by, and how many of them are spare.

        The spare ones make up for empty segments: as many as the smallest set
        of a band is likely to have, and two standard deviations more.
        """
        need = self.differ(size) + 1
        empty = 1.1 * need * math.exp(-self.percent / max(1, 100 - self.percent) / BAND / 1.1)
        spare = 1 + int(empty + 2 * math.sqrt(empty))
        return need + spare, spare


def _bounds(size: int) -> tuple[int, int]:
    """The band of a size and the smallest size in it."""
    band = int(math.log(size) / math.log(BAND) + 1e-9)
    return band, math.ceil(BAND ** band - 1e-9)


def _segment_hashes(band: int, kind: int, segment: np.ndarray, content: np.ndarray) -> np.ndarray:
    return mix(content + mix(segment.astype(np.uint64) + np.uint64((band << 40) + (kind << 32))))


def segment_keys(shingles: np.ndarray, link: Threshold) -> np.ndarray:
    """The keys of a set, given as sorted distinct hashes.

    A segment is a range of hashes, so its elements stand together.  Sets
    too small to differ from a linked one have no keys; only equal sets link
    with them.
    """
    size = len(shingles)
    if link.differ(size) < 1:
        return np.zeros(0, np.uint64)
    band, least = _bounds(size)
    content, out = mix(shingles), []
    for at in (band, band - 1) if size * link.percent < 100 * least else (band,):
        largest = math.ceil(BAND ** (at + 1) - 1e-9)
        for kind in (0, 1):
            wanted = link.segments(min(size, largest))[0]
            total = link.segments(largest)[0]
            if kind:
                wanted, total = -(-link.differ(min(size, largest)) // 2) + 1, -(-link.differ(largest) // 2) + 1
            limits = (np.arange(wanted + 1) * (1 << 32) // total).astype(np.uint64)
            edges = np.searchsorted(shingles >> np.uint64(32), limits)
            full = np.flatnonzero(np.diff(edges))
            sums = np.add.reduceat(content[:edges[-1]], edges[full]) if len(full) else np.zeros(0, np.uint64)
            out.append(_segment_hashes(at, kind, full, sums))
            if kind:
                owner = np.repeat(np.arange(len(full)), np.diff(edges)[full])
                inside = content[edges[0]:edges[-1]]
                out.append(_segment_hashes(at, kind, full[owner], sums[owner] - inside))
                empty = np.setdiff1d(np.arange(wanted), full)
                out.append(_segment_hashes(at, kind, empty, np.zeros(len(empty), np.uint64)))
            elif wanted - len(full) <= link.segments(size * link.percent // 100)[1]:
                break  # enough spare segments, also beside a smaller set
    return np.unique(np.concatenate(out))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))


def _node(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _parity(shingles: np.ndarray) -> bytes:
    n_places = max(PARITY_BITS, 1 << (2 * len(shingles) - 1).bit_length())
    places = (shingles & np.uint64(n_places - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=n_places) & 1).tobytes()


def _sketches(docs: DataFrame, link: Threshold) -> DataFrame:
    """Per document: its number of shingles and the hash of its set as `node`, null for an empty set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _node(s) if len(s) else None) for s in shingle_sets(batch.column(1), link.words)]
            sizes, nodes = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())],
                names=["doc_id", "text_hash", "n_shingles", "node"])

    return _texts(docs).mapInArrow(run, "doc_id long, text_hash long, n_shingles long, node long")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with the same first column stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column(0)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


@dataclass(frozen=True)
class Parities:
    """The parities of many sets, one after the other; each has a power of two of 64-bit words."""
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def _folded(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Parities of `length` words: places that are equal but for their upper bits fall together."""
        out = self.words[self.starts[rows, None] + np.arange(length)]
        for at in range(length, int(self.lengths[rows].max()), length):
            longer = np.flatnonzero(self.lengths[rows] > at)
            out[longer] ^= self.words[self.starts[rows[longer], None] + np.arange(at, at + length)]
        return out

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """In how many places rows `a` and `b` differ, by the shorter parity of each pair."""
        length = np.minimum(self.lengths[a], self.lengths[b])
        out = np.zeros(len(a), np.int64)
        for n in np.unique(length).tolist():
            at = np.flatnonzero(length == n)
            out[at] = np.bitwise_count(self._folded(a[at], n) ^ self._folded(b[at], n)).sum(axis=1, dtype=np.int64)
        return out


def _near(a: np.ndarray, b: np.ndarray, size: np.ndarray, parity: Parities, link: Threshold) -> np.ndarray:
    """Which pairs of rows `a` and `b` may link, by their sizes and parities."""
    near = np.flatnonzero(100 * np.minimum(size[a], size[b]) >= link.percent * np.maximum(size[a], size[b]))
    a, b = a[near], b[near]
    return near[(100 + link.percent) * parity.apart(a, b) <= (100 - link.percent) * (size[a] + size[b])]


def _parities(column: pa.Array | pa.ChunkedArray) -> Parities:
    found = column.to_pylist()
    lengths = np.array([len(p) // 8 for p in found], np.int64)
    return Parities(np.frombuffer(b"".join(found), np.uint64), np.cumsum(lengths) - lengths, lengths)


def _first_pairs(shared: DataFrame, sets: DataFrame, link: Threshold) -> DataFrame:
    """Each node with the first of its key and with the one before it, where sizes and parities allow a link.

    This covers all pairs of keys with up to three nodes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, parity = (pa.chunked_array([batch.column(i), batch.column(i + 1)]) for i in (2, 4))
            row = np.arange(batch.num_rows)
            near = _near(row, row + batch.num_rows, size.to_numpy(), _parities(parity), link)
            yield batch.select(["a", "b"]).take(pa.array(near, pa.int64()))

    pairs = shared.select("node", F.explode(F.array("first", "before")).alias("other")).where("node <> other").select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    left, right = (sets.select(F.col("node").alias(c), F.col("n_shingles").alias(f"{c}_size"), F.col("parity").alias(f"{c}_parity"))
                   for c in "ab")
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", "a_size", "b_size", "a_parity", "b_parity").mapInArrow(run, "a long, b long")


def _candidates(shared: DataFrame, link: Threshold) -> DataFrame:
    """Pairs of nodes of different components with a common key whose sizes and parities allow a link.

    `shared` has the columns key, side, node, component, n_shingles, parity,
    sorted by key.  Where a key was dealt out in blocks, `side` tells the two
    blocks apart and only pairs across them are compared.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            key, side, node, component, size = (table.column(i).to_numpy() for i in range(5))
            parity = _parities(table.column(5))
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            found = [np.zeros((2, 0), np.int64)]
            for start, end in zip(starts.tolist(), np.append(starts[1:], len(key)).tolist()):
                across = side[start] != side[end - 1]
                for a in range(start, end - 1):
                    b = np.arange(a + 1, end)
                    b = b[(component[b] != component[a]) & ((side[b] != side[a]) | (not across))]
                    b = b[_near(np.full(len(b), a), b, size, parity, link)]
                    found.append(np.stack([np.full(len(b), node[a]), node[b]]))
            pairs = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return shared.mapInArrow(run, "a long, b long").distinct()


def _marked(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """`rows` with `likely`: true where `column` is among the numbers in `wanted`'s only column, and for a few others.

    Saves a following join from shuffling rows that it need not see.  The map of
    wanted numbers has a fixed size, so it can be broadcast; the more numbers it
    holds, the more other rows are marked.
    """
    place = F.pmod(F.col(column), F.lit(MAP_BITS))
    bits = (wanted.toDF(column).select(F.bitmap_bucket_number(place).alias("_part"), F.bitmap_bit_position(place).alias("_bit"))
            .repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    placed = rows.withColumns({"_part": F.bitmap_bucket_number(place), "_bit": F.bitmap_bit_position(place)})
    return placed.join(F.broadcast(bits), "_part", "left").select(*rows.columns, F.coalesce(F.expr(
        "shiftright(cast(conv(hex(substring(_bits, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int), "
        "cast(_bit % 8 as int)) & 1 = 1"), F.lit(False)).alias("likely"))


def _likely(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose `column` is among the wanted numbers, and a few others."""
    return _marked(rows, column, wanted).where("likely").drop("likely")


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, link: Threshold) -> DataFrame:
    """The pairs whose whole sets link.

    Only the texts of these pairs travel.  They are cut into shingles again
    where they meet: a text takes half the space of its set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(*(shingle_sets(batch.column(i), link.words) for i in (2, 3))):
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= link.percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wanted = _likely(nodes, "node", pairs.select(F.explode(F.array("a", "b"))))
    texts = stored(_first_texts(_likely(_texts(docs), "text_hash", wanted.select("text_hash")), wanted), "jaccard")
    left, right = (texts.select(F.col("node").alias(c), F.col("text").alias(f"of_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b").mapInArrow(run, "a long, b long")


def _first_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each node with the text of one of its documents."""
    key = ["doc_id", "text_hash"]
    texts, nodes = (rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1 << 63))) for rows in (texts, nodes))
    return texts.join(nodes.select(*key, "node"), key).dropDuplicates(key).select("node", "text")


def _keys(docs: DataFrame, sketches: DataFrame, nodes: DataFrame, link: Threshold) -> DataFrame:
    """The keys of each distinct set: (key, node).

    Texts that have no copies are keyed where they are read; only the others
    are shuffled, to find the one that stands for its set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                found = [(_node(s), segment_keys(s, link)) for s in shingle_sets(batch.column(0).slice(at, 200), link.words) if len(s)]
                if found:
                    nodes, keys = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(nodes, [len(k) for k in keys]))],
                        names=["key", "node"])

    copied = _likely(sketches.select("node", "text_hash").where("node is not null"), "node", nodes.where("copies > 1").select("node"))
    texts = _marked(_texts(docs), "text_hash", copied.select("text_hash"))
    first = texts.where("not likely").select("text").unionByName(_first_texts(texts.where("likely"), nodes).select("text"))
    return first.mapInArrow(run, "key long, node long")


def _sets(docs: DataFrame, nodes: DataFrame, link: Threshold) -> DataFrame:
    """The given nodes, and a few others, with the sizes and parities of their sets.

    Texts are measured where they are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                found = [s for s in shingle_sets(batch.column(0).slice(at, 500), link.words) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(s) for s in found], pa.int64()), pa.array([len(s) for s in found], pa.int64()),
                     pa.array([_parity(s) for s in found], pa.binary())],
                    names=["node", "n_shingles", "parity"])

    texts = _likely(_texts(docs), "text_hash", nodes.select("text_hash")).select("text")
    return texts.mapInArrow(run, "node long, n_shingles long, parity binary").dropDuplicates(["node"])


def _in_blocks(shared: DataFrame) -> DataFrame:
    """Deal the sets under each key out in blocks, so that each pair of blocks becomes a key of its own.

    Blocks follow the order of components, so a large component fills most of
    its blocks alone.  A set is copied only for the blocks that hold sets of
    other components, and not at all if its key has a single component.
    `n` is the number of the key's rows.
    """
    same = Window.partitionBy("key", "component")
    placed = shared.withColumn("_row", F.row_number().over(Window.partitionBy("key").orderBy("component", "node")) - 1)
    placed = placed.withColumns({"_start": F.min("_row").over(same), "_end": F.max("_row").over(same) + 1})

    def blocks(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<int>"))

    side, before, n_blocks = (F.expr(f"cast({x} as int)") for x in (
        f"_row div {BLOCK}", f"ceil(_start / {BLOCK})", f"ceil(n / {BLOCK})"))
    after = F.when(F.col("_end") < F.col("n"), F.greatest(before, F.expr(f"cast(_end div {BLOCK} as int)"))).otherwise(n_blocks)
    return (placed.withColumn("side", side)
            .withColumn("_other", F.explode(F.concat(blocks(F.lit(0), before), blocks(after, n_blocks))))
            .withColumn("key", F.xxhash64("key", F.least("side", "_other"), F.greatest("side", "_other")))
            .drop("_row", "_start", "_end", "_other"))


def _grouped(docs: DataFrame, link: Threshold) -> tuple[DataFrame, DataFrame]:
    """doc_id, text_hash, n_shingles and node (null: empty set) of every row, and the component of each node with links."""
    sketches = stored(_sketches(docs, link), "jaccard")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    nodes = stored(sketches.where("node is not null").groupBy("node").agg(first, F.count("*").alias("copies")).select(
        "node", "first.doc_id", "first.text_hash", "copies"), "jaccard")
    dealt = Window.partitionBy("key").orderBy(F.xxhash64("node", F.pmod("key", F.lit(ORDERS))))
    whole = dealt.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = stored(_keys(docs, sketches, nodes, link).withColumns({
        "n": F.count("*").over(whole), "first": F.first("node").over(whole),
        "before": F.coalesce(F.lag("node").over(dealt), "node")}).where("n > 1"), "jaccard")
    sets = stored(_sets(docs, nodes.join(shared.select("node").distinct(), "node", "left_semi"), link), "jaccard")

    tried = stored(_first_pairs(shared, sets, link), "jaccard")
    groups = connected_components(_verified(tried, docs, nodes, link))

    apart = shared.where("n > 3").select("key", "node", "n").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    rest = _in_blocks(apart).join(sets, "node").select("key", "side", "node", "component", "n_shingles", "parity")
    untried = stored(_candidates(rest.repartition("key").sortWithinPartitions("key", "side"), link).join(
        tried, ["a", "b"], "left_anti"), "jaccard")
    links = _verified(untried, docs, nodes, link).unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return sketches, connected_components(links)


def _with_components(members: DataFrame, groups: DataFrame) -> DataFrame:
    return members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the group of documents that links reach from it.

    Reads `doc_id` and `text`.  A document's set holds its distinct shingles
    of `words` words, A-Z in lower case; a shorter text is one shingle, and
    one without words has an empty set and no links.  Two documents link when
    their sets' Jaccard similarity is at least `percent` / 100.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the
    group.  Repeated rows each give a row; documents without an id take part
    but never name a group that has others.
    """
    members = _with_components(*_grouped(docs, Threshold(words, percent)))
    names = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one row of each group of linked documents, the one with the smallest id.

    Of repeated rows one stays.  Texts without words link with nothing and
    all stay.  Columns keep their names and values.
    """
    sketches, groups = _grouped(docs, Threshold(words, percent))
    groups = stored(groups, "jaccard")
    id_or_least = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    per_set = stored(sketches.where("node is not null").groupBy("node").agg(first, F.count("*").alias("copies")), "jaccard")
    stay = _with_components(per_set, groups).groupBy("component").agg(F.min("first").alias("first")).select("first.*").select(
        id_or_least, "text_hash", F.lit(True).alias("one"))
    empty = sketches.where("node is null").select(id_or_least, "text_hash", F.lit(False).alias("one")).distinct()

    several = per_set.where("copies > 1").select("node").unionByName(groups.select("node"))
    doubtful = _likely(sketches.where("node is not null").select("node", "text_hash"), "node", several).select("text_hash")
    rows = _marked(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), id_or_least,
                               F.xxhash64("text").alias("text_hash")), "text_hash", doubtful)
    key = ["id", "text_hash"]
    found = rows.where("likely").join(stay.unionByName(empty), key).withColumn(
        "place", F.row_number().over(Window.partitionBy(*key).orderBy(*key))).where("place = 1 or not one")
    return rows.where("not likely").select("row.*").union(found.select("row.*"))


def run_link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return link_documents(read_table(spark, tables_dir, "documents"), words=4, percent=85)

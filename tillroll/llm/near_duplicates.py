"""Near-duplicate documents by MinHash bands and odd sketches.

Documents are linked when their sets of five-word runs overlap by at least a
given Jaccard similarity. The steps are:

1. One pass over the texts gives each document its MinHash samples, hashed in
   bands, and an odd sketch: a bitmap in which each sample flips one bit, so
   that the bits in which two sketches differ tell how many samples differ.
2. Documents with equal sets are represented by the smallest id.
3. Representatives that share a band are candidates. Within each band value
   the sketches pick a maximum spanning forest, the fewest and most similar
   pairs that can connect the group; only these are compared on full sets.
4. Where a band value still spans several components, all pairs between them
   that much longer sketches do not rule out are compared on full sets, too.

Every reported link is therefore exact. With the default bands a pair at
exactly 75% shares no band with a probability of 5 in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.graph import components
from tillroll.llm.storage import saved
from tillroll.llm.words import mix, shingle_sets

WIDTH = 5
PERCENT = 75
BANDS, ROWS = 45, 5

# Members of one band value that a task compares with each other.
BLOCK = 2048


@dataclass(frozen=True)
class Sketch:
    """Size of an odd sketch: MinHash samples folded into it, and its bits.

    ``margin`` is how far below the asked similarity an estimate must lie to
    rule a pair out: four standard deviations or more.
    """

    samples: int
    bits: int
    margin: float

    def of(self, samples: np.ndarray) -> np.ndarray:
        """Parity bitmaps of rows of MinHash samples, as rows of bytes."""
        order = np.arange(self.samples, dtype=np.uint64) << np.uint64(32)
        at = (mix(samples.astype(np.uint64) + order) % np.uint64(self.bits)).astype(np.int64)
        at += np.arange(len(samples))[:, None] * self.bits
        flips = np.bincount(at.ravel(), minlength=len(samples) * self.bits) & 1
        return np.packbits(flips.astype(np.uint8).reshape(len(samples), self.bits), axis=1)

    def most_differing(self, percent: int) -> float:
        """Bits in which two sketches differ, as expected at ``margin`` below the similarity."""
        differing = 2 * self.samples * (1 - max(percent / 100 - self.margin, 0))
        return self.bits / 2 * (1 - (1 - 2 / self.bits) ** differing)


SHORT = Sketch(BANDS * ROWS, 1024, 0.17)
LONG = Sketch(1280, 8192, 0.055)

_SEEDS = mix(np.arange(1, LONG.samples + 1, dtype=np.uint64))
_FLIP, _TIMES = (_SEEDS >> np.uint64(32)).astype(np.uint32), _SEEDS.astype(np.uint32) | np.uint32(1)


def minhash(shingles: np.ndarray, samples: int) -> np.ndarray:
    """The smallest of a non-empty set's values under each of the hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    flip, times = _FLIP[:samples], _TIMES[:samples]
    parts = [((short[i : i + 1024] ^ flip) * times).min(axis=0) for i in range(0, len(short), 1024)]
    return np.minimum.reduce(parts)


def _band_hashes(samples: np.ndarray) -> np.ndarray:
    out = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(samples), 1))
    for row in range(ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + samples[:, row::ROWS])
    return out.view(np.int64)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


SIGNATURE = "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>, sketch binary"


def signatures(docs: DataFrame) -> DataFrame:
    """Per document of ``doc_id, text``: size and hashes of its shingle set, band hashes and odd sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(batch.num_rows, np.int64)
            sets = np.zeros((2, batch.num_rows), np.uint64)
            samples = np.zeros((batch.num_rows, SHORT.samples), np.uint32)
            for i, shingles in enumerate(shingle_sets(batch.column(1), WIDTH)):
                if len(shingles):
                    sizes[i] = len(shingles)
                    sets[:, i] = shingles.sum(), np.bitwise_xor.reduce(mix(shingles))
                    samples[i] = minhash(shingles, SHORT.samples)
            bands = pa.array(_band_hashes(samples).ravel())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes),
                    *(pa.array(x.view(np.int64)) for x in sets),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS), bands),
                    _binary(SHORT.of(samples)),
                ],
                names=["doc_id", "n_shingles", "set_1", "set_2", "bands", "sketch"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SIGNATURE)


def long_sketches(texts: DataFrame) -> DataFrame:
    """``doc_id, sketch`` with the longer sketch of each text that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A sketch takes more room than a short text, so few are held at once.
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                samples = [minhash(x, LONG.samples) for x in shingle_sets(rows.column(1), WIDTH)]
                sketches = _binary(LONG.of(np.stack(samples)))
                yield pa.RecordBatch.from_arrays([rows.column(0), sketches], names=["doc_id", "sketch"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, sketch binary")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            sets = zip(shingle_sets(batch.column(2), WIDTH), shingle_sets(batch.column(3), WIDTH))
            for i, (x, y) in enumerate(sets):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.select([0, 1]).filter(pa.array(keep))

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, with the groups' bounds; rows arrive sorted by the first two columns."""

    def bounds(table: pa.Table) -> np.ndarray:
        change = np.zeros(table.num_rows + 1, bool)
        change[[0, -1]] = True
        for k in (0, 1):
            x = table.column(k).to_numpy()
            change[1:-1] |= x[1:] != x[:-1]
        return np.flatnonzero(change)

    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([*rest, batch])
            at = bounds(table)
            if len(at) > 2:
                yield table.slice(0, int(at[-2])), at[:-1]
            rest = table.slice(int(at[-2])).to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, bounds(table)


_FAR = 1 << 30


def _differing(sketches: np.ndarray, sizes: np.ndarray, i: int, percent: int) -> np.ndarray:
    """Bits in which each sketch differs from the i-th; ``_FAR`` where the set sizes rule a link out."""
    bits = np.bitwise_count(sketches ^ sketches[i]).sum(axis=1, dtype=np.int64)
    far = 100 * np.minimum(sizes, sizes[i]) < percent * np.maximum(sizes, sizes[i])
    return np.where(far, _FAR, bits)


def spanning_forest(sketches: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of rows that connect all that may be linked, the most similar ones first chosen."""
    limit, n = SHORT.most_differing(percent), len(sizes)
    least, via, left = np.full(n, _FAR), np.zeros(n, np.int64), np.ones(n, bool)
    at, pairs = 0, []
    for _ in range(n - 1):
        left[at] = False
        bits = _differing(sketches, sizes, at, percent)
        closer = left & (bits < least)
        least[closer], via[closer] = bits[closer], at
        at = int(np.argmin(np.where(left, least, _FAR + 1)))
        if least[at] <= limit:
            pairs.append((int(via[at]), at))
    return pairs


def cross_pairs(
    sketches: np.ndarray, sizes: np.ndarray, component: np.ndarray, bands: np.ndarray, band: int, percent: int
) -> list[tuple[int, int]]:
    """All pairs of rows in different components that may be linked, by their long sketches.

    A pair that shares several band values is found at the first of them only.
    """
    limit, found = LONG.most_differing(percent), []
    for i in range(len(sizes) - 1):
        other = i + 1 + np.flatnonzero(component[i + 1 :] != component[i])
        if len(other):
            rows = np.append(other, i)
            bits = _differing(sketches[rows], sizes[rows], len(other), percent)[:-1]
            other = other[bits <= limit]
            first = (bands[other] == bands[i]).argmax(axis=1)
            found += [(i, int(j)) for j in other[bands[i][first] == band]]
    return found


def _chosen(members: DataFrame, choose: Callable) -> DataFrame:
    """Distinct pairs that ``choose`` picks within each band value and block of ``members``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in _groups(batches):
            band, ids, sizes, component = (table.column(k).to_numpy() for k in (0, 2, 3, 4))
            sketches = np.frombuffer(b"".join(table.column(5).to_pylist()), np.uint64).reshape(len(ids), -1)
            bands = table.column(6).combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            found = []
            for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
                if hi - lo > 1:
                    rows = slice(lo, hi)
                    pairs = choose(sketches[rows], sizes[rows], component[rows], bands[rows], band[lo])
                    found += [(lo + i, lo + j) for i, j in pairs]
            ends = np.sort(ids[np.array(found, np.int64).reshape(-1, 2)], axis=1)
            ends = np.unique(ends, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    rows = members.select("band", "block", "doc_id", "n_shingles", "component", "sketch", "bands")
    dealt = rows.repartition("band", "block").sortWithinPartitions("band", "block")
    return dealt.mapInArrow(run, "a long, b long").where("a != b").distinct()


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Classes of near-duplicates among ``doc_id, text``.

    Returns ``doc_id, n_shingles, component_id, kept`` per row: the size of the
    document's set of five-word runs (of A-Z lower-cased words; a shorter text
    counts as one run), the smallest id reachable over links, and whether that
    is the document itself. A null or wordless text has no set and links with
    nothing. Rows that repeat a doc_id are one document: they share its class.
    A null doc_id gets a null class and is kept.
    """
    signed = saved(signatures(docs), "signatures")
    known = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")

    # Equal sets: the smallest id stands for all.
    same = known.groupBy("set_1", "set_2", "n_shingles").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("_last"))
    copies = saved(same.where("first_id != _last").drop("_last"), "copies")
    standing = signed.join(copies, ["set_1", "set_2", "n_shingles"], "left").withColumn(
        "first_id", F.coalesce("first_id", "doc_id")
    )

    # Band values with several representatives.
    banded = standing.where("n_shingles > 0 AND first_id = doc_id").select(F.explode("bands").alias("band"), "doc_id")
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("_a"), F.max("doc_id").alias("_b"))
    shared = saved(shared.where("_a != _b").select("band", "n"), "bands")
    member_ids = saved(banded.join(shared, "band"), "members")
    members = member_ids.join(known.select("doc_id", "n_shingles", "sketch"), "doc_id")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(member_ids, "doc_id", "left_semi")
    texts = saved(texts, "texts")

    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("doc_id", "band"), blocks)
    near = members.select("*", own.alias("block"), F.lit(0).cast("long").alias("component"), F.array().cast("array<long>").alias("bands"))
    tried = saved(_chosen(near, lambda sketches, sizes, *_: spanning_forest(sketches, sizes, percent)), "pairs")
    links = saved(confirmed(tried, texts, percent), "links")

    # What is left: pairs between different components that share a band value.
    found = saved(components(links).withColumnRenamed("id", "doc_id"), "components")
    placed = member_ids.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    split = placed.where("n > 2").groupBy("band").agg(F.min("component").alias("_a"), F.max("component").alias("_b"))
    split = saved(split.where("_a != _b").select("band"), "split")
    placed = saved(placed.join(split, "band"), "placed")
    sketches = long_sketches(texts.join(placed, "doc_id", "left_semi"))
    placed = placed.join(known.select("doc_id", "n_shingles", "bands"), "doc_id").join(sketches, "doc_id")
    # Two blocks meet in the task numbered for the pair, smaller block first.
    meets = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other)
    )
    placed = placed.withColumn("block", F.explode(meets))
    open_pairs = _chosen(placed, lambda *group: cross_pairs(*group, percent)).join(tried, ["a", "b"], "left_anti")
    more = saved(confirmed(saved(open_pairs, "pairs"), texts, percent), "links")
    if not more.isEmpty():
        found = saved(components(links.unionByName(more)).withColumnRenamed("id", "doc_id"), "components")

    classes = found.withColumnRenamed("doc_id", "first_id")
    component = F.coalesce("component", "first_id")
    return standing.join(classes, "first_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that stand for their class of near-duplicates, with all their columns.

    Rows without a doc_id or without words are kept.
    """
    classes = near_duplicates(docs, percent).where("NOT kept").select("doc_id").distinct()
    dropped = saved(classes, "dropped")
    return docs.join(dropped, "doc_id", "left_anti")


def near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is the weighted set of its five-word shingles, weighted by how
often each occurs.  Every unit of weight of a shingle is a strip of the plane
into which a Poisson stream of darts is thrown.  The darts come from a hash of
the shingle alone, so equal shingles get equal darts in every document.  A
dart has an arrival time and belongs to one of the signature's coordinates;
the earliest dart per coordinate is kept.  Two documents agree at a coordinate
with a probability equal to their weighted Jaccard similarity.  A heavy
document needs only the first few arrivals of each strip, so a signature costs
about one hash per shingle plus a fixed number of darts.

Signatures are cut into bands, and documents that share a band are candidates.
Inside a band's group, documents are compared with one elected leader rather
than with each other, and each comparison is checked on the full shingle sets.
Leaders differ between bands and rounds; rounds go on while many texts stay apart
and many links are found.  The groups that still hold several components are then
finished by an exact join: two similar texts always share one of their rarest
shingles, so texts are compared where they share such a one, which no common
template or passage is.  Here, too, they meet a leader first.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import WORD, saved
from cohortlens.llm.graph import components, merged

WORDS = re.compile(WORD)
SHINGLE_WORDS = 5
COORDINATES = 126
BAND_ROWS = 6
DOCS_AT_ONCE = 64
ORDERS = 8  # in which band groups elect their leaders
MOST_PER_LINK = 20  # turns end when they find fewer links than one per so many comparisons
FEW_OPEN = 200  # open pairs per text and band group that the exact join takes on without a further turn
BROADCAST_ROWS = 1_000_000  # of about 60 bytes; longer lists of documents are joined by a shuffle
RARITY_CELLS = 1 << 18  # shingles are counted in so many cells to tell rare from common ones


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_units(text: str | None) -> np.ndarray:
    """One 64-bit value per unit of weight: the n-th occurrence of a shingle
    in a document has a value of its own, so the overlap of two documents'
    values is the overlap of their weights.  Texts under five words are one
    shingle; texts without a word have none."""
    words = WORDS.findall(text or "")
    if not words:
        return np.zeros(0, np.uint64)
    codes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    shingles = np.zeros(n, np.uint64)
    for k in range(width):
        shingles = mix(shingles + codes[k:n + k] + np.uint64(k + 1))
    shingles.sort()
    first = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
    occurrence = np.arange(n) - np.repeat(first, np.diff(np.r_[first, n]))
    return mix(shingles + occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def signatures(sets: list[np.ndarray], coordinates: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each coordinate, one row per non-empty set."""
    out = np.zeros((len(sets), coordinates), np.uint64)
    darts = coordinates * (np.log(coordinates) + 2)  # leaves few coordinates without a dart
    todo = np.arange(len(sets))
    while len(todo):
        sizes = np.array([len(sets[i]) for i in todo])
        unit = np.concatenate([sets[i] for i in todo])
        owner = np.repeat(np.arange(len(todo)), sizes)
        horizon = (darts / sizes)[owner]
        arrival = np.zeros(len(unit))
        slots, times, ids = [], [], []
        while len(unit):
            unit = mix(unit + np.uint64(0x9E3779B97F4A7C15))  # the strip's next dart
            arrival = arrival - np.log(((unit >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
            keep = arrival < horizon
            unit, arrival, owner, horizon = unit[keep], arrival[keep], owner[keep], horizon[keep]
            dart = mix(unit)
            slots.append(owner * coordinates + (dart % np.uint64(coordinates)).astype(np.int64))
            times.append(arrival)
            ids.append(dart)
        slot, time, dart = map(np.concatenate, (slots, times, ids))
        earliest = np.full(len(todo) * coordinates, np.inf)
        np.minimum.at(earliest, slot, time)
        winner = time == earliest[slot]
        rows = np.zeros(len(todo) * coordinates, np.uint64)
        rows[slot[winner]] = dart[winner]
        out[todo] = rows.reshape(len(todo), coordinates)
        todo = todo[np.isinf(earliest.reshape(len(todo), coordinates)).any(1)]
        darts *= 2  # throw further for documents with an empty coordinate
    return out


def bands(text: Column) -> Column:
    """One hash per band of the signature (NULL for texts without a word).
    The hash covers the band's position, so it names the band as well."""

    @F.arrow_udf("array<bigint>")
    def hashed(texts: pa.Array) -> pa.Array:
        out: list[np.ndarray | None] = []
        place = np.arange(COORDINATES // BAND_ROWS, dtype=np.uint64)
        for at in range(0, len(texts), DOCS_AT_ONCE):
            sets = [shingle_units(t.as_py()) for t in texts.slice(at, DOCS_AT_ONCE)]
            found = signatures([s for s in sets if len(s)]).reshape(-1, len(place), BAND_ROWS)
            joined = np.tile(mix(place + np.uint64(1)), (len(found), 1))
            for k in range(BAND_ROWS):
                joined = mix(joined + found[:, :, k] + np.uint64(k + 1))
            rows = iter(joined.view(np.int64))
            out += [next(rows) if len(s) else None for s in sets]
        return pa.array(out, pa.list_(pa.int64()))

    return hashed(text)


def shingle_set(text: Column) -> Column:
    """The units of a text's shingles, folded to 32 bits to halve what moves.
    Two sets of n and m units then seem to share n * m / 2**32 units too many:
    less than one for texts under 65,000 words, 0.02% of a million words."""

    @F.arrow_udf("array<int>")
    def units(texts: pa.Array) -> pa.Array:
        return pa.array([(shingle_units(t.as_py()) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                         for t in texts], pa.list_(pa.int32()))

    return units(text)


def _least_shared(n: Column, m: Column, threshold: float) -> Column:
    """shared / (n + m - shared) >= threshold, solved for the number of shared
    units."""
    return (n + m) * (threshold / (1 + threshold)) - 1e-6


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of text numbers whose weighted Jaccard similarity reaches
    the threshold, by their full shingle sets (node, units)."""
    # comparing is the work here, not reading: spread small pair tables as well
    spread = pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b")
    both = (spread.join(sets.select(F.col("node").alias("a"), F.col("units").alias("_x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("units").alias("_y")), "b"))
    n, m = F.size("_x"), F.size("_y")
    enough = _least_shared(n, m, threshold)
    return both.where((F.least(n, m) >= enough) & (F.size(F.array_intersect("_x", "_y")) >= enough)).select("a", "b")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, class_id, class_size): documents linked by chains of near
    duplicates share a class, named by its least doc_id.

    Equal texts count as one text throughout, so copies cost one comparison
    at most.  Texts without a word (NULL, empty, white space) are classes of
    their own.  Rows that repeat an id each get a row; one row is returned per
    row of ``docs``, whose other columns are ignored."""
    key = F.unhex(F.md5("text"))
    signed = saved(docs.select("doc_id", key.alias("key"), bands(F.col("text")).alias("bands")), "signatures")
    # every different text gets a number, which the written file makes lasting
    texts = saved(signed.where("bands is not null").groupBy("key")
                  .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
                  .withColumn("node", F.monotonically_increasing_id()), "texts")
    banded = texts.select("node", F.explode("bands").alias("band"))
    groups = banded.groupBy("band").agg(F.min_by("node", _order(0)).alias("leader"), F.count(F.lit(1)).alias("_n"))
    grouped = saved(banded.join(groups.where("_n > 1").drop("_n"), "band"), "bands")
    # only texts that share a band go on as shingle sets
    met = saved(texts.join(grouped.select("node").distinct(), "node", "left_semi").select("doc_id", "key", "node"), "met")
    met = F.broadcast(met) if met.count() <= BROADCAST_ROWS else met
    sets = saved(docs.select("doc_id", "text", key.alias("key")).join(met, ["doc_id", "key"])
                 .select("node", shingle_set(F.col("text")).alias("units")).dropDuplicates(["node"]), "shingles")
    # first each text meets the leaders of its groups; most near copies are joined by that
    pairs = grouped.where("leader != node").select(F.greatest("node", "leader").alias("a"),
                                                   F.least("node", "leader").alias("b")).distinct()
    roots = saved(components(_verified(pairs, sets, threshold)), "near-roots")
    grouped = _unsettled(grouped.join(sets.select("node", F.size("units").alias("size")), "node"), roots)
    turn, many = 0, True
    while many and _many_open(grouped):
        turn += 1
        pairs = saved(_leader_pairs(grouped, turn, threshold), "near-pairs")
        found = saved(_verified(pairs, sets, threshold), "near-links")
        n_found = found.count()
        many = n_found * MOST_PER_LINK > pairs.count()  # the exact join finds the last few for less
        if n_found:
            roots = saved(merged(roots, found), "near-roots")
            grouped = _unsettled(grouped, roots)
    rare = _rare_groups(grouped, sets, threshold)
    # leaders again join what has many links, so the exact join meets few pairs
    found = saved(_verified(_leader_pairs(rare, 0, threshold), sets, threshold), "near-links")
    if not found.isEmpty():
        roots = saved(merged(roots, found), "near-roots")
        rare = _unsettled(rare, roots)
    found = saved(_verified(_rare_pairs(rare, threshold), sets, threshold), "near-links")
    if not found.isEmpty():
        roots = saved(merged(roots, found), "near-roots")
    named = (texts.select("key", "node", "doc_id", "copies").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    classes = named.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size"))
    named = named.join(classes, "root").select("key", "class_id", "class_size")
    return (signed.where("bands is not null").select("doc_id", "key").join(named, "key")
            .select("doc_id", "class_id", "class_size")
            .union(signed.where("bands is null").select("doc_id", "doc_id", F.lit(1).cast("bigint"))))


def _unsettled(grouped: DataFrame, roots: DataFrame) -> DataFrame:
    """The groups (node, band, size, root and what else they have) that hold
    several components; the others are settled for good."""
    rooted = (grouped.drop("leader", "root").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    unsettled = rooted.groupBy("band").agg((F.min("root") < F.max("root")).alias("_open")).where("_open")
    return saved(rooted.join(unsettled, "band", "left_semi"), "bands")


def _order(turn: int) -> Column:
    """The place of a text (node, band) in the order by which a band group elects
    its leader.  Bands share a few orders: a text so meets several leaders, and
    near copies, which share many bands, mostly meet the same ones."""
    return F.xxhash64("node", F.pmod("band", F.lit(ORDERS)), F.lit(turn))


def _components_of_groups(grouped: DataFrame) -> DataFrame:
    """Of each band group (node, band, root): its size, and its largest
    component with the size of that."""
    return (grouped.groupBy("band", "root").agg(F.count(F.lit(1)).alias("_n")).groupBy("band")
            .agg(F.sum("_n").alias("n"), F.max("_n").alias("n_largest"), F.max_by("root", F.struct("_n", "root")).alias("largest")))


def _many_open(grouped: DataFrame) -> bool:
    """Whether the texts outside the largest components of their groups make
    too many pairs with the others for the exact join."""
    pairs, rows = _components_of_groups(grouped).agg(F.sum((F.col("n") - F.col("n_largest")) * F.col("n")), F.sum("n")).first()
    return (pairs or 0) > FEW_OPEN * (rows or 0)


def _leader_pairs(grouped: DataFrame, turn: int, threshold: float) -> DataFrame:
    """Texts outside the largest component of a band group (node, band, size,
    root) with the group's leader inside it, where the sizes allow a link.  A
    text meets one leader per band at most, however large its groups are."""
    grouped = grouped.join(_components_of_groups(grouped).select("band", "largest"), "band")
    leaders = (grouped.where("root = largest").groupBy("band")
               .agg(F.min_by("node", _order(turn)).alias("_leader"), F.min_by("size", _order(turn)).alias("_size")))
    size, other = F.col("size"), F.col("_size")
    return (grouped.where("root != largest").join(leaders, "band")
            .where(F.least(size, other) >= _least_shared(size, other, threshold))
            .select(F.greatest("node", "_leader").alias("a"), F.least("node", "_leader").alias("b")).distinct())


def rarest_units(units: Column, seen: np.ndarray, threshold: float) -> Column:
    """The units of a set of which a similar set must share one, as (unit,
    left): rare ones first by the counts ``seen``, and how many units are left
    from there on.

    A similar set shares at least ``threshold`` of the units.  In one order for
    all sets, the first shared unit therefore comes before the rest runs out,
    and no more than the rest of either set can be shared."""

    @F.arrow_udf("array<struct<unit:int,left:int>>")
    def rarest(sets: pa.Array) -> pa.Array:
        found, ends = [], [0]
        for one in sets:
            own = one.values.to_numpy()
            own = own[np.lexsort((own, seen[own & (RARITY_CELLS - 1)]))]
            left = np.arange(len(own), 0, -1, dtype=np.int32)
            keep = left >= threshold * len(own) - 1e-3
            found.append((own[keep], left[keep]))
            ends.append(ends[-1] + int(keep.sum()))
        unit, left = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int32)]) for i in (0, 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(unit), pa.array(left)], names=["unit", "left"]))

    return rarest(units)


def _rare_groups(grouped: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The texts of unsettled band groups (node, band, root) grouped anew by the
    rare shingles of which similar texts share one: node, root, size, the
    shingle as ``band``, ``left`` as in ``rarest_units``, and ``first``."""
    texts = saved(grouped.select("node", "root").distinct().join(sets, "node"), "unsettled")
    cell = F.col("unit").bitwiseAND(F.lit(RARITY_CELLS - 1))
    counts = texts.select(F.explode("units").alias("unit")).groupBy(cell.alias("cell")).count().toArrow()
    seen = np.zeros(RARITY_CELLS, np.int64)
    seen[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    size = F.col("size")
    keys = texts.select("node", "root", F.size("units").alias("size"),
                        F.inline(rarest_units(F.col("units"), seen, threshold))).withColumnRenamed("unit", "band")
    # the smaller of two similar texts shares more of its units, so fewer of its rare ones need a look
    return saved(keys.withColumn("first", F.col("left") >= _least_shared(size, size, threshold)), "rare-shingles")


def _rare_pairs(rare: DataFrame, threshold: float) -> DataFrame:
    """Every pair of texts that share a rare shingle (``_rare_groups``), can
    reach the threshold and would join two components."""
    # of two components, one is not the largest that has the shingle: its texts look for the others
    largest = _components_of_groups(rare).where("n > n_largest").select("band", "largest")
    keys = saved(rare.join(largest, "band").withColumn("seeks", F.col("root") != F.col("largest"))
                 .drop("largest"), "rare-shingles")

    def met(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        larger = larger.select(*[F.col(c).alias(f"_{c}") for c in ("band", "node", "root", "size", "left")])
        return smaller.join(larger, (F.col("band") == F.col("_band")) & (F.col("root") != F.col("_root"))
                            & (F.col("size") <= F.col("_size"))
                            & (F.least("left", "_left") >= _least_shared(F.col("size"), F.col("_size"), threshold))
                            ).select(F.greatest("node", "_node").alias("a"), F.least("node", "_node").alias("b"))

    return (met(keys.where("first AND seeks"), keys)
            .union(met(keys.where("first AND NOT seeks"), keys.where("seeks"))).distinct())


def one_per_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without near duplicates: the row with the least id of each
    class stays (one row if that id repeats with the same text).  Rows without an
    id belong to no class; one of each text stays."""
    classes = near_duplicate_classes(docs.where("doc_id IS NOT NULL"), threshold)
    kept = classes.where("doc_id = class_id").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .unionByName(docs.where("doc_id IS NULL").dropDuplicates(["text"])))

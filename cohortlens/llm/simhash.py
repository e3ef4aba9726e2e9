"""SimHash fingerprints and search within a Hamming radius.

Each word of a text votes with its 64-bit hash: for a bit that is set, the
word's weight counts for the bit, else against it.  The bits that win form the
fingerprint, so texts that share most of their words differ in few bits.
Longer words are rarer and weigh more (1 to 8).

The search splits fingerprints into radius + 2 blocks.  Two fingerprints
within the radius differ in at most ``radius`` blocks, so they agree in at
least two; one table per pair of blocks, with these moved to the front as its
key, therefore finds every match by an equality join.

Everything runs in DataFrame functions.  A NULL text counts as empty, and a
text without words has the fingerprint zero.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.common import saved
from cohortlens.operators.ranks import quantile_bucket

BITS = 64
SPACES = r"[\x20\x09-\x0D]+"
# two 32-bit counters share a long; weights are small enough for any string
LANES = 0x0000000100000001


def fingerprints(texts: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``keys`` and, per text column, its fingerprint as a bigint under the
    column's name.  ``keys`` must identify a row.

    A row's words are counted where the row is, so only the finished votes
    of each row can move."""
    one_text = F.array(*[F.struct(F.lit(i).alias("which"), F.col(c).alias("text")) for i, c in enumerate(columns)])
    words = (texts.select(*keys, F.explode(one_text).alias("_t"))
             .select(*keys, F.col("_t.which").alias("_which"), F.explode(F.split("_t.text", SPACES)).alias("_word")))
    weight = F.when(F.col("_word") == "", 0).otherwise(F.greatest(F.lit(1), F.least(F.length("_word") - 2, F.lit(8))))
    votes = words.select(*keys, "_which", F.xxhash64("_word").alias("_hash"), weight.cast("bigint").alias("_weight"))
    counted = votes.groupBy(*keys, "_which").agg(
        F.sum("_weight").alias("_all"),
        *[F.sum(F.shiftrightunsigned("_hash", j).bitwiseAND(F.lit(LANES)) * F.col("_weight")).alias(f"_v{j}")
          for j in range(BITS // 2)])
    bits = F.lit(0).cast("bigint")
    for j in range(BITS // 2):
        low, high = F.col(f"_v{j}").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(f"_v{j}", 32)
        for bit, yes in ((j, low), (j + BITS // 2, high)):
            mask = (1 << bit) - (1 << BITS if bit == BITS - 1 else 0)
            bits = bits.bitwiseOR(F.when(2 * yes > F.col("_all"), F.lit(mask).cast("bigint")).otherwise(F.lit(0)))
    marked = counted.select(*keys, "_which", bits.alias("_bits"))
    return marked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_which") == i, F.col("_bits"))).alias(c) for i, c in enumerate(columns)])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def as_hex(bits: Column) -> Column:
    return F.lower(F.lpad(F.hex(bits), BITS // 4, "0"))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """(query, fingerprint, distance): every fingerprint of ``prints`` within
    ``radius`` bits of one in ``queries`` (both: one bigint column
    ``fingerprint``).  Equal fingerprints are searched and reported once."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    tables = F.array(*[F.struct(F.lit(i).alias("table"),
                                F.col("fingerprint").bitwiseAND(F.lit(m - (1 << BITS) if m >> 63 else m)).alias("key"))
                       for i, m in enumerate(masks)])

    def spread(df: DataFrame, name: str) -> DataFrame:
        return (df.select("fingerprint").where("fingerprint is not null").distinct()
                .select(F.col("fingerprint").alias(name), F.explode(tables).alias("_t")).select(name, "_t.*"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return (spread(queries, "query").join(spread(prints, "fingerprint"), ["table", "key"])
            .select("query", "fingerprint", distance.alias("distance")).where(F.col("distance") <= radius).distinct())


def with_next(docs: DataFrame) -> DataFrame:
    """Each row (doc_id, text) with the text of the next one by doc_id
    (``next_text``; after the last row comes the first), its ``place`` and the
    next row's place.

    Ids are cut into ranges, and a copy of each range's first row closes the
    range before it, so the order is found range by range in parallel.  Rows
    that repeat an id follow each other by text."""
    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("range", quantile_bucket(rows, "doc_id", n_ranges))
    # one row per range
    firsts = rows.groupBy("range").agg(F.min("doc_id").alias("doc_id"))
    order = Window.orderBy("range")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    closes = F.coalesce(F.lag("range").over(order), F.last("range").over(everything)).alias("closes")
    closing = (rows.drop("range").join(F.broadcast(firsts.select("doc_id", "range", closes)), "doc_id")
               .groupBy("doc_id", "range", "closes").agg(F.min("text").alias("text")))
    place = lambda part, row: F.shiftleft(part.cast("bigint"), 33) + row
    all_rows = (rows.select("range", F.lit(None).cast("int").alias("opens"), "doc_id", "text")
                .union(closing.select("closes", "range", "doc_id", "text")))
    inside = Window.partitionBy("range").orderBy(F.col("opens").isNotNull(), "doc_id", "text")
    number = F.row_number().over(inside)
    opened = F.lead("opens").over(inside)
    return (all_rows.select(
        "range", "opens", "doc_id", "text", F.lead("text").over(inside).alias("next_text"),
        place(F.col("range"), number).alias("place"),
        F.when(opened.isNotNull(), place(opened, F.lit(1))).otherwise(place(F.col("range"), number + 1))
        .alias("next_place")).where("opens is null").drop("opens"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How a fingerprint follows an edit: each text is compared with a version
    whose last half is replaced by the start of the next document, and with
    that next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next; one row per row of ``docs``."""
    rows = with_next(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring("next_text", F.lit(1), half))
    versions = (rows.select("range", "place", "next_place", "doc_id", F.length("text").cast("bigint").alias("n_chars"),
                            F.col("text").alias("own"), edited.alias("edited"))
                .withColumn("edited_sha256", F.sha2("edited", 256)))
    keys = ["range", "place", "next_place", "doc_id", "n_chars", "edited_sha256"]
    marked = saved(fingerprints(versions, keys, ["own", "edited"]), "fingerprints")
    following = marked.select(F.col("place").alias("next_place"), F.col("own").alias("_next"))
    return marked.join(following, "next_place").select(
        "doc_id", "n_chars", "edited_sha256", as_hex(F.col("own")).alias("fingerprint"),
        as_hex(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("_next")).alias("near_next"))

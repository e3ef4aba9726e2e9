"""Mine phrases whose words stand together more often than chance says.

Texts are split at punctuation into pieces and pieces into words.  The
relation of word occurrences (piece, position, phrase) is written sorted and
bucketed by piece.  Each round merge-joins the relation with itself at adjacent
positions, so two phrases that overlap in all but one word give the next longer
one.  Groups are counted, rare ones go, and a semi-join with the frequent ones
leaves the relation of the next round.

Only phrases whose parts are frequent are ever built.  Buckets are hashed by
piece, so merging shuffles nothing, and counts are summed inside each task
before they move.  The table of frequent groups is broadcast if Spark finds its
files below 64 MB, and joined by a shuffle otherwise.

A NULL text has no words, and a NULL language is a language of its own, ``und``.
Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.common import saved, session_setting, working_database

PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
TO_LINES = bytes.maketrans(PIECE_ENDS, b"\n" * len(PIECE_ENDS))
LEAST_COUNT = 100
LONGEST = 5
ABSORBED_PERCENT = 100
MOST_BROADCAST = "64MB"
MOST_HELD = 100_000  # distinct words or pieces that a Python worker gathers before it sends them on


def pieces_of(text: bytes) -> list[list[bytes]]:
    """The words of each piece of a UTF-8 text, with A-Z lower-cased."""
    return [words for piece in text.lower().translate(TO_LINES).split(b"\n") if (words := piece.split())]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    for lang, text in zip(batch.column("lang"), batch.column("text").cast(pa.binary())):
        yield lang.as_py(), text.as_py() or b""


def _counted(lang: str, counts: Counter) -> pa.RecordBatch:
    return pa.record_batch({"lang": pa.repeat(lang, len(counts)),
                            "phrase": pa.array(list(counts), pa.binary()).cast(pa.string()),
                            "f": pa.array(counts.values(), pa.int64())})


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = {}
        for lang, text in _texts(batch):
            seen = counts.setdefault(lang, Counter())
            for words in pieces_of(text):
                seen.update(words)
            if len(seen) >= MOST_HELD:
                yield _counted(lang, counts.pop(lang))
        for lang, seen in counts.items():
            yield _counted(lang, seen)


def _plain_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def taken() -> pa.RecordBatch:
        return pa.record_batch({"lang": pa.array(langs, pa.string()),
                                "words": pa.array(pieces, pa.binary()).cast(pa.string())})

    for batch in batches:
        langs, pieces = [], []
        for lang, text in _texts(batch):
            found = [b" ".join(words) for words in pieces_of(text)]
            pieces += found
            langs += [lang] * len(found)
            if len(pieces) >= MOST_HELD:
                yield taken()
                langs, pieces = [], []
        yield taken()


def _written(relation: DataFrame, table: str) -> DataFrame:
    """``relation``, which is sorted by piece and position, written in buckets of
    whole pieces."""
    spark = relation.sparkSession
    relation.write.bucketBy(_buckets(spark), "piece").saveAsTable(table)
    return spark.table(table)


def _buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _numbered(phrases: DataFrame, label: str) -> DataFrame:
    """``phrases`` of one length with a number each that no phrase of another
    length has, written so that the numbers stay."""
    return saved(phrases.withColumn("id", F.monotonically_increasing_id() * 100 + F.col("n_words")), label)


def _adjacent(occurrences: DataFrame) -> DataFrame:
    """(piece, pos, left, right): occurrences followed by one a word later."""
    first = occurrences.select("piece", "pos", F.col("id").alias("left"), (F.col("pos") + 1).alias("_next"))
    second = occurrences.select(F.col("piece").alias("_piece"), F.col("pos").alias("_pos"),
                                F.col("id").alias("right"))
    met = first.hint("merge").join(second, (F.col("piece") == F.col("_piece")) & (F.col("_next") == F.col("_pos")))
    return met.select("piece", "pos", "left", "right")


def frequent_phrases(docs: DataFrame, least_count: int = LEAST_COUNT,
                     longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words that occur ``least_count`` times in a
    language, and the number of words per language.

    The first table has lang, n_words, phrase, f, id, and the ids ``left`` and
    ``right`` of the phrase without its last and without its first word."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = saved(texts.mapInArrow(_word_counts, "lang string, phrase string, f bigint")
                   .groupBy("lang", "phrase").agg(F.sum("f").alias("f")), "word-counts")
    sizes = counts.groupBy("lang").agg(F.sum("f").alias("n"))
    none = F.lit(None).cast("bigint")
    level = _numbered(counts.where(F.col("f") >= least_count).select(
        "lang", F.lit(1).alias("n_words"), "phrase", F.col("phrase").alias("_last"), "f",
        none.alias("left"), none.alias("right")), "phrases")
    found = level
    with (working_database(spark, "phrase_occurrences") as database,
          session_setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"),
          session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", MOST_BROADCAST)):
        pieces = texts.mapInArrow(_plain_pieces, "lang string, words string")
        words = (pieces.withColumn("piece", F.monotonically_increasing_id())
                 .repartition(_buckets(spark), "piece").sortWithinPartitions("piece")
                 .select("piece", "lang", F.posexplode(F.split("words", " ")).alias("pos", "phrase")))
        occurrences = _written(words.join(level.select("lang", "phrase", "id"), ["lang", "phrase"])
                               .select("piece", "pos", "id"), f"{database}.words_1")
        for n_words in range(2, longest + 1):
            pairs = _written(_adjacent(occurrences), f"{database}.pairs_{n_words}")
            spark.sql(f"DROP TABLE {database}.words_{n_words - 1}")
            frequent = pairs.groupBy("left", "right").agg(F.count(F.lit(1)).alias("f")).where(
                F.col("f") >= least_count)
            starts = level.select("lang", F.col("phrase").alias("_start"), F.col("id").alias("left"))
            ends = level.select(F.col("id").alias("right"), "_last")
            level = _numbered(frequent.join(starts, "left").join(ends, "right").select(
                "lang", F.lit(n_words).alias("n_words"), F.concat_ws(" ", "_start", "_last").alias("phrase"),
                "_last", "f", "left", "right"), "phrases")
            found = found.union(level)
            occurrences = _written(pairs.join(level.select("left", "right", "id"), ["left", "right"]).select(
                "piece", "pos", "id"), f"{database}.words_{n_words}")
            spark.sql(f"DROP TABLE {database}.pairs_{n_words}")
    return found.drop("_last"), sizes


def weakest_cuts(phrases: DataFrame, sizes: DataFrame) -> DataFrame:
    """Phrases of two words and more with the cut whose parts explain them best:
    ``l`` and ``r`` (how often the parts occur) and ``score``, 1000 times how
    much more often than by chance they meet, rounded down.  Ties go to the
    earliest cut.  Decimals keep the products exact."""
    words = F.split("phrase", " ")
    cuts = phrases.where("n_words > 1").select(
        "*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("_cut")).select(
        "*", F.concat_ws(" ", F.slice(words, F.lit(1), F.col("_cut"))).alias("_first"),
        F.concat_ws(" ", F.slice(words, F.col("_cut") + 1, F.col("n_words"))).alias("_rest"))
    part = lambda name, f: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    met = cuts.join(part("_first", "l"), ["lang", "_first"]).join(part("_rest", "r"), ["lang", "_rest"]).join(
        sizes, "lang")
    score = F.expr("(1000 * cast(f AS decimal(18)) * cast(n AS decimal(18)))"
                   " div (cast(l AS decimal(18)) * cast(r AS decimal(18)))")
    return (met.groupBy("lang", "phrase", "id", "f", "n")
            .agg(F.min(F.struct(score.alias("score"), "_cut", "l", "r")).alias("_weakest"))
            .select("lang", "phrase", "id", "f", "n", "_weakest.score", "_weakest.l", "_weakest.r"))


def absorbed(phrases: DataFrame, percent: int = ABSORBED_PERCENT) -> DataFrame:
    """Ids of phrases that a longer one holds in ``percent`` of their
    occurrences.  Some phrase one word longer then does so too."""
    inside = phrases.where("n_words > 1").select(
        F.explode(F.array("left", "right")).alias("id"), F.col("f").alias("_longer"))
    return (phrases.select("id", "f").join(inside.groupBy("id").agg(F.max("_longer").alias("_longer")), "id")
            .where(100 * F.col("_longer") >= percent * F.col("f")).select("id"))


def collocations(docs: DataFrame, top: int = 2000, least_count: int = LEAST_COUNT, longest: int = LONGEST,
                 percent: int = ABSORBED_PERCENT) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a (its count),
    l, r, n (words of the language) and score."""
    phrases, sizes = frequent_phrases(docs, least_count, longest)
    kept = weakest_cuts(phrases, sizes).join(absorbed(phrases, percent), "id", "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("f").alias("a"),
                    "l", "r", "n", "score"))

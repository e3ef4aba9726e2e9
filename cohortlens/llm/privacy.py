"""Find and sanitise personal data, with terms that give it away.

Direct identifiers (e-mail and IP addresses, card and phone numbers) are found
by pattern and check digit.  Removing them is not enough where a word next to
them says the same: a name that stands beside one phone number, and hardly
anywhere else, discloses it.  Word counts over the corpus measure that.  With
p estimated from all different texts,

    disclosure = log(p(entity, term) / (p(entity) p(term))) / -log p(entity)

is 0 for an unrelated term and 1 for one that never occurs without the entity.
Terms above a first threshold are generalised to their class, above a second
one removed, wherever they occur.  All counts are of different texts.  A term
needs several texts that differ, beside the entity or away from it, to be
judged, so the rare words of a single text and its copies are left alone.

Everything runs in DataFrame functions.  Positions are code points, end
exclusive.  NULL texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import saved

KINDS = ("email", "ip", "card", "phone")
# Written so that a failing run of characters is left after one attempt:
# possessive repeats, and no start inside a run that was already tried.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?<![0-9]{2})(?<![0-9][\x20-][0-9])(?=(?:[\x20-]?[0-9]){13})[0-9]*+(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for a match; cheaper to look for than the pattern.
MARKS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
TERM = r"[\p{L}\p{N}]{2,}"
TERM_EDGE = r"[\p{L}\p{N}]"
SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string>"
SKETCH = 64  # words that stand for a text when texts are compared
LEAST_FAR = 8  # words outside the contexts, per text, that can tell texts apart
DOUBLED_DIGIT = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def occurrences(text: Column, pattern: Column, kind: Column, rank: int) -> Column:
    """Leftmost non-overlapping matches as an array of SPAN."""
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), kind.alias("kind"), end.alias("end"),
                        part["hit"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["hit"].isNull(), state["found"])
                        .otherwise(F.concat(state["found"], F.array(span))).alias("found"))

    return F.when(F.size(hits) > 0, F.aggregate(parts, start, step, lambda state: state["found"])).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Check digit of a digit string: from the right, every second digit is
    doubled (less 9 above 9), and the sum is a multiple of ten."""
    doubled = F.array(*[F.lit(d) for d in DOUBLED_DIGIT])
    backwards = F.split(F.reverse(number), "")
    total = F.aggregate(
        F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.try_cast("int"))
                    .otherwise(F.get(doubled, d.try_cast("int")))),
        F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return total % 10 == 0


def is_valid(span: Column) -> Column:
    """Whether a match has the size, parts and check digit of its kind."""
    value, number = span["value"], digits(span["value"])
    parts_fit = F.forall(F.split(value, r"\."), lambda part: F.coalesce(
        F.regexp_replace(part, "^0+(?=.)", "").try_cast("int"), F.lit(256)) <= 255)
    return (F.when(span["kind"] == "ip", parts_fit)
            .when(span["kind"] == "card", F.length(number).between(14, 19) & passes_luhn(number))
            .when(span["kind"] == "phone", F.length(number).between(10, 15))
            .otherwise(True))


def with_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_base``: the valid identifiers of each text by start,
    then kind."""
    text = F.coalesce("text", F.lit(""))
    for rank, kind in enumerate(KINDS):
        found = occurrences(text, F.lit(PATTERNS[kind]), F.lit(kind), rank)
        if MARKS[kind]:
            found = F.when(F.contains(text, F.lit(MARKS[kind])), found).otherwise(F.array().cast(f"array<{SPAN}>"))
        docs = docs.withColumn(f"_{kind}", found)
    found = [f"_{kind}" for kind in KINDS]
    return docs.withColumn("_base", F.array_sort(F.filter(F.concat(*found), is_valid))).drop(*found)


def disclosing_terms(found: DataFrame, threshold: float = 0.5, least_texts: int = 3,
                     most_sameness: float = 0.5, context_chars: int = 80) -> DataFrame:
    """(term, disclosure) of terms that give some entity away.

    ``found`` is the result of :func:`with_identifiers`.  A context is the
    text around an identifier.  Equal texts count once.  An entity whose texts
    share most of their words, both in its contexts and outside of them, is
    known from edited copies of one text, which say nothing about its words.  A
    contact block that recurs in different texts is no such copy."""
    entity = F.when(F.col("_s.kind") == "email", F.lower("_s.value")).when(
        F.col("_s.kind") == "ip", F.col("_s.value")).otherwise(digits(F.col("_s.value")))
    before = F.substring("text", F.greatest(F.col("_s.start") + 1 - context_chars, F.lit(1)),
                         F.least(F.col("_s.start"), F.lit(context_chars)))
    after = F.substring("text", F.col("_s.end") + 1, F.lit(context_chars))
    # words cut at the window's edge are not whole terms
    around = F.concat(F.regexp_replace(before, r"^\S+", ""), F.lit(" "), F.regexp_replace(after, r"\S+$", ""))
    key = F.md5(F.coalesce("text", F.lit("")))
    words_of = lambda text: F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))
    hashes = lambda words: F.transform(words, lambda word: F.xxhash64(word))
    # the least hashes stand for the words of a text, however long it is
    sketch = F.slice(F.array_sort(hashes(words_of(F.col("text")))), 1, SKETCH)
    contexts = (found.where(F.size("_base") > 0).select("text", key.alias("key"), sketch.alias("sketch"), "_base")
                .select("text", "key", "sketch", F.explode("_base").alias("_s"))
                .select("key", entity.alias("entity"), words_of(around).alias("near"), "sketch")
                .select("key", "entity", "near", F.array_except("sketch", hashes(F.col("near"))).alias("far")).distinct())
    contexts = saved(contexts, "contexts")
    per_entity = (contexts.groupBy("entity").agg(F.count_distinct("key").alias("n_entity"))
                  .where(F.col("n_entity") >= least_texts))
    contexts = contexts.join(per_entity, "entity")

    def counted(words: str) -> DataFrame:
        return (contexts.select("entity", "n_entity", "key", F.explode(words).alias("term")).distinct()
                .groupBy("entity", "n_entity", "term").agg(F.count(F.lit(1)).alias("n_both")))

    # chance that a word of one text is also in another one of the entity
    sameness = F.sum(F.col("n_both") * (F.col("n_both") - 1)) / F.sum("n_both") / (F.col("n_entity") - 1)
    together = saved(counted("near"), "together")
    near = together.groupBy("entity", "n_entity").agg(sameness.alias("sameness"))
    far = (counted("far").groupBy("entity", "n_entity").agg(sameness.alias("sameness"), F.sum("n_both").alias("_words"))
           .where(F.col("_words") >= LEAST_FAR * F.col("n_entity")).drop("_words"))
    differing = near.union(far).where(F.col("sameness") <= most_sameness).select("entity").distinct()
    together = saved(together.where(F.col("n_both") >= least_texts).join(differing, "entity", "left_semi"), "together")
    if together.isEmpty():
        return together.select("term", F.lit(0.0).alias("disclosure"))
    terms = together.select("term").distinct()
    # only words that are in question are counted, over all different texts
    per_term = (found.select(key.alias("key"), F.explode(words_of(F.col("text"))).alias("term"))
                .join(terms, "term", "left_semi").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("n_term")))
    total = F.lit(float(max(2, found.select(key).distinct().count())))
    shared = F.least(F.col("n_both"), F.col("n_term"))
    entity_share = F.least(F.col("n_entity") / total, F.lit(0.5))
    disclosure = F.log(shared / F.col("n_term") / entity_share) / -F.log(entity_share)
    return (together.join(per_term, "term").groupBy("term")
            .agg(F.max(disclosure).alias("disclosure")).where(F.col("disclosure") >= threshold))


def with_spans(docs: DataFrame, threshold: float = 0.5, remove_at: float = 0.9) -> DataFrame:
    """``docs`` with ``_base`` and ``_spans``: the identifiers, and the same
    with the disclosing terms outside of them, of kind 'term' (to generalise)
    or 'secret' (to remove)."""
    found = with_identifiers(docs)
    terms = saved(disclosing_terms(found, threshold), "disclosing-terms")
    if terms.isEmpty():
        # a new array, not an alias: an alias would have the patterns run once per use
        return found.withColumn("_spans", F.concat("_base", F.array().cast(f"array<{SPAN}>")))
    row = found.withColumn("_row", F.xxhash64("doc_id", "text"))
    hits = (row.select("_row", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))))
                       .alias("term")).join(terms, "term").distinct())
    # written first, so that the join knows its size and moves no text if it is small
    of_row = saved(hits.groupBy("_row").agg(*[
        F.array_join(F.collect_set(F.when(chosen, F.col("term"))), "|").alias(name)
        for name, chosen in (("_term", F.col("disclosure") < remove_at), ("_secret", F.col("disclosure") >= remove_at))]),
        "terms-of-documents")
    out = row.join(of_row, "_row", "left")
    for rank, kind in enumerate(("term", "secret"), len(KINDS)):
        words = F.col(f"_{kind}")
        pattern = F.concat(F.lit(f"(?<!{TERM_EDGE})(?:"), words, F.lit(f")(?!{TERM_EDGE})"))
        out = out.withColumn(f"_{kind}", F.when(F.length(words) > 0, occurrences(
            F.col("text"), pattern, F.lit(kind), rank)).otherwise(F.array().cast(f"array<{SPAN}>")))
    apart = lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return (out.withColumn("_spans", F.array_sort(F.concat("_base", F.filter(F.concat("_term", "_secret"), apart))))
            .drop("_row", "_term", "_secret"))


def as_text(spans: str) -> Column:
    """kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitised(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with identifiers replaced by their kind in angle brackets,
    disclosing terms by <TERM>, and terms that disclose nearly everything
    removed.  Other columns and texts without such spans are unchanged; a
    column ``n_chars`` is brought up to date."""
    spanned = with_spans(docs, **options)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        tag = F.when(span["kind"] == "secret", "").otherwise(F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")))
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        # of overlapping spans, the first one names the whole stretch
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["text"], gap, tag))
                        .otherwise(state["text"]).alias("text"))

    clean = F.aggregate("_spans", start, step, lambda s: F.concat(
        s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    out = spanned.withColumn("text", F.when(F.size("_spans") > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text").cast("bigint"))
                             .otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def span_report(docs: DataFrame, **options) -> DataFrame:
    """Per row of ``docs``: doc_id, counts per kind of identifier, the SHA-256
    of the identifiers' positions, and all spans."""
    spanned = with_spans(docs.select("doc_id", "text"), **options)
    counts = [F.size(F.array_remove(F.transform("_base", lambda s: s["kind"] == F.lit(kind)), False))
              .cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return spanned.select("doc_id", *counts, F.sha2(as_text("_base"), 256).alias("base_sha256"),
                          as_text("_spans").alias("spans"))

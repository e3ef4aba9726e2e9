"""Language-model scores from a hierarchical Pitman-Yor process.

A word's context is the word directly before it.  Each context has a
restaurant that seats the words following it; a new table there is a customer
of the word restaurant that all contexts share.  A new table in that one is
spelled by character restaurants: one for each context of three characters,
whose own new tables go to the context of two, shared by all contexts that end
alike, and so on down to a uniform choice.  Words never seen before thus get a
probability from their spelling.

The seating is sampled by Gibbs sweeps.  In each one, every restaurant's
dishes are reseated given the current state of the others; customers of a
popular dish sit down in groups of up to a sixteenth of those already there.
Predictive probabilities are averaged over the samples.

The corpus is read once.  Pairs of a context and its word are dealt by context
to parts of a bounded size; those of a very frequent context to several.  Each
word has a home, where what the parts know of it is summed up, and which tells
them its probability and the totals of its restaurant.  Parts and homes are rows
with packed columns, so only these sums move between the steps.  Characters fall
into 47 classes, so the tables of all their contexts have a fixed size, whatever
the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain, count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import saved

BLOCK_TOKENS = 2_200_000
PART_BYTES = 12_000_000
SAMPLE_BYTES = 4_000_000

# Per part: its pairs (context, word, n), and where they occur (pair, row, times).
# Words are numbers in the part's list of words, where a space ends each word.
PAIRS = ("part int, words binary, context binary, word binary, n binary, pair binary, row binary, times binary, "
         "lines array<struct<row:bigint,doc_id:bigint,held_out:boolean,n_tokens:bigint>>")
LINES = pa.list_(pa.struct([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()),
                            ("n_tokens", pa.int64())]))
PART = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in
                  ("words", "context", "word", "n", "pair", "row", "times")), ("lines", LINES)])
# What a part tells the home of its words: how often each occurs and at how many
# tables, as a word (n, customers) and as a context (all_n, all_tables).
TOLD = ("n", "customers", "all_n", "all_tables")
NEWS = "home int, part int, words binary, " + ", ".join(f"{c} binary" for c in TOLD)
HOMES = ("home int, words binary, " + ", ".join(f"{c} binary" for c in TOLD) + ", parts array<int>, places array<binary>, "
         "n_tokens bigint, n_words bigint, n_customers bigint, once bigint, twice bigint")
REPLY = "part int, home int, log_parent binary, n binary, all_n binary, all_tables binary"
# Sums of a part for the texts of a stretch of row numbers.
STRETCH = 1024
SUMS = "stretch bigint, row binary, known binary, base binary, score binary"

# Classes of UTF-8 bytes: 26 letters, digits, two frequent marks, other ASCII,
# 16 classes of higher bytes, and the end of a word.
END, CLASSES, DEPTH = 46, 47, 3
CLASS_OF = np.array([b - 97 if 97 <= b <= 122 else 26 if 48 <= b <= 57 else 27 if b == 46 else 28 if b == 44
                     else END if b == 32 else 29 if b < 128 else 30 + b % 16 for b in range(256)])
CELLS = CLASSES ** (DEPTH + 1)


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte by byte: first all lowest bytes, and so on,
    up to the highest byte in use."""
    width = 8 if values.dtype == np.float64 else max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T[:width]).tobytes()
    return bytes([width]) + len(planes).to_bytes(8, "big") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[9:], int.from_bytes(data[1:9], "big"), "zstd", asbytes=True), np.uint8)
    values = np.zeros((len(planes) // data[0], 8), np.uint8)
    values[:, :data[0]] = planes.reshape(data[0], -1).T
    return values.view(kind).ravel()


def listed(words: bytes) -> pa.Array:
    """The words of a list, each with the space that ends it."""
    ends = np.flatnonzero(np.frombuffer(words, np.uint8) == 32) + 1
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.r_[0, ends].astype(np.int32)), pa.py_buffer(words)])


def spelled(words: pa.Array) -> bytes:
    """The list of such words."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    return words.buffers()[2][int(ends[0]):int(ends[-1])].to_pybytes()


def by_home(words: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of words by home and then by spelling, each one's place in it,
    and their hashes, in order.  The hash modulo ``parts`` is the home."""
    order = pc.sort_indices(words).to_numpy().astype(np.int64)
    mark = np.fromiter(map(crc32, words.take(pa.array(order)).to_pylist()), np.int64, len(order))
    home = np.argsort((mark % parts).astype(np.min_scalar_type(parts)), kind="stable")
    order, place = order[home], np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return order, place, mark[home]


def frequent_contexts(docs: DataFrame, n_bytes: int, parts: int) -> dict[bytes, int]:
    """Over how many parts to deal the pairs of each very frequent context.

    This only evens out the parts, so a bounded sample of the texts will do."""
    if parts == 1:
        return {}
    letters = "abcdefghijklmnopqrstuvwxyz"
    text = F.translate("text", letters.upper(), letters)
    words = (docs.where(F.crc32(F.col("text").cast("binary")) % (1 + n_bytes // SAMPLE_BYTES) == 0)
             .select(F.explode(F.split(F.concat(text, F.lit(" ")), r"[\x20\x09-\x0D]+")).alias("word")))
    counts = words.groupBy("word").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return {r["word"].encode("utf-8", "replace") + b" ": -(-4 * parts * r["count"] // total)
            for r in counts.where(F.col("count") * 4 * parts > total).toLocalIterator()}


def dealt(parts: int, split: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the pairs of texts (doc_id, held_out, text) block by block and deal
    them to the parts.  The empty word stands for the end of a text."""

    def block(texts: list[bytes], lines: list[dict]) -> Iterator[pa.RecordBatch]:
        coded = listed(b"".join(texts)).dictionary_encode()
        order, place, mark = by_home(coded.dictionary, parts)
        words, n_words, n_rows = coded.dictionary.take(pa.array(order)), len(order), len(lines)
        word = place[coded.indices.to_numpy()]
        context = np.roll(word, 1)  # the last word is an end, as before each text
        text = np.repeat(np.arange(n_rows), [line["n_tokens"] for line in lines])
        places, times = np.unique((context * n_words + word) * n_rows + text, return_counts=True)
        keys, row = np.divmod(places, n_rows)
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        context, word = np.divmod(keys[first], n_words)
        held = np.array([line["held_out"] for line in lines], bool)
        n, size = np.add.reduceat(np.where(held[row], 0, times), first), np.diff(first, append=len(row))
        spread = np.ones(n_words, np.int64)
        for at, pieces in zip(pc.index_in(pa.array(split, pa.binary()), words).to_pylist(), split.values()):
            if at is not None:
                spread[at] = pieces
        part = ((mark[context] + mark[word] // parts % spread[context]) % parts).astype(np.min_scalar_type(parts))
        pairs, postings = (np.argsort(x, kind="stable") for x in (part, np.repeat(part, size)))
        a = c = 0
        used = np.flatnonzero(np.bincount(part))
        for i, (p, b, d) in enumerate(zip(used, np.cumsum(np.bincount(part)[used]),
                                          np.cumsum(np.bincount(part, size)[used].astype(np.int64)))):
            mine, found = pairs[a:b], postings[c:d]
            a, c = b, d
            here = np.zeros(n_words, bool)
            here[context[mine]] = here[word[mine]] = True
            code = np.cumsum(here) - 1
            yield pa.RecordBatch.from_pylist([{
                "part": p, "words": spelled(words.take(pa.array(np.flatnonzero(here)))), "context": packed(code[context[mine]]),
                "word": packed(code[word[mine]]), "n": packed(n[mine]),
                "pair": packed(np.repeat(np.arange(len(mine)), size[mine])), "row": packed(lines[0]["row"] + row[found]),
                "times": packed(times[found]),
                "lines": lines if i == TaskContext.get().partitionId() % len(used) else []}], PART)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = count(TaskContext.get().partitionId() << 33), 0
        texts: list[bytes] = []
        lines: list[dict] = []
        for batch in batches:
            for doc_id, held_out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                # of bytes, lower() changes A-Z only, and split() takes ASCII white space
                words = (text.as_py() or "").encode("utf-8", "replace").lower().split()
                if texts and size + len(words) >= BLOCK_TOKENS:
                    yield from block(texts, lines)
                    texts, lines, size = [], [], 0
                texts.append(b" ".join([*words, b"", b""]))
                lines.append({"row": next(rows), "doc_id": doc_id, "held_out": held_out, "n_tokens": len(words) + 1})
                size += len(words) + 1
        if texts:
            yield from block(texts, lines)

    return blocks


def merged_words(lists: list[bytes], parts: int = 1) -> tuple[bytes, int, list[np.ndarray]]:
    """The distinct words of several lists, by home and then in order; their
    number; and the places of each list's words among them."""
    split = [listed(words) for words in lists]
    coded = pa.concat_arrays(split).dictionary_encode()
    order, place, _ = by_home(coded.dictionary, parts)
    return (spelled(coded.dictionary.take(pa.array(order))), len(order),
            np.split(place[coded.indices.to_numpy()], np.cumsum([len(words) for words in split])[:-1]))


def merged_part(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Sum up the pairs that all blocks have dealt to one part."""

    def merge(blocks: pa.Table) -> pa.Table:
        def column(name: str) -> list[np.ndarray]:
            return [unpacked(x) for x in blocks[name].to_pylist()]

        words, n_words, places = merged_words(blocks["words"].to_pylist(), parts)
        context, word = (np.concatenate([p[x] for p, x in zip(places, column(c))]) for c in ("context", "word"))
        keys, new = np.unique(context * n_words + word, return_inverse=True)
        n = column("n")
        starts = np.cumsum([0, *map(len, n)])
        pair = np.concatenate([new[start + x] for start, x in zip(starts, column("pair"))])
        context, word = np.divmod(keys, n_words)
        return pa.Table.from_pylist([{
            "part": blocks["part"][0].as_py(), "words": words, "context": packed(context), "word": packed(word),
            "n": packed(np.bincount(new, np.concatenate(n), len(keys)).astype(np.int64)), "pair": packed(pair),
            "row": packed(np.concatenate(column("row"))), "times": packed(np.concatenate(column("times"))),
            "lines": list(chain.from_iterable(blocks["lines"].to_pylist()))}], PART)

    return merge


def spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context cell and byte of each character of the words, ends included,
    and where each word starts."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    now = CLASS_OF[data]
    cell, before = now.copy(), np.full(len(now), -1)
    for back in range(1, DEPTH + 1):
        shifted = np.r_[np.full(min(back, len(now)), END), now[:-back]]
        before = np.where(before == END, END, shifted)  # contexts stop at the word's start
        cell += before * CLASSES ** back
    return cell, data, np.r_[0, np.cumsum([len(w) + 1 for w in words])[:-1]]


def seat(customers: np.ndarray, strength: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Number of tables that serve each dish once its ``customers`` sit.

    ``strength`` is the weight of a new table with this dish: (concentration
    + discount x tables of the restaurant) x probability from the parent."""
    tables = np.minimum(customers, 1).astype(np.int64)
    seated = tables.copy()
    todo = np.flatnonzero(customers > 1)
    while len(todo):
        group = np.minimum(np.maximum(1, seated[todo] // 16), customers[todo] - seated[todo])
        chance = strength[todo] / (seated[todo] - discount * tables[todo] + strength[todo])
        tables[todo] += draw.binomial(group, chance)
        seated[todo] += group
        todo = todo[seated[todo] < customers[todo]]
    return tables


def log_sum(weight: np.ndarray, log_rest: np.ndarray) -> np.ndarray:
    """log(weight + exp(log_rest)), also where ``weight`` is 0."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(np.maximum(weight, 0)), log_rest)


@dataclass
class Spelling:
    """Averaged predictive probabilities of the character restaurants."""

    log_cell: np.ndarray = field(default_factory=lambda: np.full(CELLS, -np.log(CLASSES), np.float32))
    log_byte: np.ndarray = field(default_factory=lambda: -np.log(
        np.bincount(CLASS_OF, minlength=CLASSES)[CLASS_OF]).astype(np.float32))

    def __getstate__(self) -> dict[str, bytes]:
        """Most contexts never occur and repeat shorter ones, so what is sent to
        the tasks shrinks to a tenth."""
        return {name: pa.compress(values.tobytes(), "zstd", asbytes=True) for name, values in vars(self).items()}

    def __setstate__(self, state: dict[str, bytes]) -> None:
        for name, size in (("log_cell", CELLS), ("log_byte", 256)):
            setattr(self, name, np.frombuffer(pa.decompress(state[name], 4 * size, "zstd", asbytes=True), np.float32))

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        cell, data, starts = spell(words)
        return np.add.reduceat(self.log_cell[cell].astype(np.float64) + self.log_byte[data], starts)

    @classmethod
    def sample(cls, cells: np.ndarray, data: np.ndarray, discount: float = 0.5, concentration: float = 1.0,
               sweeps: int = 6, burn_in: int = 2, seed: int = 11) -> Spelling:
        """Seat the characters (counts per cell and per byte) by Gibbs."""
        draw = np.random.default_rng(seed)
        shape = (CLASSES,) * (DEPTH + 1)
        customers = [np.zeros(shape[:d + 1], np.int64) for d in range(DEPTH)] + [cells.reshape(shape)]
        tables = [np.minimum(c, 1) for c in customers]
        total = np.zeros(shape)
        for sweep in range(sweeps):
            for d in range(DEPTH, 0, -1):  # new tables are the parent's customers
                customers[d - 1] = tables[d].sum(0)
                tables[d - 1] = np.minimum(np.maximum(tables[d - 1], 1), customers[d - 1])
            chance: np.ndarray = np.full(shape[:1], 1 / CLASSES)
            for d in range(DEPTH + 1):
                if d:
                    chance = np.broadcast_to(chance, shape[:d + 1])
                open_tables = tables[d].sum(-1, keepdims=True)
                weight = (concentration + discount * open_tables) * chance
                taken = np.nonzero(customers[d])
                tables[d][taken] = seat(customers[d][taken], weight[taken], discount, draw)
                weight = (concentration + discount * tables[d].sum(-1, keepdims=True)) * chance
                chance = ((customers[d] - discount * tables[d] + weight)
                          / (concentration + customers[d].sum(-1, keepdims=True)))
            if sweep >= burn_in:
                total += chance
        in_class = np.bincount(CLASS_OF, weights=data + 0.5, minlength=CLASSES)
        return cls(np.log(total / (sweeps - burn_in)).astype(np.float32).ravel(),
                   np.log((data + 0.5) / in_class[CLASS_OF]).astype(np.float32))


@dataclass
class WordModel:
    """The word restaurant above a spelling model."""

    spelling: Spelling
    n_customers: int
    n_tables: int
    discount: float
    concentration: float = 10.0

    def new_table(self, words: list[bytes]) -> np.ndarray:
        return (self.concentration + self.discount * self.n_tables) * np.exp(self.spelling.log_probability(words))

    def log_probability(self, words: list[bytes], customers: np.ndarray, samples: int = 4) -> np.ndarray:
        """Logarithm of the predictive probability of each word, averaged over
        seatings.  It stays finite however long a word is."""
        weight, draw = self.new_table(words), np.random.default_rng(12)
        tables = np.mean([seat(customers, weight, self.discount, draw) for _ in range(samples)], axis=0)
        unseated = np.log(self.concentration + self.discount * self.n_tables) + self.spelling.log_probability(words)
        return log_sum(customers - self.discount * tables, unseated) - np.log(self.n_customers + self.concentration)


def spelled_tables(homes: DataFrame, model: WordModel) -> tuple[np.ndarray, np.ndarray, int]:
    """Reseat all words and count the characters of their tables: per context
    cell, per byte, and the number of tables."""

    def spelled_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CELLS + 257, np.int64)
        for home, words, customers in chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches):
            customers = unpacked(customers)
            spelled = [w for w, c in zip(words.split(b" ")[:-1], customers) if c]
            if not spelled:
                continue
            tables = seat(customers[customers > 0], model.new_table(spelled), model.discount, np.random.default_rng(home))
            cell, data, starts = spell(spelled)
            each = np.repeat(tables, np.diff(np.r_[starts, len(cell)]))
            np.add.at(sums, cell, each)
            np.add.at(sums, CELLS + data.astype(np.int64), each)
            sums[-1] += tables.sum()
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], names=["cell", "n"])

    rows = (homes.select("home", "words", "customers").mapInArrow(spelled_characters, "cell bigint, n bigint")
            .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())  # at most CELLS + 257 rows
    sums = np.zeros(CELLS + 257, np.int64)
    sums[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return sums[:CELLS], sums[CELLS:-1], int(sums[-1])


def discount_from(once: int, twice: int) -> float:
    """The usual estimate from how many dishes have one and two customers."""
    return min(0.95, max(0.1, once / max(1, once + 2 * twice)))


def news(part: dict, tables: np.ndarray, parts: int) -> Iterator[dict]:
    """What a part tells each home, given the tables of its pairs."""
    words = listed(part["words"])
    home = np.fromiter(map(crc32, words.to_pylist()), np.int64, len(words)) % parts
    context, word, n = (unpacked(part[c]) for c in ("context", "word", "n"))
    told = [np.bincount(at, x, len(words)).astype(np.int64) for at in (word, context) for x in (n, tables)]
    for h in np.unique(home):
        a, b = np.searchsorted(home, [h, h + 1])
        yield {"home": h, "part": part["part"], "words": spelled(words[a:b])} | {
            c: packed(x[a:b]) for c, x in zip(TOLD, told)}


def summed_home(rows: pa.Table) -> pa.Table:
    """Sum up what all parts tell one home."""
    words, n_words, places = merged_words(rows["words"].to_pylist())
    sums = {c: np.zeros(n_words, np.int64) for c in TOLD}
    for c, total in sums.items():
        for place, data in zip(places, rows[c].to_pylist()):
            total[place] += unpacked(data)
    n, customers = sums["n"], sums["customers"]
    return pa.Table.from_pylist([{
        "home": rows["home"][0].as_py(), "words": words, **{c: packed(x) for c, x in sums.items()},
        "parts": rows["part"].to_pylist(), "places": [packed(p) for p in places], "n_tokens": n.sum(),
        "n_words": (n > 0).sum(), "n_customers": customers.sum(), "once": (customers == 1).sum(),
        "twice": (customers == 2).sum()}], HOME)


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "double": pa.float64(),
             "array<int>": pa.list_(pa.int32()), "array<binary>": pa.list_(pa.binary())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


HOME = arrow_schema(HOMES)


def replies(model: WordModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tell each part the probabilities of its words and the totals of their
    restaurants."""

    def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for home in chain.from_iterable(b.to_pylist() for b in batches):
            n, customers, all_n, all_tables = (unpacked(home[c]) for c in TOLD)
            known = {"log_parent": model.log_probability(home["words"].split(b" ")[:-1], customers), "n": n, "all_n": all_n,
                     "all_tables": all_tables}
            for part, places in zip(home["parts"], map(unpacked, home["places"])):
                yield pa.RecordBatch.from_pylist([{"part": part, "home": home["home"]} | {
                    c: packed(x[places]) for c, x in known.items()}], arrow_schema(REPLY))

    return reply


@dataclass
class Restaurants:
    """The context restaurants of one part, given the word restaurant."""

    part: dict
    known: pa.Table
    discount: float
    concentration: float = 10.0

    def told(self, column: str, kind: type = np.int64) -> np.ndarray:
        return np.concatenate([unpacked(x, kind) for x in self.known[column].to_pylist()])

    def seated(self, samples: int) -> tuple[np.ndarray, np.ndarray]:
        """Tables of each pair in one sample, and its log probability from all."""
        self.known = self.known.sort_by("home")
        context, word, n = (unpacked(self.part[c]) for c in ("context", "word", "n"))
        log_parent = self.told("log_parent", np.float64)[word]
        new_table = self.concentration + self.discount * self.told("all_tables")[context]
        weight, draw = new_table * np.exp(log_parent), np.random.default_rng([13, self.part["part"]])
        total = np.zeros(len(n), np.int64)
        for _ in range(samples):
            tables = seat(n, weight, self.discount, draw)
            total += tables
        return tables, (log_sum(n - self.discount / samples * total, np.log(new_table) + log_parent)
                           - np.log(self.concentration + self.told("all_n")[context]))


def summed_texts(rows: pa.Table) -> pa.Table:
    """Sum up what all parts have found for the texts of one stretch."""
    texts = pa.array(np.concatenate([unpacked(x) for x in rows["row"].to_pylist()])).dictionary_encode()
    return pa.table({"row": texts.dictionary} | {
        c: np.bincount(texts.indices, np.concatenate([unpacked(x, np.float64) for x in rows[c].to_pylist()]))
        for c in ("known", "base", "score")})


def scored_documents(docs: DataFrame, held_out: Column, rounds: int = 2) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score and score.

    Learns from the rows that are not ``held_out``.  Scores are log10
    probabilities of the whole text: of a smoothed word count (base_score) and
    of the model (score).  NULL and empty texts consist of their end only."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + n_bytes // PART_BYTES
    blocks = docs.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(
        dealt(parts, frequent_contexts(docs, n_bytes, parts)), PAIRS)
    index = saved(blocks.groupBy("part").applyInArrow(merged_part(parts), PAIRS), "pairs")
    pairs = index.select("part", "words", "context", "word", "n")

    def first_news(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(b.to_pylist() for b in batches):
            n = unpacked(part["n"])
            for row in news(part, np.minimum(n, 1), parts):
                yield pa.RecordBatch.from_pylist([row], arrow_schema(NEWS))

    def few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n in (unpacked(x) for b in batches for x in b.column(0).to_pylist()):
            yield pa.RecordBatch.from_pylist([{"once": (n == 1).sum(), "twice": (n == 2).sum()}])

    ones = pairs.select("n").mapInArrow(few, "once bigint, twice bigint").agg(
        F.coalesce(F.sum("once"), F.lit(0)), F.coalesce(F.sum("twice"), F.lit(0))).first()
    in_context, spelling, n_tables = discount_from(*ones), Spelling(), None
    told = pairs.mapInArrow(first_news, NEWS)
    for turn in range(rounds):
        homes = saved(told.groupBy("home").applyInArrow(summed_home, HOMES), "words")
        n_tokens, n_words, customers, once, twice = homes.agg(*[
            F.coalesce(F.sum(c), F.lit(0)) for c in ("n_tokens", "n_words", "n_customers", "once", "twice")]).first()
        model = WordModel(spelling, customers, n_tables or n_words, discount_from(once, twice))
        cells, data, n_tables = spelled_tables(homes, model)
        spelling = Spelling.sample(cells, data)
        model = WordModel(spelling, customers, n_tables, model.discount)
        known = homes.select("home", "words", *TOLD, "parts", "places").mapInArrow(replies(model), REPLY).groupBy("part")
        if turn < rounds - 1:
            def reseated(part: pa.Table, known: pa.Table) -> pa.Table:
                row = part.to_pylist()[0]
                return pa.Table.from_pylist([*news(row, Restaurants(row, known, in_context).seated(1)[0], parts)],
                                            arrow_schema(NEWS))

            told = pairs.groupBy("part").cogroup(known).applyInArrow(reseated, NEWS)

    def text_sums(part: pa.Table, known: pa.Table) -> pa.Table:
        row = part.to_pylist()[0]
        here = Restaurants(row, known, in_context)
        score, word = here.seated(4)[1] / np.log(10), unpacked(row["word"])
        n = here.told("n")[word]
        base = np.log10((n + 0.5) / (n_tokens + 0.5 * (n_words + 1)))
        pair, times = unpacked(row["pair"]), unpacked(row["times"])
        texts = pa.array(unpacked(row["row"])).dictionary_encode()
        order = pc.sort_indices(texts.dictionary).to_numpy()
        sums = {"row": texts.dictionary.to_numpy()[order]} | {c: np.bincount(texts.indices, times * x[pair])[order] for c, x in (
            ("known", n > 0), ("base", base), ("score", score))}
        stretch = sums["row"] // STRETCH
        starts = np.flatnonzero(np.diff(stretch, prepend=-1))
        return pa.Table.from_pylist([{"stretch": stretch[a]} | {c: packed(x[a:b]) for c, x in sums.items()}
                                     for a, b in zip(starts, [*starts[1:], len(stretch)])], arrow_schema(SUMS))

    sums = (index.drop("lines").groupBy("part").cogroup(known)
            .applyInArrow(text_sums, SUMS).groupBy("stretch")
            .applyInArrow(summed_texts, "row bigint, known double, base double, score double"))
    return (index.select(F.inline("lines")).join(sums, "row")
            .select("doc_id", "held_out", "n_tokens", F.col("known").cast("bigint").alias("n_known"),
                    F.lit(n_tokens).cast("bigint").alias("train_tokens"), F.col("base").alias("base_score"), "score"))

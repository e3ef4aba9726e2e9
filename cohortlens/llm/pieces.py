"""Exact encoding and decoding with a merge-type SentencePiece vocabulary.

The merge procedure joins the best-scored adjacent pair again and again.  Its
result is the only split of a text into pieces in which every two neighbours
are *compatible*: merging their joined text from single characters gives the
same two pieces back.  The encoder searches for that split directly:

* an Aho-Corasick automaton reports every piece that occurs in the text, so
  the longest piece at each position comes first;
* a piece is taken if it is compatible with the one before it, otherwise a
  shorter one is tried, and if none fits, the search steps back;
* a bit field remembers positions from which no split can be completed, so
  none is tried twice and the work stays linear in practice.

Characters outside the vocabulary become one piece per UTF-8 byte.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MEMO_ENTRIES = 400_000
MEMO_CHARS = 48  # longer units hardly repeat; where no spaces are written they are whole texts
TEXTS_AT_ONCE = 256


class Vocabulary:
    """Pieces of a model file in plain form, small enough to ship to tasks
    (the size is that of the vocabulary, whatever the data)."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: dict[int, int], hidden: set[int]):
        self.pieces, self.scores, self.byte_ids, self.hidden = pieces, scores, byte_ids, hidden
        self.key = hashlib.sha256(repr((pieces, scores)).encode()).hexdigest()

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        return cls(pieces, [model.get_score(i) for i in ids],
                   {int(pieces[i][3:5], 16): i for i in ids if model.is_byte(i)},
                   {i for i in ids if model.is_control(i) or model.is_unknown(i)})


class PieceEncoder:
    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.pieces, self.byte_ids = vocabulary.pieces, vocabulary.byte_ids
        self.hidden = vocabulary.hidden
        self.byte_of = {i: b for b, i in self.byte_ids.items()}
        # what each id adds to a decoded text: high bytes as lone surrogates until all are joined
        self.plain = ["" if i in self.hidden else p for i, p in enumerate(self.pieces)]
        for i, b in self.byte_of.items():
            self.plain[i] = bytes([b]).decode(errors="surrogateescape")
        self.id_of = {p: i for i, p in enumerate(self.pieces) if i not in self.hidden and i not in self.byte_of}
        self.own = {p: p for p in self.id_of}
        self.score = {p: vocabulary.scores[i] for p, i in self.id_of.items()}
        self.last_merge: dict[str, tuple[str, str] | None] = {}
        self.in_order: dict[str, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.id_of:
            if len(piece) == 1 or self.merge(piece) == [piece]:
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.units: dict[str, tuple[int, ...]] = {}
        self.unit_pattern = self._unit_pattern()

    def _unit_pattern(self) -> re.Pattern:
        """Cuts a text where no piece of the vocabulary can cross: before a
        space sign that follows another character, and around ASCII
        characters that no longer piece holds.  Units repeat a lot, so their
        encodings are remembered."""
        longer = [p for p in self.id_of if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in longer):
            return re.compile(r"(?s).+")
        joined = set("".join(longer))
        alone = "".join(re.escape(c) for c in map(chr, range(128)) if c not in joined)
        return re.compile(f"[{alone}]|{SPACE}*[^{alone}{SPACE}]+|{SPACE}+" if alone
                          else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def merge(self, text: str, until: int = 1) -> list[str]:
        """Join the best-scored adjacent pair until ``until`` parts or no
        mergeable pair is left."""
        parts = list(text)
        while len(parts) > until:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge forms ``piece`` (None: one character)."""
        if piece not in self.last_merge:
            parts = self.merge(piece, until=2)
            self.last_merge[piece] = tuple(parts) if len(parts) == 2 else None
        return self.last_merge[piece]

    def formed_in_order(self, piece: str) -> bool:
        """Whether every part of ``piece`` was a better merge than the whole,
        so that its merges can be replayed backwards by score."""
        known = self.in_order.get(piece)
        if known is None:
            known = self.in_order[piece] = len(piece) == 1 or all(
                len(part) == 1 or self.score[part] > self.score[piece] and self.formed_in_order(part)
                for part in self.halves(piece))
        return known

    def compatible(self, left: str, right: str) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= MEMO_ENTRIES:
                self.pairs.clear()
            known = self.keeps_border(left, right)
            # the vocabulary's own strings, as those cut from a text would stay in memory for each pair
            self.pairs[self.own.get(left, left), self.own.get(right, right)] = known
        return known

    def keeps_border(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` from characters gives both back.

        The merges are replayed backwards.  Whenever the later of the two
        neighbours at the border is taken apart, the pair that then meets at
        the border must not have been the better merge (of equal ones, the
        leftmost goes first)."""
        if not (self.formed_in_order(left) and self.formed_in_order(right)):
            return self.merge(left + right) == [left, right]
        score = self.score
        if left + right in score:
            return False
        while len(left) > 1 or len(right) > 1:
            if len(right) == 1 or len(left) > 1 and score[left] < score[right]:
                formed, left = score[left], self.last_merge[left][1]
                if score.get(left + right, -inf) > formed:
                    return False
            else:
                formed, right = score[right], self.last_merge[right][0]
                if score.get(left + right, -inf) >= formed:
                    return False
        return True

    def split(self, unit: str) -> list[str]:
        """The pieces of one unit, by longest match and backtracking."""
        size = len(unit)
        # bit n of untried[i] is set while the piece of length n at i is untried
        untried = [2] * size
        for end, length in self.automaton.iter(unit):
            untried[end - length + 1] |= 1 << length
        failed = bytearray(size // 8 + 1)
        taken: list[str] = []
        last, start, known = "", 0, self.pairs.get
        while start < size:
            while options := untried[start]:
                length = options.bit_length() - 1
                untried[start] = options ^ 1 << length
                end = start + length
                if failed[end >> 3] >> (end & 7) & 1:
                    continue
                piece = unit[start:end]
                fits = known((last, piece)) if last else True
                if fits or fits is None and self.compatible(last, piece):
                    taken.append(piece)
                    last, start = piece, end
                    break
            else:
                failed[start >> 3] |= 1 << (start & 7)
                start -= len(taken.pop())
                last = taken[-1] if taken else ""
        return taken

    def encode_unit(self, unit: str) -> tuple[int, ...]:
        out: list[int] = []
        for piece in self.split(unit):
            if piece in self.id_of:
                out.append(self.id_of[piece])
            else:
                out.extend(self.byte_ids[b] for b in piece.encode())
        ids = tuple(out)
        if len(unit) <= MEMO_CHARS:
            if len(self.units) >= MEMO_ENTRIES:
                self.units.clear()
            self.units[unit] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        ids: list[int] = []
        known = self.units.get
        for unit in self.unit_pattern.findall(SPACE + text.replace(" ", SPACE)):
            ids += known(unit) or self.encode_unit(unit)
        return ids

    def decode(self, ids: list[int] | None) -> str:
        """Text of the ids: space signs become spaces, the one put before the
        text is dropped, and bytes that form no character become U+FFFD."""
        text = "".join(map(self.plain.__getitem__, ids or ()))
        if not text.isascii():
            text = text.encode(errors="surrogateescape").decode(errors=STRAY_BYTES)
        return text.removeprefix(SPACE).replace(SPACE, " ")


STRAY_BYTES = "one-mark-per-stray-byte"
codecs.register_error(STRAY_BYTES, lambda wrong: ("\ufffd", wrong.start + 1))


_encoders: dict[str, PieceEncoder] = {}


def encoder_for(vocabulary: Vocabulary) -> PieceEncoder:
    """The worker's encoder for this vocabulary, built once for all batches."""
    if vocabulary.key not in _encoders:
        _encoders.clear()
        _encoders[vocabulary.key] = PieceEncoder(vocabulary)
    return _encoders[vocabulary.key]


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Piece ids of each text, without begin or end ids (NULL: no ids)."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = encoder_for(vocabulary)
        return pa.array([encoder.encode(t) for t in texts.to_pylist()], pa.list_(pa.int32()))

    return ids(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of each list of piece ids (NULL: empty text)."""
    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        encoder = encoder_for(vocabulary)
        return pa.array([encoder.decode(x) for x in lists.to_pylist()], pa.string())

    return texts(ids)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Struct of the piece ids of each text and of the text decoded from them."""
    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        encoder, parts = encoder_for(vocabulary), []
        for at in range(0, len(texts) or 1, TEXTS_AT_ONCE):
            ids = [encoder.encode(t.as_py()) for t in texts.slice(at, TEXTS_AT_ONCE)]
            parts.append(pa.StructArray.from_arrays(
                [pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.decode, ids), pa.string())],
                names=["ids", "decoded"]))
        return pa.concat_arrays(parts)

    return both(text)


def encoded_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per document (doc_id, text; other columns are ignored): its piece ids,
    and ``decoded``, the text that they give back.  NULL and empty texts have no
    ids; repeated rows each give a row; an empty table gives an empty result."""
    vocabulary = Vocabulary.load(model_path or default_model_path())
    return (docs.select("doc_id", round_trip(F.col("text"), vocabulary).alias("_encoded"))
            .select("doc_id", "_encoded.*"))


def digests() -> list[Column]:
    """Of an encoded document: n_tokens, and the SHA-256 of its ids (decimal,
    comma-joined) and of its decoded text, to compare a corpus between two
    systems without moving its tokens."""
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return [F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256")]

"""Byte-pair encoding and decoding with a SentencePiece model, by vectorised merge rounds.

The model's pieces hold spaces only at their start, so merges never cross from one word into the next
and each distinct word is encoded once. Words still to be encoded lie end to end in one symbol array;
every round finds each word's best-scored adjacent pair, merges the leftmost one, and drops the words
that have no pair left. This is the library's own order of merges, so the ids are the same.
"""

from __future__ import annotations

import heapq
import re
import sys
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from shelfscope.llm.arrow_columns import with_arrow_columns

SPACE = "\u2581"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
LONG_WORD = 400
CACHED_BYTES = 32 << 20
ENTRY_BYTES = 170  # what Python needs for a cached word besides its characters and ids
UNKNOWN, BEGIN, END = 0, 1, 2


class PieceVocabulary:
    """The pieces of a model file, with a table of which two symbols merge into which."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec, kinds = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        plain = spec.name == "identity" and spec.add_dummy_prefix and not spec.remove_extra_whitespaces
        pieces = [p.piece for p in proto.pieces]
        inner = any(p.type == kinds.NORMAL and SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        other = any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or not plain or inner or other:
            raise ValueError("only byte-fallback BPE models without normalisation or user-defined pieces are supported")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.bytes_at = np.array([self.ids_of_byte(pieces, b) for b in range(256)])
        self.size = len(pieces)
        scores = sorted({p.score for p in proto.pieces if p.type == kinds.NORMAL}, reverse=True)
        rank = {s: r for r, s in enumerate(scores)}
        merges = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    merges[left * self.size + right] = (rank[proto.pieces[i].score], i)
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.ranks = np.array([merges[k][0] for k in self.pairs.tolist()], dtype=np.int64)
        self.merged = np.array([merges[k][1] for k in self.pairs.tolist()], dtype=np.int64)
        self.merges = merges
        # A character without a piece becomes `size` plus its code point, which never merges.
        self.char_ids = np.arange(self.size, self.size + sys.maxunicode + 1)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        self.texts = np.array([p.replace(SPACE, " ").encode() for p in pieces], dtype=object)
        self.texts[[BEGIN, END]] = b""
        self.texts[UNKNOWN] = proto.trainer_spec.unk_surface.encode()
        self.texts[self.bytes_at] = [bytes([b]) for b in range(256)]
        self.is_byte = np.zeros(self.size, dtype=bool)
        self.is_byte[self.bytes_at] = True

    @staticmethod
    def ids_of_byte(pieces: list[str], byte: int) -> int:
        return pieces.index(f"<0x{byte:02X}>")

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; pairs that do not merge get the rank ``len(pairs)``."""
        none = len(self.pairs)
        key = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, key), none - 1)
        hit = self.pairs[at] == key
        return np.where(hit, self.ranks[at], none), self.merged[at]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The packed ids of each word, as the model's library gives them for the word alone."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        symbols = self.char_ids[np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")]
        word = np.repeat(np.arange(len(words)), lengths)
        long_ = np.flatnonzero(lengths > LONG_WORD)
        ends = np.cumsum(lengths)
        parts = [(i, self.merge_long(symbols[ends[i] - lengths[i] : ends[i]].tolist())) for i in long_.tolist()]
        short = lengths[word] <= LONG_WORD
        merged, owner = self.merge_rounds(symbols[short], word[short])
        merged = np.concatenate([merged, *[ids for _, ids in parts]])
        owner = np.concatenate([owner, *[np.full(len(ids), i) for i, ids in parts]])
        order = np.argsort(owner, kind="stable")
        merged, owner = self.spell_out(merged[order], owner[order])
        packed = merged.astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(owner, np.arange(len(words) + 1))).tolist()
        return [packed[i:j] for i, j in zip(cuts, cuts[1:])]

    def spell_out(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that have no piece by the byte pieces of their UTF-8 form."""
        rare = np.flatnonzero(symbols >= self.size)
        if not len(rare):
            return symbols, owner
        spelled = [self.bytes_at[list(chr(c).encode())] for c in (symbols[rare] - self.size).tolist()]
        width = np.ones(len(symbols), dtype=np.int64)
        width[rare] = [len(x) for x in spelled]
        out = np.repeat(symbols, width)
        out[np.repeat(symbols >= self.size, width)] = np.concatenate(spelled)
        return out, np.repeat(owner, width)

    def merge_rounds(self, flat: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words side by side, one merge per word and round; returns symbols and their words."""
        none = len(self.pairs)
        rank = np.full(len(flat), none)
        result = np.zeros(len(flat), dtype=np.int64)
        stale = np.arange(len(flat))
        done = [(flat[:0], word[:0])]
        while len(flat):
            # Only pairs beside the last merges have changed; a word's last symbol has no pair.
            stale = stale[(stale >= 0) & (stale < len(flat) - 1)]
            stale = stale[word[stale] == word[stale + 1]]
            rank[stale], result[stale] = self.look_up(flat[stale], flat[stale + 1])
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(flat)]))
            over = best == none
            if over.any():
                done.append((flat[over], word[over]))
            hits = np.flatnonzero((rank == best) & ~over)
            first = hits[np.r_[True, word[hits[1:]] != word[hits[:-1]]]] if len(hits) else hits
            flat[first] = result[first]
            # The merged symbol's pair is the one its right half had, until looked up again.
            rank[first] = none
            keep = ~over
            keep[first + 1] = False
            place = np.cumsum(keep) - 1
            left = first[(first > 0)]
            left = left[word[left - 1] == word[left]]
            rank[left - 1] = none
            flat, word, rank, result = flat[keep], word[keep], rank[keep], result[keep]
            stale = np.concatenate([place[left] - 1, place[first]])
        return np.concatenate([f for f, _ in done]), np.concatenate([w for _, w in done])

    def merge_long(self, symbols: list[int]) -> np.ndarray:
        """The same merges for one very long word, with a heap, so time stays near its length."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < n and symbols[left] < self.size and symbols[right] < self.size:
                merge = self.merges.get(symbols[left] * self.size + symbols[right])
                if merge:
                    heapq.heappush(heap, (merge[0], left, symbols[left], symbols[right], merge[1]))

        for i in range(n - 1):
            offer(i, i + 1)
        while heap:
            _, left, x, y, merged = heapq.heappop(heap)
            right = after[left]
            if symbols[left] != x or right >= n or symbols[right] != y:
                continue
            symbols[left], symbols[right], after[left] = merged, -1, after[right]
            if after[left] < n:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return np.array([s for s in symbols if s != -1], dtype=np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the space that encoding puts before it."""
        ids = ids[(ids != BEGIN) & (ids != END)]
        text = b"".join(self.texts[ids].tolist())
        if len(ids) and not self.is_byte[ids[0]] and text[:1] == b" ":
            text = text[1:]
        return text.decode("utf-8", errors="replace")


def words_of(text: str) -> list[str]:
    """Cut a text before each run of spaces, leaving out the run's first space; the text's start counts as one."""
    if not text:
        return []
    if text[0] == " " or "  " in text or SPACE in text:
        return [w[1:] for w in WORD.findall(SPACE + text.replace(" ", SPACE))]
    return text.split(" ")


class WordCachingEncoder:
    """Encodes texts, remembering the packed ids of recent words in about ``CACHED_BYTES`` of memory."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.packed: dict[str, bytes] = {}
        self.size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids between the begin and end ids, packed as little-endian unsigned 32-bit integers."""
        split = [words_of(t) for t in texts]
        words = set().union(*split)
        if self.size > CACHED_BYTES:
            self.packed.clear()
            self.size = 0
        new = list(words.difference(self.packed))
        ids = self.vocabulary.encode_words([SPACE + w for w in new])
        self.packed.update(zip(new, ids, strict=True))
        self.size += ENTRY_BYTES * len(new) + sum(map(len, new)) + sum(map(len, ids))
        begin, end = (np.array([i], "<u4").tobytes() for i in (BEGIN, END))
        return [b"".join([begin, *map(self.packed.__getitem__, words), end]) for words in split]


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> WordCachingEncoder:
    """The encoder of a model, kept while a Python worker goes from task to task."""
    return WordCachingEncoder(PieceVocabulary(model))


def read_model(spark: SparkSession, path: str) -> bytes:
    """The model file's content, from any path that Spark can read."""
    return spark.read.format("binaryFile").load(path).select("content").first()[0]


def encode_pieces(df: DataFrame, model: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens`` to every row.

    Each whole text is encoded, with the begin and end ids around it. A null or empty text has just
    those two. ``keep`` names the columns to carry along. Columns with a new name are replaced.
    """

    def make():
        encoder = encoder_of(model)

        def encode(column):
            packed = encoder.encode([t or "" for t in column.to_pylist()])
            return [packed, [len(p) // 4 for p in packed]]

        return encode

    return with_arrow_columns(df, text, "token_ids binary, n_tokens bigint", make, keep)


def decode_pieces(df: DataFrame, model: bytes, ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the text of the packed ids in column ``ids``; null ids decode to an empty text."""

    def make():
        vocabulary = encoder_of(model).vocabulary
        return lambda column: [[vocabulary.decode(np.frombuffer(p or b"", "<u4")) for p in column.to_pylist()]]

    return with_arrow_columns(df, ids, "decoded string", make, keep)

"""SentencePiece BPE encoding and decoding by backtracking over longest matches."""

from __future__ import annotations

import gc
import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from microsurvey.llm.common import batch_texts, table

#: Chunks (words with their leading spaces) in each of the two generations that
#: a worker remembers.
REMEMBERED_CHUNKS = 150_000
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6


class PieceTokenizer:
    """Encodes and decodes as the sentencepiece library does with a BPE model
    with identity normalisation and byte fallback.

    Characters merge by the score of the piece that they form. Instead of
    merging, ``encode_chunk`` walks from left to right: it takes the longest
    piece that starts here and may stand after the piece before it, and steps
    back when none does. Two pieces may stand side by side if merging their
    joined text gives them again. A bitfield marks positions from which no
    way led on, so that none is tried twice. The piece of a space is ``▁``.
    """

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or not spec.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with identity normalisation, a space in front and byte fallback are supported")
        pieces = [(i, p.piece.replace("▁", " "), p) for i, p in enumerate(spec.pieces)]
        self.scores = {text: p.score for _, text, p in pieces if p.type == _NORMAL}
        self.ids = {text: i for i, text, p in pieces if p.type == _NORMAL}
        self.byte_ids = [i for i, _, p in pieces if p.type == _BYTE]
        self.end_id = next((i for i, _, p in pieces if p.piece == "</s>"), -1)
        self.bytes_of = [text.encode() if p.type == _NORMAL else bytes([int(text[1:-1], 16)]) if p.type == _BYTE else " ⁇ ".encode() if p.type == _UNKNOWN else b"" for _, text, p in pieces]
        self.raw_bytes = np.isin(np.arange(len(pieces)), self.byte_ids)
        joined = {c for text in self.ids if len(text) > 1 for c in text}
        if any(" " in text.lstrip(" ") for text in self.ids):
            raise ValueError("a piece that goes on after a space inside isn't supported")
        alone = re.escape("".join(c for c in map(chr, range(128)) if c not in joined and c != " "))
        self.chunks = re.compile(f"[{alone}]| *[^ {alone}]+| +")
        self.neighbours = {text[i : i + 2] for text in self.ids for i in range(len(text) - 1)}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        halves = {text: self.merged(text, 2) for text in self.ids if len(text) > 1 and self.merged(text) == [text]}
        if any(len(half) > 1 and self.scores[half] < self.scores[text] for text, both in halves.items() for half in both):
            raise ValueError("a piece that merges before its own parts isn't supported")
        self.usable = {text for text in self.ids if len(text) == 1 or text in halves}
        self.matches = ahocorasick.Automaton()
        for text in halves:  # a single character always matches
            self.matches.add_word(text, len(text))
        self.matches.make_automaton()
        self.right_edge = {text: self._edge(text, halves, 1) for text in self.usable}
        self.left_edge = {text: self._edge(text, halves, 0) for text in self.usable}
        self.fits = lru_cache(1 << 16)(self._fits)

    def _edge(self, text: str, halves: dict[str, list[str]], side: int) -> list[tuple[str, float]]:
        """What stands at one end of a piece while it is being merged, from
        its last character on, each with the score of the merge that ends it."""
        edge = [(text, -np.inf)]
        while text in halves:
            edge.append((halves[text][side], self.scores[text]))
            text = halves[text][side]
        return edge[::-1]

    def _fits(self, a: str, b: str) -> bool:
        """Whether merging the joined text of two pieces gives them again: at
        no time does a merge across their border come before both next merges
        beside it. Any piece may come first."""
        if not a:
            return True
        left, right, score = self.right_edge.get(a) or [(a, -np.inf)], self.left_edge.get(b) or [(b, -np.inf)], self.scores.get
        i = j = 0
        while True:
            (x, until_x), (y, until_y) = left[i], right[j]
            across = score(x + y)
            if across is not None and across > until_x and across >= until_y:
                return False
            if until_x >= until_y:
                if until_x == -np.inf:
                    return True
                i += 1
            else:
                j += 1

    def merged(self, text: str, least: int = 1) -> list[str]:
        """Pieces of a short text by merging the best pair first, of equal
        ones the leftmost, until ``least`` are left."""
        parts, scores = list(text), self.scores
        while len(parts) > least:
            score, i = max((scores.get(parts[i] + parts[i + 1], -np.inf), -i) for i in range(len(parts) - 1))
            if score == -np.inf:
                break
            parts[-i : 2 - i] = [parts[-i] + parts[1 - i]]
        return parts

    def pieces(self, chunk: str) -> list[str]:
        if chunk in self.usable:
            return [chunk]
        if not chunk.strip(" "):
            return self.spaces(len(chunk))
        n, usable, fits = len(chunk), self.usable, self.fits
        longest = [1] * (n + 1)
        for end, size in self.matches.iter(chunk):  # of equal starts the longest comes last
            longest[end + 1 - size] = size
        size = longest[0]
        failed, at, path, before = 0, size, [chunk[:size]], chunk[:size]
        while at < n:
            size = longest[at]
            piece = chunk[at : at + size]
            while not fits(before, piece) or failed >> at + size & 1:
                size -= 1
                while not size:  # no way leads on from here
                    failed |= 1 << at
                    size = len(path.pop())
                    at -= size
                    size -= 1
                    before = path[-1] if path else ""
                piece = chunk[at : at + size]
                while size > 1 and piece not in usable:
                    size -= 1
                    piece = piece[:-1]
            path.append(piece)
            before = piece
            at += size
        return path

    @lru_cache(1 << 12)
    def spaces(self, n: int) -> list[str]:
        """A run of spaces has pieces of equal score, for which neighbours do
        not settle the order of merges; long runs repeat the longest piece."""
        most = max((len(text) for text in self.ids if not text.strip(" ")), default=1)
        return [" " * most] * max(0, n // most - 1) + self.merged(" " * (n - most * max(0, n // most - 1)))

    def chunk_ids(self, chunk: str) -> bytes:
        """Packed ids of a chunk, from memory if it came lately. When the newer
        generation is full it becomes the older one, so chunks in use stay. A
        last character that no piece holds after the one before it, such as a
        comma, stands alone: words are remembered without it as well."""
        packed = self.known.get(chunk) or self.older.get(chunk)
        if not packed and len(chunk) > 1 and chunk[-2:] not in self.neighbours:
            word = chunk[:-1]
            packed = self.known.get(word) or self.older.get(word) or self._remembered(word, self.packed(self.pieces(word)))
            packed += self.packed([chunk[-1]])
        return self._remembered(chunk, packed or self.packed(self.pieces(chunk)))

    def packed(self, pieces: list[str]) -> bytes:
        ids = list(map(self.ids.get, pieces))
        if None in ids:
            ids = [i for piece in pieces for i in ([self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()])]
        return array("i", ids).tobytes()

    def _remembered(self, chunk: str, packed: bytes) -> bytes:
        if len(self.known) >= REMEMBERED_CHUNKS:
            self.older, self.known = self.known, {}
        if len(chunk) < 64:
            self.known[chunk] = packed
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text, without an end id; none for null or empty text."""
        if not text:
            return np.zeros(0, np.int32)
        known, new = self.known, self.chunk_ids
        return np.frombuffer(b"".join([known.get(c) or new(c) for c in self.chunks.findall(" " + text.replace("▁", " "))]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; bytes that are no UTF-8 become U+FFFD each."""
        ids = np.asarray(ids)
        table = self.bytes_of
        data = b"".join([table[i] for i in ids.tolist()])
        try:
            text = data.decode()
        except UnicodeDecodeError:
            text = "".join([_lenient(data[a:b]) for a, b in self._runs(ids)])
        return text[1:] if text[:1] == " " and not (len(ids) and self.raw_bytes[ids[0]]) else text

    def _runs(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """Byte ranges of the runs of byte ids and of what lies between."""
        ends = np.cumsum([len(self.bytes_of[i]) for i in ids])
        cuts = np.flatnonzero(np.diff(self.raw_bytes[ids].astype(np.int8)))
        marks = [0, *ends[cuts].tolist(), int(ends[-1])]
        return list(zip(marks, marks[1:], strict=False))


def _lenient(data: bytes) -> str:
    out, at = [], 0
    while at < len(data):
        try:
            return "".join(out) + data[at:].decode()
        except UnicodeDecodeError as e:
            out += [data[at : at + e.start].decode(), "�"]
            at += e.start + 1
    return "".join(out)


@lru_cache(2)
def _loaded(name: str) -> PieceTokenizer:
    with open(SparkFiles.get(name), "rb") as f:
        tokenizer = PieceTokenizer(f.read())
    gc.freeze()  # its tables stay, so later collections needn't visit them
    return tokenizer


def _shipped(spark: SparkSession, model_file: str) -> str:
    """Send the model file (under a megabyte) to the executors once."""
    batch_texts(spark)
    name = os.path.basename(model_file)
    if name not in {os.path.basename(f) for f in spark.sparkContext.listFiles}:
        spark.sparkContext.addFile(model_file)
    return name


def encoded(spark: SparkSession, text: Column, model_file: str, end: bool = True) -> Column:
    """Ids of a text column as array<int>, with the end id last if wanted.
    Null and empty texts have no ids but the end id."""
    name = _shipped(spark, model_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer = _loaded(name)
        tail = np.array([tokenizer.end_id] if end else [], np.int32)
        offsets, parts = [0], []
        for text in texts:
            ids = tokenizer.encode(text.as_py())
            parts += [ids, tail]
            offsets.append(offsets[-1] + len(ids) + len(tail))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts) if parts else [], pa.int32()))

    return encode(text)


def decoded(spark: SparkSession, ids: Column, model_file: str) -> Column:
    """Text of a column of ids; null for null. Control ids have no text."""
    name = _shipped(spark, model_file)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        tokenizer, values, offsets = _loaded(name), np.asarray(rows.values), np.asarray(rows.offsets)
        return pa.array([tokenizer.decode(values[a:b]) if ok else None for a, b, ok in zip(offsets, offsets[1:], rows.is_valid().to_pylist(), strict=False)], pa.string())

    return decode(ids)


def tokenized_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from
    them, to compare tokenizations between runs and systems. The model is
    ``piece_bpe_32k.model`` in $TOKENIZER_DIR unless given."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = table(spark, folder, "documents").select("doc_id", encoded(spark, F.col("text"), model_file).alias("ids"))
    digest = lambda s: F.sha2(s, 256)
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        digest(decoded(spark, F.col("ids"), model_file)).alias("decoded_sha256"),
    )

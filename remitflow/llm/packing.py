"""Packing documents into training sequences beside related documents.

Documents are tokenized once and packed shard by shard.  A shard's inverted index
ranks its unused documents against the one that opens a sequence (BM25 over token
ids, with document frequencies from the whole table), and the best ones follow it
until the sequence is full.  What does not fit opens the next sequence.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm.batches import pieces, saved, texts_of
from remitflow.sources import tables

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1
#: A shard closes at this many tokens or documents, whichever comes first.
SHARD_TOKENS = 1 << 21
SHARD_DOCS = 2048
#: The seed's most telling tokens, by BM25 weight, that look for neighbours.
QUERY_TOKENS = 32
K1, B = 1.2, 0.75

_CACHED_WORDS = 800_000

# Latin words whose pieces (letter runs, single digits, runs of other signs) can be
# told without the tokenizer's own splitter; contractions, special tokens and
# fractions are left to it.
_PLAIN = re.compile("[^\\s'<\u00b2\u00b3\u00b9\u00bc-\u00be\u0130\u0180-\U0010ffff]+")
_PIECES = re.compile(r"[^\W\d_]+|\d|[\W_]+")
# Byte-level vocabularies write each byte as a printable character: itself if it
# is one in Latin-1, else the next free one from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: b for b in _PRINTABLE} | {
    b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)
}

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of words seen before.

    The tokenizer splits at white space before anything else, so a text's ids are
    its words' ids in a row.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.ids: dict[bytes, bytes] = {b"": b""}

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers, the end id last."""
        # bytes.lower() changes A-Z only, which the tokenizer lower-cases as well.
        split = [t.lower().replace(b"\n", b" ").split(b" ") for t in texts]
        if len(self.ids) > _CACHED_WORDS:
            self.ids = {b"": b""}
        for word in set().union(*split).difference(self.ids):
            self.ids[word] = self._piece(word.decode()) if word.isalpha() else self._encode(word)
        end = END_ID.to_bytes(4, "little")
        return [b"".join(map(self.ids.__getitem__, words)) + end for words in split]

    def _encode(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if not _PLAIN.fullmatch(text):
            return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        pieces = _PIECES.findall(text.lower())
        return b"".join([self.ids.get(p.encode()) or self._piece(p) for p in pieces])

    def _piece(self, piece: str) -> bytes:
        chars = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_CHARS)
        return self._packed([t.id for t in self.tokenizer.model.tokenize(chars)])

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)


_tokenizers: dict[str, WordTokenizer] = {}


def tokenized(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and the ids of each text; null texts have the end id only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept by the worker process for its next task, so that common words stay known.
        encode = _tokenizers.setdefault(tokenizer_path, None) or WordTokenizer(tokenizer_path)
        _tokenizers[tokenizer_path] = encode
        for batch in batches:
            for piece in pieces(batch, "text"):
                ids = encode(texts_of(piece.column("text")))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def _token_spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents have each token; the row of token -1 counts documents, -2 their tokens."""
    for batch in batches:
        docs = [np.frombuffer(x, "<u4") for x in batch.column("ids").to_pylist()]
        spread = np.bincount(np.concatenate([np.unique(d) for d in docs])) if docs else np.zeros(0, int)
        seen = np.flatnonzero(spread)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.append(seen, [-1, -2]), pa.int64()),
                pa.array(np.append(spread[seen], [len(docs), sum(map(len, docs))]), pa.int64()),
            ],
            ["token", "n"],
        )


class Shard:
    """A few documents' ids with an inverted index over them."""

    def __init__(self, doc_ids: list, docs: list[np.ndarray], rarity: np.ndarray, mean_tokens: float):
        self.doc_ids, self.docs = doc_ids, docs
        lengths = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(len(docs)), lengths)
        pairs, times = np.unique(np.concatenate(docs).astype(np.int64) * len(docs) + owner, return_counts=True)
        token, self.posting = np.divmod(pairs, len(docs))
        weight = times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[self.posting] / mean_tokens))
        self.weight = weight * rarity[token]
        self.first = np.searchsorted(token, np.arange(token[-1] + 2))
        # The same postings by document, for reading a seed's most telling tokens.
        order = np.lexsort((-self.weight, self.posting))
        self.telling = token[order]
        self.doc_first = np.searchsorted(self.posting[order], np.arange(len(docs) + 1))

    def neighbours(self, seed: int) -> np.ndarray:
        """Documents that share the seed's most telling tokens, best first."""
        start, end = self.doc_first[seed], self.doc_first[seed + 1]
        query = self.telling[start : min(end, start + QUERY_TOKENS)]
        rows = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in query])
        score = np.bincount(self.posting[rows], self.weight[rows], len(self.docs))
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]

    def order(self) -> Iterator[int]:
        """Every document once, each sequence's opener followed by its neighbours."""
        unused, room = np.ones(len(self.docs), bool), 0
        for seed in range(len(self.docs)):
            if not unused[seed]:
                continue
            unused[seed] = False
            yield seed
            current, room = seed, (room - len(self.docs[seed])) % SEQUENCE_TOKENS
            while room:
                for near in self.neighbours(current):
                    if unused[near]:
                        unused[near] = False
                        yield int(near)
                        fits = len(self.docs[near]) <= room
                        room = (room - len(self.docs[near])) % SEQUENCE_TOKENS
                        if not fits or not room:
                            current = near  # its rest opens the next sequence
                            break
                else:
                    break

    def pieces(self, first_sequence: int) -> Iterator[tuple]:
        """The shard's ids cut into full sequences, and the rest into powers of two."""
        left = sum(map(len, self.docs))
        sequence, offset, size = first_sequence, 0, 0
        for k in self.order():
            ids, start = self.docs[k], 0
            while start < len(ids):
                if offset == size:
                    sequence, offset = sequence + (size > 0), 0
                    size = SEQUENCE_TOKENS if left >= SEQUENCE_TOKENS else 1 << (left.bit_length() - 1)
                    left -= size
                length = min(size - offset, len(ids) - start)
                yield self.doc_ids[k], start, length, ids[start : start + length].tobytes(), len(ids), sequence, offset
                start, offset = start + length, offset + length


def pack(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The training sequences in pieces: each one's ids, document, sequence and place there.

    ``ids`` holds little-endian unsigned 32-bit numbers; a sequence is its pieces'
    ids in the order of ``offset``.
    Every sequence is full (SEQUENCE_TOKENS ids) or, for a shard's last ids, a
    power of two long, so none needs padding.  Each id of each row of
    ``documents`` is in exactly one piece; null and empty texts consist of the end
    id.  Repeated rows are packed each.  ``tokenizer_path`` defaults to
    TOKENIZER_FILE in the folder that TOKENIZER_DIR names.
    """
    spark = documents.sparkSession
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = saved(spark, tokenized(documents, path), "token-ids")
    spread = docs.mapInArrow(_token_spread, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = dict(spread.toPandas().itertuples(index=False))  # one row for each entry of the vocabulary at most
    n_docs, n_tokens = counts.pop(-1, 0), counts.pop(-2, 0)
    rarity = np.zeros(max(counts, default=0) + 1, np.float32)
    for token, n in counts.items():
        rarity[token] = np.log(1 + (n_docs - n + 0.5) / (n + 0.5))
    shared = spark.sparkContext.broadcast((rarity, n_tokens / max(1, n_docs)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        for doc_ids, ids in _shards(batches):
            rows = list(Shard(doc_ids, ids, *shared.value).pieces(sequence))
            sequence = rows[-1][5] + 1
            fields = [c.split() for c in PIECE_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(c, pa.binary() if kind == "binary" else pa.int64())
                    for c, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)
                ],
                [name for name, _ in fields],
            )

    return docs.mapInArrow(run, PIECE_SCHEMA)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    doc_ids, docs, size = [], [], 0
    for batch in batches:
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if docs and (size + len(ids) // 4 > SHARD_TOKENS or len(docs) == SHARD_DOCS):
                yield doc_ids, docs
                doc_ids, docs, size = [], [], 0
            doc_ids.append(doc_id)
            docs.append(np.frombuffer(ids, "<u4"))
            size += len(ids) // 4
    if docs:
        yield doc_ids, docs


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of all documents goes in the sequences, with a checksum of its ids."""
    packed = pack(tables.read_table(spark, tables_dir, "documents"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

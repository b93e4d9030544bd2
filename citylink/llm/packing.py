"""Packing documents into fixed-length training sequences of even cost.

A piece of ``n`` tokens costs a linear part (layers that work token by token) and a quadratic part
(attention within the piece). Documents go into sequences from the longest to the shortest, each
to the cheapest sequence that has room for it; so long documents, whose attention is dear, spread
over the sequences, and short ones fill the gaps. A document longer than a sequence first gives
off full sequences. One that fits nowhere whole is cut over the cheapest sequences with room.

Each task packs its own rows, in blocks of bounded size, so nothing is shuffled and a lost task
comes out the same when it runs again. A block of ``T`` tokens fills ``T // capacity`` sequences to
the last token. Its rest goes into sequences whose lengths are powers of two, which training runs
without padding; so there is no padding at all.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylink.llm.bpe import SPLIT, Encoder, MergeRules

CAPACITY = 2048
END_OF_TEXT = 1
BLOCK_TOKENS = 1 << 22
#: Cost of a token's place in the layers, and of a pair of tokens in attention, in equal units.
TOKEN_COST, PAIR_COST = 1.0, 1 / 2048

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A compiled tokenizer of a byte-level vocabulary file, kept by the Python worker."""
    rules = MergeRules(path)
    special = set(rules.special.values())
    ranks = {data: token for token, data in enumerate(rules.token_bytes) if token not in special}
    return tiktoken.Encoding("packing", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens=rules.special)


@lru_cache(maxsize=2)
def load_patient_encoder(path: str) -> Encoder:
    """A streaming encoder that remembers the stretches it met, as endless runs repeat the same few."""
    encoder = Encoder(MergeRules(path))
    encoder._tokens = lru_cache(maxsize=1 << 12)(encoder._tokens)
    return encoder


def encode(text: str, path: str) -> np.ndarray:
    """Token ids of a text as little-endian unsigned 32-bit integers.

    The compiled tokenizer refuses texts with a million white-space characters in a row; the
    streaming encoder, slower but without limits, gives the same ids.
    """
    try:
        return np.array(load_tokenizer(path).encode(text, allowed_special="all"), "<u4")
    except ValueError:
        return load_patient_encoder(path).encode(text)


def cost(length):
    """Estimated cost of a piece of ``length`` tokens."""
    return TOKEN_COST * length + PAIR_COST * length * length


def assign(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` of documents of these lengths.

    Every token lies in one piece. Equal lengths go in the order given, equal costs to the first
    sequence.
    """
    pieces, rests = [], []
    full, rest = divmod(sum(lengths), capacity)
    sequences = 0
    for doc, length in enumerate(lengths):
        whole = length // capacity
        for i in range(whole):
            pieces.append((doc, i * capacity, capacity, sequences, 0))
            sequences += 1
        if length % capacity:
            rests.append((doc, whole * capacity, length % capacity))
    room = np.array([capacity] * (full - sequences) + [1 << b for b in range(rest.bit_length()) if rest >> b & 1], "i8")
    used, costs = np.zeros(len(room), "i8"), np.zeros(len(room))
    for doc, start, length in sorted(rests, key=lambda r: -r[2]):
        while length:
            fits = room >= length
            fits = fits if fits.any() else room > 0
            at = int(np.where(fits, costs, np.inf).argmin())
            part = min(length, int(room[at]))
            pieces.append((doc, start, part, sequences + at, int(used[at])))
            room[at] -= part
            used[at] += part
            costs[at] += cost(part)
            start, length = start + part, length - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                   text_col: str = "text", with_tokens: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, one row per piece.

    A document is its text's tokens (none for a null or empty text) and an end token. Columns:
    ``doc_id``; ``start``, the document's tokens before the piece; ``length``; ``ids_crc32``, the
    checksum of its ids as little-endian 32-bit integers; ``doc_tokens``; ``sequence_id`` and the
    piece's ``offset`` there. With ``with_tokens`` also ``tokens array<int>``. Repeated rows are
    packed as often as they occur; other columns are not read.
    """
    end = END_OF_TEXT.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        ids, tokens, held = [], [], 0

        def pack() -> pa.RecordBatch:
            nonlocal sequence
            lengths = [len(t) // 4 for t in tokens]
            rows = assign(lengths, capacity)
            doc, start, length, place, offset = map(np.array, zip(*rows))
            parts = [memoryview(tokens[d])[4 * s:4 * (s + n)] for d, s, n, _, _ in rows]
            columns = [pa.array([ids[d] for d in doc], pa.int64()), start, length,
                       np.fromiter(map(zlib.crc32, parts), "i8", len(parts)),
                       np.array(lengths, "i8")[doc], place + sequence, offset]
            if with_tokens:
                columns.append(pa.array([np.frombuffer(p, "<i4") for p in parts], pa.list_(pa.int32())))
            sequence += int(place.max()) + 1
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                found = encode(text.as_py() or "", tokenizer)
                ids.append(key.as_py())
                tokens.append(found.tobytes() + end)
                held += len(found) + 1
                if held >= BLOCK_TOKENS:
                    yield pack()
                    ids, tokens, held = [], [], 0
        if ids:
            yield pack()

    schema = SCHEMA + ", tokens array<int>" * with_tokens
    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)

"""Byte-pair encoding as a streaming transducer, and decoding back to text.

A merge decides about the bytes beside it, so how a text is tokenised at one place can depend on
what follows, but only so far. :class:`MergeRules` computes that distance from the merge list. The
encoder keeps a window of the coming bytes, merges within it, and emits a token as soon as the
distance behind it lies within the window: no later byte can change it. Memory stays constant
however long a text is. Text is cut at spaces before words for the same reason: the split pattern
always starts a new piece there.

Decoding maps ids to their bytes and feeds them to an incremental UTF-8 decoder, which holds back
an unfinished character until its last byte arrives.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import regex
from pyspark.sql import DataFrame

from citylink.llm.common import map_texts

#: How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space that always starts a new piece: between two characters that aren't white space.
CUT = regex.compile(r"(?<=\S) (?=\S)")
#: White space after a space, or a space at the end: such texts can't be cut at every space.
RAGGED = regex.compile(r" (?:\s|\Z)")
SLICE = 1 << 16
CACHED_PIECES = 250_000
LONGEST_CACHED = 64


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class MergeRules:
    """The vocabulary and merges of a byte-level BPE file, with their sufficient lookahead."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        shown = _byte_letters()
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes: list[bytes] = [b""] * size
        for text, token in vocab.items():
            if text not in self.special:
                self.token_bytes[token] = bytes(shown[c] for c in text)
        for text, token in self.special.items():
            self.token_bytes[token] = text.encode()
        self.byte_ids = [0] * 256
        for letter, byte in shown.items():
            self.byte_ids[byte] = vocab[letter]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        # reach[t]: bytes after token t that decide whether t forms and stays as it is, as far as
        # the rules read so far can tell. Rules come in order of rank, so one pass suffices.
        reach = [0] * size
        for rank, rule in enumerate(spec["model"]["merges"]):
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            a, b, new = vocab[left], vocab[right], vocab[left + right]
            self.merges[a, b] = (rank, new)
            length = len(self.token_bytes[b])
            formed = max(reach[b], reach[a] - length)
            reach[a] = max(reach[a], length + reach[b])
            reach[new] = max(reach[new], formed)
        self.lookahead = max(reach)
        self.longest = max(map(len, self.token_bytes))


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others follow from code point 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Pieces(dict):
    """Token ids (as bytes) of the pieces met lately; forgets all when full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class _Neighbours(dict):
    """Whether two tokens may stand side by side; -1 stands for the start of a piece."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, pair: tuple[int, int]) -> bool:
        tokens = [t for t in pair if t >= 0]
        data = b"".join(map(self.encoder.rules.token_bytes.__getitem__, tokens))
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[pair] = fits = self.encoder.merge(data) == tokens
        return fits


class Encoder:
    """Turns texts into token ids; ids are passed on as little-endian unsigned 32-bit integers."""

    def __init__(self, rules: MergeRules):
        self.rules = rules
        self.window = 2 * rules.lookahead + rules.longest + 64
        self.words = _Pieces(self._word)
        self.after_space = _Pieces(lambda piece: (self._word if piece.isalpha() else self._split)(" " + piece))
        self.neighbours = _Neighbours(self)
        self.ids_of = {data: token for token, data in enumerate(rules.token_bytes) if token not in rules.special.values()}
        self.specials = regex.compile("|".join(map(regex.escape, rules.special))) if rules.special else None

    def encode(self, text: str) -> np.ndarray:
        """All token ids of a text."""
        return np.frombuffer(b"".join(self.stream(text)), "<u4")

    def stream(self, text: str) -> Iterator[bytes]:
        """Token ids of a text, part by part."""
        if self.specials is None:
            yield from self._plain(text)
            return
        start = 0
        for found in self.specials.finditer(text):
            yield from self._plain(text[start:found.start()])
            yield self.rules.special[found.group()].to_bytes(4, "little")
            start = found.end()
        yield from self._plain(text[start:] if start else text)

    def _plain(self, text: str) -> Iterator[bytes]:
        start = 0
        while len(text) - start > SLICE and (cut := CUT.search(text, start + SLICE)):
            yield self._part(text[start:cut.start()])
            start = cut.start()
        yield self._part(text[start:])

    def _part(self, text: str) -> bytes:
        if RAGGED.search(text):
            return self._split(text)
        first, *rest = text.split(" ")
        return self._split(first) + b"".join(map(self.after_space.__getitem__, rest))

    def _split(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, SPLIT.findall(text)))

    def _word(self, word: str) -> bytes:
        data, out, start = word.encode(), [], 0
        while len(data) - start > self.window:
            at, settled = start, start + self.window - self.rules.lookahead
            for token in self._tokens(data[start:start + self.window]):
                at += len(self.rules.token_bytes[token])
                if at > settled:
                    break
                out.append(token)
                start = at
        out += self._tokens(data[start:])
        return pack(f"<{len(out)}I", *out)

    def _tokens(self, data: bytes) -> list[int]:
        """Tokens of a few bytes, from left to right.

        A row of tokens is what the merges make of its bytes exactly when each two neighbours are
        what the merges make of theirs. So the longest token that may stand beside the last one is
        taken, and taken back if nothing may follow it. A position has one row of tokens before
        it, so one that led nowhere is never tried again.
        """
        size, longest, find, fits = len(data), self.rules.longest, self.ids_of.get, self.neighbours
        out, starts, dead, last = [], [], set(), -1
        start, end = 0, min(size, longest)
        while start < size:
            while end > start:
                token = find(data[start:end])
                if token is not None and end not in dead and fits[last, token]:
                    out.append(token)
                    starts.append(start)
                    last, start, end = token, end, min(size, end + longest)
                    break
                end -= 1
            else:
                dead.add(start)
                out.pop()
                end, start = start - 1, starts.pop()
                last = out[-1] if out else -1
        return out

    def merge(self, data: bytes) -> list[int]:
        """Apply the merges to a few bytes as they are defined: lowest rank first, then leftmost."""
        ids = [self.rules.byte_ids[b] for b in data]
        n, merges = len(ids), self.rules.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*found, i, ids[i], ids[i + 1]) for i in range(n - 1) if (found := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, new, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue  # one of the two has merged with another neighbour
            ids[i], ids[j] = new, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((new, ids[k])):
                    heapq.heappush(heap, (*found, i, new, ids[k]))
            if (h := before[i]) >= 0 and (found := merges.get((ids[h], new))):
                heapq.heappush(heap, (*found, h, ids[h], new))
        return [t for t in ids if t >= 0]


class Decoder:
    """Turns token ids back into text, part by part; ill-formed bytes become U+FFFD."""

    def __init__(self, rules: MergeRules):
        self.bytes_of = rules.token_bytes.__getitem__

    def stream(self, parts: Iterable[list[int]]) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in parts:
            yield state.decode(b"".join(map(self.bytes_of, ids)))
        yield state.decode(b"", True)


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, kept for the later tasks of a Python worker."""
    return Encoder(MergeRules(path))


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``(doc_id, tokens array<int>)``; null and empty texts have none."""
    def work():
        encoder = load_encoder(tokenizer)
        return lambda ids, texts: {"doc_id": ids, "tokens": [encoder.encode(t).astype("i4") for t in texts]}

    return map_texts(docs, id_col, text_col, "doc_id long, tokens array<int>", work)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Text of every row of :func:`encode_documents`: ``(doc_id, text)``."""
    import pyarrow as pa

    def run(batches):
        decoder = Decoder(load_encoder(tokenizer).rules)
        for batch in batches:
            texts = ["".join(decoder.stream([ids or []])) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id long, text string")


def token_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode its ids again, and return digests of both.

    Ids flow from the encoder into the decoder part by part, so neither the ids nor the decoded
    text of a document are ever held whole. Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of
    the decimal ids joined by commas) and ``decoded_sha256`` (of the text in UTF-8). A null text
    counts as empty.
    """
    def work():
        encoder = load_encoder(tokenizer)
        decoder = Decoder(encoder.rules)
        decimal = list(map(str, range(len(encoder.rules.token_bytes)))).__getitem__

        def digest(text: str) -> tuple[int, str, str]:
            count, of_ids, of_text = 0, hashlib.sha256(), hashlib.sha256()

            def parts():
                nonlocal count
                for part in encoder.stream(text):
                    if part:
                        ids = np.frombuffer(part, "<u4").tolist()
                        of_ids.update(("," * bool(count) + ",".join(map(decimal, ids))).encode())
                        count += len(ids)
                        yield ids

            for decoded in decoder.stream(parts()):
                of_text.update(decoded.encode())
            return count, of_ids.hexdigest(), of_text.hexdigest()

        def each(ids, texts):
            n, a, b = zip(*map(digest, texts))
            return {"doc_id": ids, "n_tokens": n, "ids_sha256": a, "decoded_sha256": b}

        return each

    return map_texts(docs, id_col, text_col,
                     "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", work)

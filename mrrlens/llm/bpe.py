"""Byte-pair encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array. In each round, every word's
lowest-ranked adjacent pair is found by binary search over the sorted pair keys
of the merge table, and all its occurrences are merged; words without a
mergeable pair are finished. Only words not met before by a Python worker go
through the rounds, so the cost of a corpus follows its vocabulary.

The tokenizer file is a JSON definition of a byte-level BPE with an end-of-word
suffix, NFC and lower-case normalisation and white space dropped between words.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlens.functions.arrow_maps import map_batches
from mrrlens.llm.arrow_maps import text_slices, texts_of

WORD_TOKENIZER = "word_bpe_49k.json"
# A Python worker forgets its known chunks beyond this number, which bounds its memory.
KNOWN_CHUNKS = 100_000
# Longer chunks, as in texts without spaces, seldom come again and are not kept.
LONGEST_KNOWN = 100
SPACES = regex.compile(r"[^\S\x1c-\x1f]+")
NO_RANK = np.iinfo(np.int64).max
PAIR_BASE = 1 << 32


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in visible)
    shifted = {b: chr(0x100 + i) for i, b in enumerate(hidden)}
    return [shifted.get(b, chr(b)) for b in range(256)]


def chunks_of(text: str) -> list[str]:
    """The text split at white space; the separators U+001C to U+001F are no white space here."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return SPACES.sub(" ", text).strip(" ").split(" ")
    return text.split()


def fold(text: str) -> str:
    """Composed and lower-cased by character: a capital sigma never takes its final form."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class BpeCodec:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = dict(sorted(((i, t) for t, i in {**vocab, **self.special}.items())))
        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars], dtype=np.int64)
        self.final = np.array([vocab[c + suffix] for c in chars], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, merged = (np.array(x, dtype=np.int64) for x in zip(
            *((vocab[a], vocab[b], vocab[a + b]) for a, b in merges), strict=True))
        keys = left * PAIR_BASE + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, merged[order]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = regex.compile(split["pattern"]["Regex"])
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")")
        self.forget()

    def look_up(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray):
        """Rank and merged symbol of the pairs that begin at the given places."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] * PAIR_BASE + symbols[after]
        row = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        found = (self.keys[row] == pair) & (word[at] == word[after]) & (after > at)
        return np.where(found, self.ranks[row], NO_RANK), self.merged[row]

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word (normalised, not empty), by merge rounds over all words."""
        raw = [w.encode("utf-8", "replace") for w in words]
        lengths = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.final[data[ends]]
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        rank, merged = self.look_up(symbols, word, np.arange(len(symbols)))
        finished = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            done = lowest == NO_RANK
            finished.append((word[done], symbols[done]))
            hits = np.flatnonzero((rank == lowest) & ~done)
            # Of overlapping equal pairs, such as in "aaa", the leftmost merges first.
            run = np.diff(hits, prepend=-2) != 1
            first = np.maximum.accumulate(np.where(run, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - first) % 2 == 0]
            symbols[hits] = merged[hits]
            keep = ~done
            keep[hits + 1] = False
            place = np.cumsum(keep)[hits] - 1
            symbols, word, rank, merged = (x[keep] for x in (symbols, word, rank, merged))
            # Only pairs that hold a new symbol have to be looked up again.
            changed = np.concatenate([place, place[place > 0] - 1])
            rank[changed], merged[changed] = self.look_up(symbols, word, changed)
        owner = np.concatenate([w for w, _ in finished])
        order = np.argsort(owner, kind="stable")
        ids = np.concatenate([s for _, s in finished])[order].astype("<u4").tobytes()
        stops = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def words_of(self, chunk: str) -> list[str]:
        """Normalised words and special strings of a chunk of text free of white space."""
        found = []
        for piece in self.special_pattern.split(chunk) if "<" in chunk else (chunk,):
            found += [piece] if piece in self.special else self.word_pattern.findall(fold(piece))
        return found

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks of text free of white space that are not known yet."""
        single = {c: w for c in chunks if (w := fold(c)).isalpha()}
        mixed = {c: self.words_of(c) for c in chunks if c not in single}
        if new := list(set(single.values()).union(*mixed.values()) - self.words.keys()):
            self.words.update(zip(new, self.merge_words(new), strict=True))
        self.known.update(zip(single, map(self.words.__getitem__, single.values()), strict=True))
        for chunk, words in mixed.items():
            self.known[chunk] = b"".join(map(self.words.__getitem__, words))

    def forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.words = {t: i.to_bytes(4, "little") for t, i in self.special.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [chunks_of(t) for t in texts]
        if len(self.known) > KNOWN_CHUNKS:
            self.forget()
        if new := set().union(*split) - self.known.keys():
            self.learn(new)
        encoded = [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]
        for chunk in new:
            if len(chunk) > LONGEST_KNOWN:
                del self.known[chunk]
                for word in self.words_of(chunk):
                    if len(word) > LONGEST_KNOWN:
                        self.words.pop(word, None)
        return encoded

    def decode(self, ids: bytes) -> str:
        """Text of token ids: their strings, end-of-word marks included, space-joined."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load_codec(path: str) -> BpeCodec:
    """The codec of a file, kept by each Python worker with the chunks it knows."""
    return BpeCodec(path)


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``(id_col, tokens array<int>)``, one row per input row.

    NULL and empty texts have no tokens; repeated rows are encoded each.
    """
    def encode(batches):
        codec = load_codec(path)
        for batch in batches:
            at = 0
            for part in text_slices(texts_of(batch.column(1))):
                ids = codec.encode(part)
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)),
                     pa.ListArray.from_arrays(pa.array(offsets), flat)], [id_col, "tokens"])
                at += len(part)

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), encode,
                       f"`{id_col}` {kind}, tokens array<int>")


def decode_documents(encoded: DataFrame, path: str, id_col: str = "doc_id",
                     tokens_col: str = "tokens") -> DataFrame:
    """Text of every token array: ``(id_col, text string)``; a NULL array gives an empty text."""
    def decode(batches):
        codec = load_codec(path)
        for batch in batches:
            texts = [codec.decode(np.array(t or [], "<u4").tobytes())
                     for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             [id_col, "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return map_batches(encoded.select(id_col, tokens_col), decode,
                       f"`{id_col}` {kind}, text string")


def round_trip_digests(docs: DataFrame, path: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Encode and decode every text; return its token count and digests of ids and decoded text.

    One row per input row: ``(id_col, n_tokens, ids_sha256, decoded_sha256)``.
    Neither ids nor texts leave the task that made them.
    """
    def digest(batches):
        codec = load_codec(path)
        for batch in batches:
            ids = [(len(x) // 4, hashlib.sha256(x).hexdigest(),
                    hashlib.sha256(codec.decode(x).encode()).hexdigest())
                   for part in text_slices(texts_of(batch.column(1))) for x in codec.encode(part)]
            counts, id_digests, text_digests = zip(*ids, strict=True) if ids else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()),
                 pa.array(text_digests, pa.string())],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        docs.select(id_col, text_col), digest,
        f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def count_tokens(encoded: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Add ``n_tokens``, the length of each token array (0 for NULL)."""
    return encoded.withColumn("n_tokens", F.coalesce(F.size(tokens_col), F.lit(0)).cast("long"))

import hashlib
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from mrrlens.llm import bpe, token_counts

PARTS = ["a", "the ", " ", "\n", "  ", "é", "É", "日本", "'S", "’ll", "ing", "İ", "Σ", "<|endoftext|>", "▁", "\x1c",
         "\x00", "😀", "12", "!?", " ", "ﬁ", "aaaa", "<s>", "\t"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    return ["", " ", "\n", "a " * 60_000, "a" * 20_000] + [
        "".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(1500)]


def table(spark, texts):
    rows = [*enumerate(texts), (-1, None), (5, texts[5])]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_encoding_and_decoding_equal_the_library(spark, texts):
    path = bpe.tokenizer_path(bpe.WORD_TOKENIZER)
    library = Tokenizer.from_file(path)
    want = {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)} | {-1: []}
    docs = table(spark, texts)
    encoded = bpe.encode_documents(docs, path)
    assert {r.doc_id: r.tokens for r in encoded.collect()} == want
    decoded = {i: library.decode(ids, skip_special_tokens=False) for i, ids in want.items()}
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded, path).collect()} == decoded
    rows = bpe.round_trip_digests(docs, path).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        ids = b"".join(i.to_bytes(4, "little") for i in want[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(want[r.doc_id]), hashlib.sha256(ids).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(decoded[r.doc_id].encode()).hexdigest()


def test_counts_equal_the_library_at_every_chunk_size(spark, texts):
    path = bpe.tokenizer_path(token_counts.PIECE_TOKENIZER)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    want = {i: len(library.encode(t)) for i, t in enumerate(texts)} | {-1: 0}
    for r in token_counts.count_tokens(table(spark, texts), path, limit=30).collect():
        assert (r.n_tokens, r.over_limit) == (want[r.doc_id], want[r.doc_id] > 30)
    transitions = token_counts.load_transitions(path)
    for i, text in enumerate(texts[5:]):
        counts = token_counts.running_counts(text, transitions, chunk_chars=1 + i % 9)
        assert counts[-1] == want[i + 5]


def test_counting_goes_on_after_forgetting(texts, monkeypatch):
    path = bpe.tokenizer_path(token_counts.PIECE_TOKENIZER)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    monkeypatch.setattr(token_counts, "KNOWN_PATHS", 50)
    monkeypatch.setattr(token_counts, "KNOWN_STATES", 80)
    transitions = token_counts.Transitions(path)
    for text in texts[5:500]:
        transitions.bound_memory()
        assert token_counts.running_counts(text, transitions)[-1] == len(library.encode(text))


def test_texts_without_spaces_are_not_kept():
    """However many long texts without spaces a worker has seen, it holds few of their characters."""
    encoder = bpe.load_codec(bpe.tokenizer_path(bpe.WORD_TOKENIZER))
    transitions = token_counts.Transitions(bpe.tokenizer_path(token_counts.PIECE_TOKENIZER))
    for i in range(30):
        text = f"x{i}" + "漢字" * 10_000 + " abc" + "é" * 500
        encoder.encode([text])
        token_counts.running_counts(text, transitions)
    for known in (encoder.known, encoder.words, transitions):
        assert sum(map(len, known)) < 50_000 and all(len(x) <= 100 for x in known)

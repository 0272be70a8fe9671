import numpy as np

from mrrlens.llm import text_arrays
from mrrlens.llm.text_arrays import blocks_of, byte_values, word_bounds, word_hashes


def test_equal_words_have_equal_hashes_wherever_they_stand(monkeypatch):
    monkeypatch.setattr(text_arrays, "STEP", 8)
    monkeypatch.setattr(text_arrays, "UP", text_arrays.UP[:8])
    monkeypatch.setattr(text_arrays, "DOWN", text_arrays.DOWN[:8])
    block = b"ab ba a-word-longer-than-many-steps  ab\tab x a-word-longer-than-many-steps ab"
    data = np.frombuffer(block, np.uint8)
    starts, ends = word_bounds((data != 32) & (data != 9))
    words = [block[s:e] for s, e in zip(starts, ends)]
    assert words == block.split()
    hashes = word_hashes(data, starts, ends, byte_values(1)).tolist()
    assert len(set(zip(words, hashes))) == len(set(hashes)) == len(set(words))


def test_blocks_hold_all_texts_and_long_ones_are_cut_at_separators():
    texts = [b"a", b"", b"one\ntwo\nthree", b"unbroken-and-long", b"b", b"c"]
    blocks = list(blocks_of(texts, b"\n", most_bytes=6))
    pieces = {}
    for numbers, places, block in blocks:
        for n, start, end in zip(numbers, places, [*places[1:] - 1, len(block)]):
            pieces.setdefault(n, []).append(block[start:end])
    assert [b"\n".join(pieces[i]) for i in range(len(texts))] == texts
    assert max(len(block) for _, _, block in blocks) == len(texts[3])
    assert not list(blocks_of([], b"\n"))

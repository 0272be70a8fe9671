"""Token counts from a finite-state transducer compiled from a piece model.

The model merges characters into pieces, best score first. Whether two pieces can
stand next to each other depends on nothing but the two, so the last piece of a
text's encoding follows from the last pieces at the few places where a piece may
have begun that is still being read. Those are the transducer's state. Each
character is a transition, annotated with the change in emitted tokens. States and
transitions are compiled when a text first needs them.

Pieces never reach across a run of spaces that follows another character, or a
line break. There the transducer is back in its start state, and the path between
two such places, a word, is kept as one transition with its number of tokens.

A long text is cut into chunks at arbitrary places. A chunk's effect for every
state the text may be in before it is its *state map*: the open word at its
start, the tokens emitted inside it, and the open word at its end. Maps compose
associatively, so a parallel prefix scan gives the counts up to each chunk's end.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlens.functions.arrow_maps import map_batches

PIECE_TOKENIZER = "piece_bpe_32k.model"
SPACE_MARK = "▁"
PATHS = re.compile(r" *[^ \n]+| +|\n")
CHUNK_CHARS = 1 << 16
# A Python worker forgets words and states beyond these numbers, which bounds its memory.
KNOWN_PATHS = 500_000
KNOWN_STATES = 500_000
# Longer words, as in texts without spaces, seldom come again and are not kept.
LONGEST_KNOWN = 100


class Pieces:
    """Pieces of a model file, and which of them can stand next to each other."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = (model.is_byte, model.is_control, model.is_unknown)
        self.scores = {model.id_to_piece(i).replace(SPACE_MARK, " "): model.get_score(i)
                       for i in range(model.get_piece_size()) if not any(test(i) for test in special)}
        self.begun = {piece[:i] for piece in self.scores for i in range(1, len(piece))}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text: the best-scored pair merges first, the leftmost of equal ones."""
        parts = list(text)
        while True:
            found = [(-self.scores[pair], i) for i in range(len(parts) - 1)
                     if (pair := parts[i] + parts[i + 1]) in self.scores]
            if not found:
                return parts
            at = min(found)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, last: str, piece: str) -> bool:
        """Whether ``piece`` can stand after ``last``, which is empty at the start of a path."""
        known = self.pairs.get((last, piece))
        if known is None:
            known = self.merged(last + piece) == ([last, piece] if last else [piece])
            self.pairs[last, piece] = known
        return known


class State(dict):
    """A state with its transitions: the next state and the change in emitted tokens by character.

    ``open`` holds each place where a piece may have begun: the text read since,
    the last piece before it, and the tokens emitted since.
    """

    def __init__(self, open_pieces: tuple[tuple[str, str, int], ...], transducer: Transitions):
        super().__init__()
        self.open = open_pieces
        self.transducer = transducer

    def __missing__(self, character: str) -> tuple[State, int]:
        pieces = self.transducer.pieces
        read = [(text + character, last, since) for text, last, since in self.open]
        # A character without a piece is emitted as its bytes.
        newest, change = next(
            ((text, 1 - since) for text, last, since in read
             if text in pieces.scores and pieces.may_follow(last, text)),
            (character, len(character.encode("utf-8", "replace"))))
        still_open = [(text, last, since + change) for text, last, since in read if text in pieces.begun]
        self[character] = self.transducer.state((*still_open, ("", newest, 0))), change
        return self[character]


class Transitions(dict):
    """Tokens emitted on each path from the start state back to it, compiled on first use."""

    def __init__(self, path: str):
        super().__init__()
        self.pieces = Pieces(path)
        self.states: dict[tuple, State] = {}
        self.forget_states()

    def forget_states(self) -> None:
        self.states.clear()
        self.pieces.pairs.clear()
        self.start = self.state((("", "", 0),))

    def bound_memory(self) -> None:
        if len(self) > KNOWN_PATHS:
            self.clear()
        if len(self.states) > KNOWN_STATES:
            self.forget_states()

    def state(self, open_pieces: tuple[tuple[str, str, int], ...]) -> State:
        known = self.states.get(open_pieces)
        if known is None:
            known = self.states[open_pieces] = State(open_pieces, self)
        return known

    def __missing__(self, word: str) -> int:
        state, emitted = self.start, 0
        for character in word:
            state, change = state[character]
            emitted += change
        if len(word) <= LONGEST_KNOWN:
            self[word] = emitted
        return emitted

    def emitted(self, words: list[str]) -> int:
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def load_transitions(path: str) -> Transitions:
    """The transducer of a model file, kept by each Python worker."""
    return Transitions(path)


class StateMap(NamedTuple):
    """Effect of a chunk: open word at its start, tokens inside, open word at its end.

    ``tail`` is None when no place inside the chunk returns to the start state.
    """

    head: str
    inside: int
    tail: str | None


def state_map(words: list[str], transitions: Transitions, inside: int = 0) -> StateMap:
    return StateMap(words[0], inside + transitions.emitted(words[1:-1]),
                    words[-1] if len(words) > 1 else None)


def compose(a: StateMap, b: StateMap, transitions: Transitions) -> StateMap:
    """The map of two neighbouring chunks; where they meet, their open words join."""
    words = PATHS.findall((a.head if a.tail is None else a.tail) + b.head)
    words = [a.head] * (a.tail is not None) + words + [b.tail] * (b.tail is not None)
    return state_map(words, transitions, a.inside + b.inside)


def prefix_scan(maps: list[StateMap], transitions: Transitions) -> list[StateMap]:
    """Maps from the text's start to each chunk's end, in a logarithmic number of steps."""
    step = 1
    while step < len(maps):
        maps = maps[:step] + [compose(a, b, transitions)
                              for a, b in zip(maps, maps[step:], strict=False)]
        step *= 2
    return maps


def running_counts(text: str, transitions: Transitions,
                   chunk_chars: int = CHUNK_CHARS) -> list[int]:
    """Tokens of the text up to the end of each chunk; the last is the whole text's count."""
    if not text:
        return [0]
    text = " " + text.replace(SPACE_MARK, " ")
    if len(text) <= chunk_chars:
        return [transitions.emitted(PATHS.findall(text))]
    maps = [state_map(PATHS.findall(text[i:i + chunk_chars]), transitions)
            for i in range(0, len(text), chunk_chars)]
    return [m.inside + transitions.emitted([w for w in (m.head, m.tail) if w is not None])
            for m in prefix_scan(maps, transitions)]


def count_tokens(docs: DataFrame, path: str, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text and whether it has more than ``limit`` tokens.

    One row per input row: ``(id_col, n_bytes, n_tokens, over_limit)``. A NULL
    text counts as an empty one, which has no tokens.
    """
    def count(batches):
        transitions = load_transitions(path)
        for batch in batches:
            counts = []
            for text in batch.column(2):
                transitions.bound_memory()
                counts.append(running_counts(text.as_py() or "", transitions)[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                [id_col, "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    kind = docs.schema[id_col].dataType.simpleString()
    sized = docs.select(F.col(id_col), size.alias("n_bytes"), F.col(text_col).alias("text"))
    return (map_batches(sized, count, f"`{id_col}` {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))

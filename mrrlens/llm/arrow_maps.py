"""Texts of Arrow columns, read in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def texts_of(column: pa.Array) -> Iterator[str]:
    """The texts of a column, each read when it is asked for; NULL is an empty text."""
    return (text.as_py() or "" for text in column)


def text_slices(texts: Iterable[str], most_chars: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``most_chars`` characters, to bound memory."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= most_chars:
            yield part
            part, size = [], 0
    if part:
        yield part

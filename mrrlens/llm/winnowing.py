"""Document fingerprints by winnowing.

Every run of ``GRAM`` letters and digits is hashed, and of each window of ``WINDOW``
consecutive hashes the smallest is kept with its place, the rightmost of equal ones. Two
texts that share ``WINDOW + GRAM - 1`` letters and digits in a row share a kept hash, in any
language and wherever the shared part starts. Spaces, punctuation and line breaks do not count,
so a text set in other lines has the same fingerprint.

All steps are array functions. A hash and its place are packed into one number,
hash first and places counted backwards, so that the smallest number of a
window is the rightmost smallest hash. Long texts are taken in blocks, so that no step holds
numbers for a whole text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 12
# A window is this many groups of this many hashes, so its minimum takes two short steps.
GROUPS, GROUP = 3, 4
WINDOW = GROUPS * GROUP
HASH_BITS = 32
LAST_PLACE = (1 << HASH_BITS) - 1
# Windows of a text that are worked on together.
BLOCK = 1 << 15
# Bytes of a character in UTF-32, whose characters can be reached by their number.
WIDTH = 4


def step(values: Column, then) -> Column:
    """``then(values)`` with ``values`` computed once although it is used several times."""
    return F.element_at(F.transform(F.array(values), then), 1)


def kept_hashes(text: Column) -> Column:
    """Packed hashes and places that winnowing keeps of a text, in order of place.

    A text of fewer characters than a run or window has one hash. One without letters and
    digits is taken by its other characters; a NULL text and one of white space have none.
    """
    letters = F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", "")
    counted = F.when(letters != "", letters).otherwise(F.regexp_replace(text, r"\s+", ""))
    found = step(F.encode(counted, "UTF-32"), lambda chars: F.when(F.length(chars) > 0, winnow(chars)))
    return F.coalesce(found, F.array().cast("array<long>"))


def winnow(chars: Column) -> Column:
    """Packed window minima of a text that is not empty, given in UTF-32.

    Places are numbers of bytes here, from 1 as ``substring`` counts them.
    """
    last_gram = F.greatest(F.length(chars) - (GRAM * WIDTH - 1), F.lit(1))
    last_window = F.greatest(last_gram - (WINDOW - 1) * WIDTH, F.lit(1))

    def packed(place):
        gram = F.substring(chars, place, F.lit(GRAM * WIDTH))
        return F.xxhash64(gram).bitwiseOR(F.lit(LAST_PLACE)) - place

    def block(start):
        end = F.least(start + (BLOCK + WINDOW - 2) * WIDTH, last_gram)
        return window_minima(F.transform(F.sequence(start, end, F.lit(WIDTH)), packed))

    starts = F.sequence(F.lit(1), last_window, F.lit(BLOCK * WIDTH))
    return F.array_distinct(F.flatten(F.transform(starts, block)))


def window_minima(values: Column) -> Column:
    """Distinct minima of all windows, in order; fewer values than a window are one."""
    def least_of(numbers, count, apart):
        return F.transform(numbers, lambda x, i: F.least(
            x, *(F.get(numbers, i + apart * n) for n in range(1, count))))

    return step(values, lambda v: step(least_of(v, GROUP, 1), lambda groups: F.array_distinct(F.slice(
        least_of(groups, GROUPS, GROUP), 1, F.greatest(F.size(v) - WINDOW + 1, F.lit(1))))))


def hashes_of(kept: Column) -> Column:
    """Distinct hashes of a fingerprint, without their places."""
    return F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, HASH_BITS).cast("int")))


def places_of(kept: Column) -> Column:
    """Place of each kept run's first character among those that count, from 0."""
    return F.transform(kept, lambda x: F.shiftright(
        F.lit(LAST_PLACE - 1) - x.bitwiseAND(F.lit(LAST_PLACE)), 2))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two sets of hashes, from 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b)).cast("double")
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(
        shared / (F.size(a) + F.size(b) - shared))


def digest(hashes: Column) -> Column:
    """A fingerprint as a short string: equal for equal sets of hashes in equal order."""
    return F.lower(F.lpad(F.hex(F.xxhash64(hashes)), 16, "0"))

"""Document fingerprints: one-permutation MinHash in packed low-order bits.

Every word shingle of a text is hashed once. The upper bits of the hash pick
one of ``BINS`` bins and each bin keeps its smallest hash. A bin that got no
shingle takes the value of another bin, found by walking a random order of
bins that is fixed for each bin, so that two texts fill equal bins alike
(optimal densification). Of each bin's value only the lowest 8 bits are kept.
Two fingerprints agree in a share of bins that grows with the Jaccard
similarity of the shingle sets; ``likeness`` takes off what agrees by chance.

Everything here is a Column expression, evaluated inside the JVM.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 128
BITS = 8

_BIN_SHIFT = 64 - (BINS.bit_length() - 1)
#: Each bin's own value when no shingle falls into it: the largest hash of the bin.
_EMPTY = [(b << _BIN_SHIFT) + (1 << _BIN_SHIFT) - 1 for b in range(-BINS // 2, BINS // 2)]
_PER_LONG = 64 // BITS
_ONES = sum(1 << (BITS * i) for i in range(_PER_LONG))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _probes(seed: int = 7) -> Column:
    """For each bin, all other bins in the order in which it looks for a value."""
    r = random.Random(seed)
    orders = [r.sample([b for b in range(BINS) if b != own], BINS - 1) for own in range(BINS)]
    return F.from_json(F.lit(str(orders)), "array<array<int>>")


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: ``BINS * BITS / 64`` longs.

    Words are separated by spaces and the control characters 0x09 to 0x0D. A
    text with fewer than five words counts as one shingle. A null text, and
    one without words, has an empty array.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    shingles = _let(
        words,
        lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS))),
    )
    empty = F.array(*[F.lit(v).cast("bigint") for v in _EMPTY])
    # With its own largest hash added, every bin occurs in the sorted hashes, and its first hash is its smallest.
    smallest = _let(
        F.sort_array(F.concat(shingles, empty)),
        lambda s: F.filter(s, lambda h, i: (i == 0) | (F.shiftright(h, _BIN_SHIFT) != F.shiftright(s[F.greatest(i - 1, F.lit(0))], _BIN_SHIFT))),
    )
    filled = _let(smallest, lambda m: F.transform(m, lambda h, b: F.when(h == empty[b], F.lit(None)).otherwise(h)))
    dense = _let(
        filled,
        lambda m: F.transform(m, lambda h, b: F.coalesce(h, F.aggregate(_probes()[b], F.lit(None).cast("bigint"), lambda found, other: F.coalesce(found, m[other])))),
    )
    packed = _let(
        dense,
        lambda m: F.transform(
            F.sequence(F.lit(0), F.lit(BINS // _PER_LONG - 1)),
            lambda k: F.aggregate(F.slice(m, k * _PER_LONG + 1, _PER_LONG), F.lit(0).cast("bigint"), lambda bits, h: F.shiftleft(bits, BITS).bitwiseOR(h.bitwiseAND((1 << BITS) - 1))),
        ),
    )
    return F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(packed)


def fingerprint_text(packed: Column) -> Column:
    """A fingerprint in hexadecimal digits, two for each bin."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """The estimated Jaccard similarity of two texts from their fingerprints.

    With b kept bits, unlike values still agree in one of 2**b bins; that share
    is taken off. Two texts without words are alike (1), a text without words
    is unlike any other (0).
    """

    def fold(x: Column, by: int) -> Column:
        return _let(x, lambda y: y.bitwiseOR(F.shiftrightunsigned(y, by)))

    def differing(x: Column) -> Column:  # bins that differ: the lowest bit of each byte gathers the others
        return F.bit_count(fold(fold(fold(x, 4), 2), 1).bitwiseAND(F.lit(_ONES).cast("bigint")))

    unlike = F.aggregate(F.zip_with(one, other, lambda a, b: differing(a.bitwiseXOR(b))), F.lit(0), lambda n, d: n + d)
    chance = 2.0**-BITS
    estimate = F.greatest(F.lit(0.0), (1 - unlike / F.lit(float(BINS)) - chance) / (1 - chance))
    return F.when((F.size(one) == 0) | (F.size(other) == 0), F.when(F.size(one) == F.size(other), 1.0).otherwise(0.0)).otherwise(estimate)

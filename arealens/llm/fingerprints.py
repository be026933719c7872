"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Every shingle of five words is hashed once. The top bits of the hash choose a
bin, and each bin keeps its least hash. An empty bin takes the value of the
first filled bin in a probe order of its own (optimal densification), so that
short texts compare as well as long ones. Of each bin only the low-order bits
are stored; equal bits by chance are corrected for when two fingerprints are
compared.

All of this is array work inside a row: no shuffle, and nothing grows with the
number of documents.

Results for odd input: a text of fewer than five words is one shingle; a NULL
or empty text has the empty fingerprint, which is like itself (1) and unlike
any other (0); repeated rows have equal fingerprints.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

from arealens.llm.common import bind, words_of

#: Words in a shingle.
SHINGLE = 5
#: 2**BIN_BITS bins, of which BITS low-order bits each are stored.
BIN_BITS, BITS = 8, 4
BINS, PER_LONG = 1 << BIN_BITS, 64 // BITS
#: Every value of a bin that has no shingle ends in these bits.
EMPTY = (1 << (64 - BIN_BITS)) - 1
#: Bins probed one by one before the filled ones are searched for the first.
PROBES = 12


def shingle_hashes(words: Column) -> Column:
    """A hash for each run of five words, or one for a shorter text."""
    last = F.greatest(F.size(words) - SHINGLE, F.lit(0))
    return F.when(F.size(words) > 0, F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)])))


def _least_per_bin(hashes: Column) -> Column:
    """The least hash of each bin in bin order; an empty bin has its ``EMPTY`` value.

    Each bin's largest possible value joins the hashes, so that after sorting
    every bin has a first element.
    """
    ends = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                       lambda b: F.shiftleft(b.cast("long"), 64 - BIN_BITS).bitwiseOR(F.lit(EMPTY)))
    bin_of = lambda x: F.shiftright(x, 64 - BIN_BITS)
    return bind(F.sort_array(F.concat(hashes, ends)), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (bin_of(F.get(s, F.greatest(i - 1, F.lit(0)))) != bin_of(x))))


def _densified(least: Column) -> Column:
    """Give each empty bin the value of the first filled bin in its probe order.

    Bin ``i`` probes ``start[i] + t * stride[i]`` for t = 1, 2, ...; strides are
    odd, so every bin comes up once. If the first probes find nothing, the
    filled bins are few, and the one that would come up first is searched.
    """
    draw = random.Random(0)
    table = [(draw.randrange(BINS), draw.randrange(1, BINS, 2)) for _ in range(BINS)]
    start, stride, inverse = (F.lit(x) for x in (
        [a for a, _ in table], [b for _, b in table], [pow(b, -1, BINS) for _, b in table]))
    is_empty = lambda x: x.bitwiseAND(F.lit(EMPTY)) == EMPTY

    def first_filled(filled: Column, i: Column) -> Column:
        probes = F.transform(F.lit(list(range(1, PROBES + 1))), lambda t: F.get(least, (F.get(start, i) + t * F.get(stride, i)) % BINS))
        turn = lambda x: F.pmod((F.shiftright(x, 64 - BIN_BITS) + BINS // 2 - F.get(start, i)) * F.get(inverse, i), F.lit(BINS))
        return F.coalesce(F.get(F.filter(probes, lambda x: ~is_empty(x)), F.lit(0)),
                          F.array_min(F.transform(filled, lambda x: F.struct(
                              F.when(turn(x) == 0, BINS).otherwise(turn(x)).alias("turn"), x.alias("x"))))["x"])

    return bind(F.filter(least, lambda x: ~is_empty(x)), lambda filled: F.transform(
        least, lambda x, i: F.when(is_empty(x), first_filled(filled, i)).otherwise(x)))


def packed_fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of longs; empty for a text without words."""
    def packed(values: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)), lambda g: F.aggregate(
            F.slice(values, g * PER_LONG + 1, F.lit(PER_LONG)), F.lit(0).cast("long"),
            lambda a, x: F.shiftleft(a, BITS).bitwiseOR(x.bitwiseAND(F.lit((1 << BITS) - 1)))))

    filled = bind(words_of(text), lambda w: bind(shingle_hashes(w), lambda h: F.when(
        h.isNotNull(), bind(_least_per_bin(h), lambda least: bind(_densified(least), packed)))))
    return F.coalesce(filled, F.array().cast("array<long>"))


def as_text(packed: Column) -> Column:
    """A fingerprint as lowercase hexadecimal text."""
    return F.lower(F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity of two packed fingerprints, from 0 to 1."""
    ones = sum(1 << (BITS * k) for k in range(PER_LONG))
    ones -= (ones >> 63) << 64

    def unequal(x: Column) -> Column:  # one bit for each bin whose stored bits differ
        for step in (1, 2):
            x = x.bitwiseOR(F.shiftrightunsigned(x, step))
        return F.bit_count(x.bitwiseAND(F.lit(ones)))

    differ = F.aggregate(F.zip_with(a, b, lambda x, y: unequal(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    chance = 1 / (1 << BITS)
    estimate = F.greatest(F.lit(0.0), (1 - differ / F.lit(BINS) - chance) / (1 - chance))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(estimate)

"""Order MinHash fingerprints of texts, sensitive to edits and to order.

A text is a sequence of k-mers; a k-mer that repeats is told apart by its
occurrence number. Each component of the fingerprint picks the few k-mers with
the smallest hashes in its part of the hash range, puts them back into text
order and hashes the tuple. Two texts agree in a component when they share
these k-mers and their order, which grows rarer with the edit distance. Only
built-in functions are used, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPONENTS = 32
# k-mers in a tuple. With one, order would not matter.
PICKED = 2
# A k-mer is a run of so many characters. Texts of every length and script are
# cut alike, so that any two can be compared.
RUN = 4
# Of a long text, only about so many k-mers per component are sorted.
TRIED = 24

# It is kept as one long: its hash above, its position in the low bits. Texts may
# have up to 2**27 k-mers; the hash keeps 36 bits. Its highest five tell the
# component that it competes in, the others its rank there.
_POSITION_BITS = 27
_POSITION = (1 << _POSITION_BITS) - 1
_HASH = (1 << 63) - 1 - _POSITION
_PART_SIZE = (1 << 63) // COMPONENTS
_RANK = _PART_SIZE - 1 - _POSITION
_PART = _HASH - _RANK


def _packed(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(_HASH)).bitwiseOR(position.cast("long"))


def _bind(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value worked out once. Written out in full, it
    would be worked out again at each use, even for every element of an array."""
    return F.element_at(F.transform(F.array(value), then), 1)


def kmers(text: Column) -> Column:
    """The text's k-mers, packed. A text shorter than a k-mer has one."""
    # With four bytes for every character, a run is cut out without a search.
    last = F.greatest(F.length(text) - RUN, F.lit(0))
    return _bind(F.encode(text, "UTF-32"), lambda coded: F.transform(
        F.sequence(F.lit(0), last), lambda i: _packed(F.xxhash64(F.substring(coded, i * 4 + 1, F.lit(4 * RUN))), i)))


def _numbered(kmers: Column) -> Column:
    """Hash the further occurrences of the sorted k-mers anew, with their number.
    Equal ones lie together, in text order, so the number is the place in the
    run. None gets a lower rank than the first occurrence, which stays."""
    # Two k-mers are equal if they differ in their positions only. Elements are
    # taken one by one: each ``slice`` would copy the whole array.
    begins = lambda kmers, i: (i == 0) | (F.get(kmers, i).bitwiseXOR(F.get(kmers, i - 1)) > F.lit(_POSITION))

    def renamed(x: Column, number: Column) -> Column:
        anew = F.xxhash64(x.bitwiseAND(F.lit(_HASH)), number)
        rank = F.greatest(anew.bitwiseAND(F.lit(_RANK)), x.bitwiseAND(F.lit(_RANK)))
        return anew.bitwiseAND(F.lit(_PART)).bitwiseOR(rank).bitwiseOR(x.bitwiseAND(F.lit(_POSITION)))

    def counted(further: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(further) - 1), lambda i: begins(further, i))
        return _bind(starts, lambda starts: F.flatten(F.transform(starts, lambda start, n: F.transform(
            F.sequence(start, F.coalesce(F.get(starts, n + 1), F.size(further)) - 1),
            lambda i: renamed(F.get(further, i), i - start + 1)))))

    firsts = F.filter(kmers, lambda _, i: begins(kmers, i))
    return _bind(F.filter(kmers, lambda _, i: ~begins(kmers, i)), lambda further: F.when(
        F.size(further) > 0, F.concat(firsts, counted(further))).otherwise(kmers))


def _components(numbered: Column, complete: bool) -> Column:
    """For each part of the hash range, a hash of the ``PICKED`` smallest
    k-mers from its lower end on (past the last, from the start again). Unless
    the k-mers are ``complete``, NULL if a part holds fewer."""
    ends = F.array(*[F.lit(part * _PART_SIZE | _POSITION) for part in range(COMPONENTS)])
    is_end = lambda x: x.bitwiseAND(F.lit(_POSITION)) == _POSITION

    def component(kmers: Column, below: Column, part: Column) -> Column:
        picked = F.array(*[F.get(kmers, F.pmod(below + i, F.size(kmers))) for i in range(PICKED)])
        in_text_order = F.sort_array(F.transform(picked, lambda x: F.struct(
            x.bitwiseAND(F.lit(_POSITION)).alias("at"), x.bitwiseAND(F.lit(_HASH)).alias("hash"))))
        hashed = F.xxhash64(F.transform(in_text_order, lambda x: x["hash"]), part)
        return F.right(F.lpad(F.hex(hashed), 16, "0"), F.lit(8))

    def picked(kmers: Column, below: Column) -> Column:
        found = F.transform(below, lambda number, part: component(kmers, number, part))
        if complete:
            return found
        held = F.transform(below, lambda number, part: F.coalesce(F.get(below, part + 1), F.size(kmers)) - number)
        return F.when(F.array_min(held) >= PICKED, found)

    # The lower ends are sorted in with the k-mers; an end's place, less the
    # ends before it, is the number of k-mers below it.
    return _bind(F.sort_array(F.concat(numbered, ends)), lambda merged: _bind(
        F.filter(merged, lambda x: ~is_end(x)), lambda kmers: _bind(F.transform(
            F.filter(F.sequence(F.lit(0), F.size(merged) - 1), lambda i: is_end(F.get(merged, i))),
            lambda place, part: place - part), lambda below: picked(kmers, below))))


def _lowest(kmers: Column) -> Column:
    """The components worked out from the k-mers of low rank alone, or NULL if
    these are too few in a part. No other k-mer can come before them."""
    limit = (F.lit(_PART_SIZE) / F.size(kmers) * (TRIED * COMPONENTS)).cast("long")
    tried = lambda kmers, limit: F.filter(kmers, lambda x: x.bitwiseAND(F.lit(_RANK)) < limit)
    return _bind(limit, lambda limit: _bind(F.sort_array(tried(kmers, limit)), lambda few: F.when(
        F.size(few) > 0, _bind(_numbered(few), lambda numbered: _components(tried(numbered, limit), complete=False)))))


def components(kmers: Column) -> Column:
    """The fingerprint's components, from all k-mers."""
    return _bind(F.sort_array(kmers), lambda kmers: _bind(
        _numbered(kmers), lambda numbered: _components(numbered, complete=True)))


def fingerprint(text: Column) -> Column:
    """``COMPONENTS`` numbers of eight hexadecimal digits, as one string.

    Equal texts have equal fingerprints. NULL counts as the empty text, whose
    one k-mer is empty.
    """
    return _bind(kmers(F.coalesce(text, F.lit(""))), lambda found: F.array_join(F.coalesce(
        F.when(F.size(found) > 2 * TRIED * COMPONENTS, _lowest(found)), components(found)), ""))


def likeness(left: Column, right: Column) -> Column:
    """The share of components in which two fingerprints agree (0 to 1)."""
    same = [F.when(F.substring(left, 8 * i + 1, 8) == F.substring(right, 8 * i + 1, 8), 1).otherwise(0)
            for i in range(COMPONENTS)]
    return sum(same[1:], same[0]) / F.lit(float(COMPONENTS))

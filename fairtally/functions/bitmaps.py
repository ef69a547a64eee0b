"""Sparse bitmaps that encode sets of ids as 64-bit words.

A set is stored as one row per non-empty word, with a ``long`` whose bits mark the members. Union is ``bit_or``
and cardinality is ``bit_count``. Both are fixed-width, so partial aggregation deduplicates ids before any shuffle.
Nearby ids share a word; sparse ids take one word each.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, shiftright


def word_index(member: Column) -> Column:
    """Return the index of the word containing ``member``."""
    return shiftright(member, 6)


def bit_mask(member: Column) -> Column:
    """Return a mask with only the bit for ``member`` set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), member.bitwiseAND(63).cast("int")
    )


def holds(word: Column, member: Column) -> Column:
    """Check whether the bit for ``member`` is set in ``word``. A null word is treated as empty."""
    return coalesce(word, lit(0)).bitwiseAND(bit_mask(member)) != 0

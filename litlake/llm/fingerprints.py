"""Short fingerprints of documents whose agreement estimates how similar the texts are.

One-permutation MinHash: every word shingle is hashed once, the top bits of the hash choose one of
128 bins, and each bin keeps its smallest hash. An empty bin borrows from the first filled one in a
random order of its own, the same for all documents (optimal densification), so that two sets
still agree in a borrowed bin with a chance equal to their similarity. Of each bin only the four
lowest bits are stored, one hexadecimal digit; bins that agree by accident are deducted again when
fingerprints are compared. Everything is built-in column functions within a row: no text is
shuffled, and the fingerprint takes 128 characters, however long the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bins of a fingerprint (a power of two), and hexadecimal digits that are compared at once.
BINS, WORD = 128, 16
#: Random bins that an empty bin tries one by one.
TRIES = 8
#: Words of a shingle.
WORDS = 5


def _bin(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - BINS.bit_length() + 1).cast("int")


def _digit(hashed: Column) -> Column:
    return F.substring(F.lit("0123456789abcdef"), (hashed.bitwiseAND(F.lit(15)) + 1).cast("int"), F.lit(1))


def _lender(empty: Column, at: Column, filled: Column) -> Column:
    """Place of the hash that bin ``empty`` borrows: the first tries are random bins, of which
    ``at`` gives the place if they are filled; then all of ``filled`` are put in a random order."""
    tries = [F.get(at, F.xxhash64(empty, F.lit(t)).bitwiseAND(F.lit(BINS - 1)).cast("int")) for t in range(TRIES)]
    rank = lambda lender, place: F.xxhash64(empty, lender).bitwiseAND(F.lit(-BINS)).bitwiseOR(place)
    return F.coalesce(*tries, F.array_min(F.transform(filled, rank)).bitwiseAND(F.lit(BINS - 1)).cast("int"))


def with_fingerprint(docs: DataFrame, text_col: str = "text", into: str = "fingerprint", words: int = WORDS) -> DataFrame:
    """``docs`` with the fingerprint of ``text_col`` as another column.

    Words are parted by ASCII white space and compared without regard to case. A text with fewer
    words than a shingle has one shingle, its whole word sequence; a text without words, or a null
    one, has the empty fingerprint. Equal texts have equal fingerprints. Repeated rows and ids
    don't matter, and a column named ``into`` is replaced.
    """
    # Each step is a column of its own, so that the ones after it do not compute it again.
    word, shingle, least, filled, at = (f"__{into}_{step}" for step in ("words", "shingles", "least", "filled", "at"))
    split = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), "[ \t-\r]+"), "")
    several = F.transform(
        F.slice(word, 1, F.greatest(F.size(word) - (words - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *(F.get(word, i + k) for k in range(1, words))),
    )
    whole = F.when(F.size(word) > 0, F.array(F.xxhash64(word))).otherwise(F.array().cast("array<bigint>"))
    smallest = F.filter(shingle, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(shingle, i - 1))))
    places = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.nullif(F.array_position(filled, b), F.lit(0)).cast("int") - 1)
    dense = F.transform(at, lambda own, b: F.coalesce(own, _lender(b, F.col(at), F.col(filled))))
    return (
        docs.withColumn(word, F.transform(split, lambda w: F.xxhash64(w)))
        .withColumn(shingle, F.sort_array(F.when(F.size(word) >= words, several).otherwise(whole)))
        .withColumn(least, smallest)
        .withColumn(filled, F.transform(least, _bin))
        .withColumn(at, places)
        .withColumn(into, F.when(F.size(least) == 0, "").otherwise(F.array_join(F.transform(dense, lambda place: _digit(F.get(least, place))), "")))
        .drop(word, shingle, least, filled, at)
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two texts (0 to 1), from their fingerprints.

    Equal fingerprints give 1, an empty one beside another 0, and a null one null. The standard
    error is at most 0.05 for texts that fill the bins, and more for very short ones.
    """
    ones = F.lit(int("1" * WORD, 16))
    differ = F.lit(0)
    for at in range(1, BINS + 1, WORD):
        x, y = (F.conv(F.substring(f, at, WORD), 16, -10).cast("long") for f in (a, b))
        bits = x.bitwiseXOR(y)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        differ = differ + F.bit_count(bits.bitwiseAND(ones))
    agree = 1 - differ / BINS
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.greatest(F.lit(0.0), (agree - 1 / 16) / (1 - 1 / 16)))

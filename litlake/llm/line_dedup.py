"""Removing lines that repeat across a corpus, also when a few characters differ.

An edit join with partitioned segments: a line is split into one segment more than the edits
allowed, so a similar line holds at least one of them unchanged. Each line is indexed by its
segments, and looks up only the substrings that can match a segment of a line of its length or
slightly less. Lines that share a segment first compare short marks of their characters, then their
whole texts with banded bit-parallel edit distance. Equal lines count as one. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.common import documents, stored
from litlake.operators.graph import connected_components
from litlake.operators.relational import rows_listed
from litlake.sources.storage import materialize

#: Insertions, deletions and substitutions allowed between similar lines.
EDITS = 2
#: Shorter lines, in characters, are repeated only by equal ones: two edits could change their meaning.
SIMILAR_FROM = 20
#: Lines holding one segment that are compared at a time with a line looking it up.
BLOCK = 256


def _key(line: str) -> Column:
    """128 bits that stand for a line."""
    return F.struct(F.xxhash64(line, F.lit(1)).alias("x"), F.xxhash64(line, F.lit(2)).alias("y"))


def _segment(length: Column, number: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a segment; the last ones take what does not divide evenly."""
    size = F.floor(length / (edits + 1)).cast("int")
    longer = F.pmod(length, F.lit(edits + 1)) - (edits + 1 - number)
    return size * number + F.greatest(F.lit(0), longer), size + F.when(longer >= 0, 1).otherwise(0)


def _keys(edits: int, shorter_by: int, number: int) -> list[Column]:
    """Hashes of the substrings that can equal a segment of a line ``shorter_by`` characters shorter.

    To the left of segment ``number`` at most that many edits are spent, to its right at most the rest.
    """
    length = F.length("line") - shorter_by
    start, size = _segment(length, number, edits)
    shifts = range(max(-number, shorter_by - edits + number), min(number, shorter_by + edits - number) + 1)
    return [F.xxhash64(length, F.lit(number), F.substring("line", start + shift + 1, size)) for shift in shifts]


def within_edits(one: Column, other: Column, edits: int) -> Column:
    """Whether two strings are at most ``edits`` insertions, deletions and substitutions apart.

    An automaton of ``edits + 1`` bit sets, of which bit ``k`` stands for a prefix of ``other`` that
    is ``k - edits`` characters longer than what has been read of ``one``. Each character moves the
    whole band at once.
    """
    width = 2 * edits + 1

    def closed(sets: list[Column]) -> list[Column]:
        for i in range(1, len(sets)):  # skip a character of ``other``
            sets[i] = sets[i].bitwiseOR(F.shiftleft(sets[i - 1], 1)).bitwiseAND(F.lit((1 << width) - 1))
        return sets

    def step(pair: Column, state: Column, at: Column) -> Column:
        read, held = pair["read"], pair["held"]
        same = F.lit(0)
        for k in range(width):
            same = same + F.when(F.get(held, at + k - edits) == F.get(read, at), 1 << k).otherwise(0)
        old = [state[f"s{i}"] for i in range(edits + 1)]
        new = [old[0].bitwiseAND(same)]
        for i in range(1, edits + 1):
            new.append(old[i].bitwiseAND(same).bitwiseOR(old[i - 1]).bitwiseOR(F.shiftright(old[i - 1], 1)))
        return F.struct(*[s.alias(f"s{i}") for i, s in enumerate(closed(new))])

    first = F.struct(*[F.lit(((2 << i) - 1) << edits & ((1 << width) - 1)).alias(f"s{i}") for i in range(edits + 1)])
    ahead = F.length(other) - F.length(one)
    places = F.slice(F.sequence(F.lit(0), F.length(one)), F.lit(1), F.length(one))
    # The characters are bound once, outside the loop over them.
    pair = F.array(F.struct(F.split(one, "").alias("read"), F.split(other, "").alias("held")))
    last = F.transform(pair, lambda p: F.aggregate(places, first, lambda state, at: step(p, state, at)))[0][f"s{edits}"]
    return (F.abs(ahead) <= edits) & (F.getbit(last, F.greatest(F.lit(0), F.least(ahead + edits, F.lit(width - 1)))) == 1)


def _marks(line: Column) -> Column:
    """Parities of how often characters (``letters``) and character pairs (``p0``...) occur, by hash."""
    letters = F.split(line, "")
    pairs = F.zip_with(letters, F.slice(letters, F.lit(2), F.length(line)), lambda one, next_one: F.xxhash64(one, next_one))

    def bit(value: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(F.lit(63)).cast("int"))

    def step(state: Column, pair: Column) -> Column:
        word = F.shiftrightunsigned(pair, 62)
        flipped = [F.when(word == k, state[f"p{k}"].bitwiseXOR(bit(pair))).otherwise(state[f"p{k}"]) for k in range(4)]
        return F.struct(*[f.alias(f"p{k}") for k, f in enumerate(flipped)])

    zero = F.lit(0).cast("long")
    single = F.aggregate(letters, zero, lambda state, letter: state.bitwiseXOR(bit(F.xxhash64(letter))))
    return F.struct(single.alias("letters"), F.aggregate(pairs, F.struct(*[zero.alias(f"p{k}") for k in range(4)]), step).alias("pairs"))


def marks_allow(one: Column, other: Column, edits: int) -> Column:
    """Whether two lines with these marks can be within ``edits``: one edit moves two characters and four pairs at most."""
    pairs = sum(F.bit_count(one["pairs"][f"p{k}"].bitwiseXOR(other["pairs"][f"p{k}"])) for k in range(4))
    return (F.bit_count(one["letters"].bitwiseXOR(other["letters"])) <= 2 * edits) & (pairs <= 4 * edits)


def _candidates(asking: DataFrame, holding: DataFrame, marks: DataFrame, edits: int) -> DataFrame:
    """Distinct pairs (a, b), a < b, of lines that share a segment and whose marks allow the edits.

    The holders of a segment are gathered in blocks, and who looks it up passes each block once. So
    a segment that many lines share is spread over tasks, and only pairs that pass are written.
    """
    blocks = stored(holding.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")))
    held = holding.join(marks.toDF("a", "marks"), "a").join(blocks, "part")
    held = held.groupBy("part", F.pmod(F.xxhash64("a"), "blocks").cast("int").alias("block")).agg(F.collect_list(F.struct("a", "marks")).alias("holders"))
    asks = asking.join(marks.toDF("b", "own"), "b").join(blocks, "part")
    asks = asks.select("b", "own", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    near = F.filter("holders", lambda h: (h["a"] != F.col("b")) & marks_allow(h["marks"], F.col("own"), edits))
    pairs = asks.join(held, ["part", "block"]).select("b", F.explode(F.transform(near, lambda h: h["a"])).alias("a"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _similar(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs of different lines (key, line; repeated ones count once) within ``edits``: (a, b).

    The search for shared segments carries hashes of segments and one half of a line's key. Texts
    are read again for lines that share a segment only; there the other half of the key tells
    lines apart.
    """
    own = {f"own{i}": _keys(edits, 0, i)[min(i, edits - i)] for i in range(edits + 1)}
    others = [k for d in range(edits + 1) for i in range(edits + 1) for shift, k in enumerate(_keys(edits, d, i)) if d or shift != min(i, edits - i)]
    hashes = own | {f"other{n}": k for n, k in enumerate(others)}
    # Equal lines have equal hashes, so the largest is the one they share.
    searched = materialize(lines.groupBy("key.x", "key.y").agg(*[F.max(k).alias(name) for name, k in hashes.items()]).drop("y"))
    indexed = searched.select(F.col("x").alias("a"), F.explode(F.array(*own)).alias("part"))
    probing = searched.select(F.col("x").alias("b"), F.explode(F.array(*hashes)).alias("part"))
    asking = stored(probing.join(indexed, (probing["part"] == indexed["part"]) & (F.col("a") != F.col("b")), "left_semi"))
    holding = stored(rows_listed(indexed, asking, ["part"]))
    named = stored(asking.select(F.col("b").alias("x")).union(holding.select("a")).distinct())
    # The texts of all other lines stay where they are, however long the list is.
    shared = rows_listed(lines.select(F.col("key.x").alias("x"), "key", "line"), named, ["x"]).distinct()
    compared = stored(shared.withColumn("marks", _marks(F.col("line"))))
    pairs = stored(_candidates(asking, holding, compared.select("x", "marks"), edits))
    texts = compared.select("x", "key", "line")
    both = pairs.join(texts.toDF("a", "one_key", "one"), "a").join(texts.toDF("b", "other_key", "other"), "b")
    return both.filter(within_edits(F.col("one"), F.col("other"), edits)).select(F.col("one_key").alias("a"), F.col("other_key").alias("b"))


def repeated_lines(docs: DataFrame, edits: int = EDITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines to remove from every row: (id, n_lines, n_removed, removed), ``removed`` as positions from 0.

    Lines end with a line feed. Of lines that are equal, or linked by steps of at most ``edits``
    edits where they have ``SIMILAR_FROM`` characters or more, the first stays: the one with the
    smallest id, then position. Blank lines always stay. A null text has no lines. Rows need
    distinct ids; an empty table gives an empty result.
    """
    split = F.split(F.col(text_col), "\n")
    placed = docs.select(F.col(id_col).alias("id"), F.posexplode(split).alias("at", "line")).filter(F.length(F.trim("line")) > 0)
    placed = placed.withColumn("key", _key("line"))
    links = materialize(_similar(placed.filter(F.length("line") >= SIMILAR_FROM).select("key", "line"), edits))
    groups = stored(connected_components(links.select(F.explode(F.array("a", "b")).alias("node")), links, src="a", dst="b"))
    grouped = materialize(placed.select("id", "at", "key").join(groups.toDF("key", "group"), "key", "left").select(
        "id", "at", F.coalesce("group", "key").alias("group")))
    first = grouped.groupBy("group").agg(F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    gone = grouped.join(first, "group").filter(F.struct("id", "at") != F.col("first")).groupBy("id").agg(F.sort_array(F.collect_list("at")).alias("removed"))
    counts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.size(split), F.lit(0)).alias("n_lines"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return counts.join(gone, "id", "left").select(
        F.col("id").alias(id_col), F.greatest("n_lines", F.lit(0)).alias("n_lines"), F.size(removed).alias("n_removed"), removed.alias("removed"))


def remove_repeated_lines(docs: DataFrame, edits: int = EDITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all columns, the text without its repeated lines."""
    gone = repeated_lines(docs, edits, id_col, text_col).filter("n_removed > 0").select(id_col, F.col("removed").alias("__removed"))
    kept = F.filter(F.split(F.col(text_col), "\n"), lambda line, at: ~F.array_contains("__removed", at))
    text = F.when(F.col("__removed").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return docs.join(gone, id_col, "left").withColumn(text_col, text).select(*docs.columns)


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier one, up to two edits."""
    return repeated_lines(documents(spark, data_dir))

"""Spelling variants: words that differ in one letter, and the frequent form behind each of them.

One inserted, deleted or replaced letter changes a word's letter counts by two at most, added up
over all letters. So words are points in the space of letter counts, and the near words of a word
lie in a small box around it. For each word length k-d trees split that space: a shallow one, grown
from a sample, deals the words to boxes of about equal size, and one in every task finds the near
words within its box. A branch is entered only by the words whose distance to it is small enough;
words that meet in a leaf are compared letter by letter. The sample decides only how even the boxes
are, never what is found. Pairs stay in their task: it returns how many near words each word has
there, and the most frequent one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litlake.sources.storage import materialize

#: Runs of Latin letters, once A-Z are lower-cased. Each letter is one byte in Latin-1.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Shorter words, and words that occur less often, are left out.
SHORTEST, RAREST = 5, 3
#: A form is at least so many times as frequent as its variants.
RATIO = 2
#: Words of a box, at most; words of a leaf; words sampled to place the boxes, about.
BOX, LEAF, SAMPLE = 1 << 15, 32, 1 << 16
#: Different words that a task counts before it hands them on.
COUNTED = 1 << 19

#: Letter counts have a column for each of a-z and share six more between accented letters.
COLUMNS = 32
_COLUMN = np.array([b - 97 if 97 <= b <= 122 else 26 + b % 6 for b in range(256)])


def word_counts(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """The words of all texts that occur often enough: (word, n). A null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                # Lower-casing bytes changes A-Z only.
                words = LETTERS.findall(text.as_py().lower().decode("utf-8", "replace"))
                seen.update(w for w in words if len(w) >= shortest)
                if len(seen) > COUNTED:
                    yield rows()
                    seen.clear()
        yield rows()

    texts = docs.select(F.col(text_col).cast("binary")).filter(F.col(text_col).isNotNull())
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= rarest)


def letters(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Words of one length as rows of Latin-1 bytes."""
    text = "".join(words.to_pylist()).encode("latin-1")
    return np.frombuffer(text, np.uint8).reshape(len(words), -1)


def letter_counts(spelt: np.ndarray) -> np.ndarray:
    out = np.zeros((len(spelt), COLUMNS), np.int32)
    rows = np.arange(len(spelt))
    for column in _COLUMN[spelt.T]:
        out[rows, column] += 1
    return out


def grow(points: np.ndarray, rows: np.ndarray, leaf: int):
    """A k-d tree over ``points[rows]``: (column, value, branch up to the value, branch above it), or the rows of a leaf."""
    here = points[rows]
    column = int(here.var(axis=0).argmax())
    if len(rows) <= leaf or (here[:, column] == here[0, column]).all():
        return rows
    value = min(int(np.median(here[:, column])), int(here[:, column].max()) - 1)
    low = here[:, column] <= value
    return column, value, grow(points, rows[low], leaf), grow(points, rows[~low], leaf)


def visit(node, points: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every leaf of a tree with the points whose distance to its box is at most ``reach``."""
    bounds = np.array([[0] * COLUMNS, [np.iinfo(np.int32).max] * COLUMNS], np.int64)
    waiting = [(node, np.arange(len(points)), np.zeros(len(points), np.int64), bounds)]
    while waiting:
        node, near, far, (least, most) = waiting.pop()
        if not len(near):
            continue
        if isinstance(node, np.ndarray):
            yield node, near
            continue
        column, value, low, high = node
        x = points[near, column]
        beyond = lambda a, b: np.maximum(a - x, 0) + np.maximum(x - b, 0)
        rest = far - beyond(least[column], most[column])
        for branch, a, b in ((low, least[column], value), (high, value + 1, most[column])):
            distance = rest + beyond(a, b)
            inside = distance <= reach
            box = np.array([least, most])
            box[:, column] = a, b
            waiting.append((branch, near[inside], distance[inside], box))


def one_replaced(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` that differ in exactly one letter."""
    differ = np.zeros((len(a), len(b)), np.min_scalar_type(a.shape[1]))
    for x, y in zip(a.T, b.T):
        differ += x[:, None] != y
    return np.nonzero(differ == 1)


def one_longer(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` become the same row of ``b`` by losing one letter: the letters that agree
    from the start and those that agree from the end must cover the shorter word."""
    run = lambda same: np.logical_and.accumulate(same, axis=1).sum(axis=1)
    return run(a[:, :-1] == b) + run((a[:, 1:] == b)[:, ::-1]) >= b.shape[1]


def near_words(index: np.ndarray, points: np.ndarray, tree, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs one edit apart, as rows of ``others`` and ``index``; others are as long or one letter longer.

    ``tree`` is grown over ``points``, the letter counts of ``index``.
    """
    counts = letter_counts(others)
    longer = others.shape[1] - index.shape[1]
    # Letter counts in one number: a word with one more letter is larger by a single bit.
    packed, packed_others = ((c.astype(np.uint64) << np.arange(0, 2 * COLUMNS, 2, dtype=np.uint64)).sum(axis=1) for c in (points, counts))
    found = [(np.zeros(0, np.int64),) * 2]
    for leaf, near in visit(tree, counts, 1 if longer else 2):
        for at in range(0, len(near), 1 << 14):
            part = near[at : at + (1 << 14)]
            if longer:
                more = packed_others[part][:, None] - packed[leaf]
                i, j = np.nonzero(more & (more - np.uint64(1)) == 0)
                right = one_longer(others[part[i]], index[leaf[j]])
                i, j = i[right], j[right]
            else:
                i, j = one_replaced(others[part], index[leaf])
            found.append((part[i], leaf[j]))
    i, j = zip(*found)
    return np.concatenate(i), np.concatenate(j)


def _placed(words: DataFrame) -> DataFrame:
    """Every word in the box it belongs to (``longer`` is null), and in each box that it has to search,
    among words of its length (0) and words one letter shorter (1): (length, box, longer, word, n)."""
    total = words.count()
    share = min(1.0, SAMPLE / max(total, 1))
    drawn = words.filter(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < F.lit(share * (1 << 30))).select("word").toArrow().column("word")
    lengths = np.array([len(w) for w in drawn.to_pylist()], np.int64)
    trees = {}
    for length in np.unique(lengths).tolist():
        points = letter_counts(letters(drawn.take(pa.array(np.flatnonzero(lengths == length)))))
        trees[length] = _numbered(grow(points, np.arange(len(points)), max(16, int(BOX * share / 2))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["length", "box", "longer", "word", "n"]
        for batch in batches:
            long = np.array([len(w) for w in batch.column("word").to_pylist()], np.int64)
            for length in np.unique(long).tolist():
                rows = batch.take(pa.array(np.flatnonzero(long == length)))
                points = letter_counts(letters(rows.column("word")))
                for longer, among, reach in ((None, length, 0), (0, length, 2), (1, length - 1, 1)):
                    for box, near in visit(trees.get(among, np.zeros(1, np.int64)), points, reach):
                        same = lambda v, kind: pa.array([v] * len(near), kind)
                        part = rows.take(pa.array(near))
                        yield pa.RecordBatch.from_arrays([same(among, pa.int32()), same(int(box[0]), pa.int32()), same(longer, pa.int32()), *part.columns], names=names)

    return words.select("word", "n").mapInArrow(place, "length int, box int, longer int, word string, n long")


def _numbered(tree, first: int = 0):
    """A tree with numbers in place of its leaves' rows."""
    count = iter(range(first, 1 << 31))

    def walk(node):
        return np.array([next(count)]) if isinstance(node, np.ndarray) else (*node[:2], walk(node[2]), walk(node[3]))

    return walk(tree)


def _search(table: pa.Table) -> pa.Table:
    """For each word of one box that has near words there: (word, n_near, and the most frequent one as count and word)."""
    longer = table.column("longer").to_pandas().to_numpy()
    index = table.filter(pa.array(np.isnan(longer.astype(float)))).sort_by("word")
    spelt, out = letters(index.column("word")), []
    points = letter_counts(spelt)
    tree = grow(points, np.arange(len(points)), LEAF)
    for kind in (0, 1):
        others = table.filter(pa.array(longer == kind)).sort_by("word")
        if len(others):
            i, j = near_words(spelt, points, tree, letters(others.column("word")))
            out.append(_best(others, index, i, j))
            if kind:
                out.append(_best(index, others, j, i))
    empty = {"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()), "rare": pa.array([], pa.int64()), "form": pa.array([], pa.string())}
    return pa.concat_tables([pa.table(empty), *out])


def _best(words: pa.Table, near: pa.Table, i: np.ndarray, j: np.ndarray) -> pa.Table:
    n = near.column("n").to_numpy()
    order = np.lexsort((j, -n[j], i))  # rows are sorted by word, so a smaller row is a smaller word
    at, first, count = np.unique(i[order], return_index=True, return_counts=True)
    best = j[order][first]
    return pa.table({"word": words.column("word").take(pa.array(at)), "n_near": count.astype(np.int64), "rare": -n[best], "form": near.column("word").take(pa.array(best))})


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: (word, root). Every round doubles the steps taken."""
    steps = materialize(forms)
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if further.filter("moved").isEmpty():
            return steps
        steps = further.drop("moved")


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Every word with its form: (word, form, root, n, n_near, form_n).

    ``words`` has one row for each word, in lower-case Latin letters, and its frequency ``n``. Two
    words are near when one inserted, deleted or replaced letter turns one into the other. A word's
    form is its most frequent near word (of equally frequent ones the first in code-point order),
    if that is at least ``ratio`` times as frequent (``ratio`` above 1); else null. ``root`` follows the
    forms to the last one. An empty table gives an empty result.
    """
    words = materialize(words.select("word", "n"))
    placed = materialize(_placed(words))
    # Boxes grow uneven where many words have the same letters; those are searched in several parts.
    parts = placed.filter("longer is null").groupBy("length", "box").agg(F.ceil(F.count(F.lit(1)) / BOX).cast("int").alias("parts"))
    own = F.array(F.pmod(F.xxhash64("word", F.lit(1)), F.col("parts")).cast("int"))
    dealt = placed.join(parts, ["length", "box"]).withColumn(
        "part", F.explode(F.when(F.col("longer").isNull(), own).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))).drop("parts")
    found = dealt.groupBy("length", "box", "part").applyInArrow(_search, "word string, n_near long, rare long, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rare", "form")).alias("best"))
    frequent = -F.col("best.rare") >= ratio * F.col("n")
    result = materialize(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.rare")).alias("form_n")))
    roots = _roots(result.filter("form is not null").select("word", F.col("form").alias("root")))
    return result.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Keeping the latest version of every key, in batch and as the reduction step of streams.

The reduction is an aggregate, not a window: ``max_by`` over a (sequence, tie-break) struct
combines map-side, so a key that holds a large share of all rows (a "living" record revised on
every delivery) is cut to one row per task before the shuffle instead of landing whole on one
reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litlake.operators.relational import mark_listed

SEQUENCE_COLUMN = "_sequence"


def sequence_of(sequence_by: Sequence[str], payload: Sequence[str]) -> Column:
    """Ordering struct: the sequence columns (NULL lowest), then a hash of the payload.

    The hash makes the winner among different rows tied on the sequence a function of the rows
    themselves, so it does not depend on arrival order, partitioning or replays.
    """
    fields = [F.col(c).alias(f"s{i}") for i, c in enumerate(sequence_by)]
    fields.append(F.xxhash64(*[F.col(c) for c in payload]).alias("tie"))
    return F.struct(*fields)


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    payload: Sequence[str] | None = None,
    keep_sequence: bool = False,
) -> DataFrame:
    """One row per key: the row with the greatest sequence, NULL lowest.

    Among different rows tied on the sequence, one wins whole, chosen by payload hash. Rows of
    the output are always whole input rows. With ``keep_sequence`` the ordering struct is kept in
    ``_sequence`` so that a later batch can be reduced against this result (see
    ``reduce_latest``).
    """
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys and c != SEQUENCE_COLUMN]
    if not payload and not keep_sequence:
        return df.select(*keys).distinct()
    if SEQUENCE_COLUMN in df.columns:
        order = F.col(SEQUENCE_COLUMN)
    else:
        order = sequence_of(sequence_by, payload)
    fields = [F.col(c) for c in payload]
    out = list(payload)
    if keep_sequence:
        fields.append(order.alias(SEQUENCE_COLUMN))
        out.append(SEQUENCE_COLUMN)
    reduced = df.groupBy(*keys).agg(F.max_by(F.struct(*fields), order).alias("_row"))
    return reduced.select(*keys, *[F.col("_row")[c].alias(c) for c in out])


def sequenced(df: DataFrame, keys: Sequence[str], sequence_by: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Keys and payload of every row with its ordering struct in ``_sequence``, not yet reduced."""
    return df.select(*keys, *payload, sequence_of(sequence_by, payload).alias(SEQUENCE_COLUMN))


def reduce_latest(current: DataFrame | None, changes: DataFrame, keys: Sequence[str], changed: DataFrame | None = None) -> DataFrame:
    """Fold sequenced changes, of which a key may have several, into a current table; both carry ``_sequence``.

    Only keys present in ``changes`` can change: rows whose keys are surely not among them are kept
    as they are and never shuffled, the rest is reduced again together with the changes. A row that
    takes part without having changes comes out as it went in. ``changed`` may give the keys of
    ``changes`` where they are stored already. Idempotent: folding the same changes twice gives the
    same table, so replayed micro-batches are harmless.
    """
    keys = list(keys)
    payload = [c for c in changes.columns if c not in keys and c != SEQUENCE_COLUMN]
    if current is None:
        return latest_by_key(changes, keys, [], payload=payload, keep_sequence=True)
    marked = mark_listed(current, changes.select(*keys) if changed is None else changed, keys)
    untouched = marked.filter("not _listed").drop("_listed")
    touched = marked.filter("_listed").drop("_listed").unionByName(changes)
    return untouched.unionByName(latest_by_key(touched, keys, [], payload=payload, keep_sequence=True))


def distinct_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct value of ``keys`` (NULLs compare equal); which duplicate survives is open."""
    return df.dropDuplicates(list(keys))


def high_water_mark(df: DataFrame, col: str) -> DataFrame:
    """One-row frame holding the greatest non-NULL ``col`` as ``mark`` (NULL when there is none)."""
    return df.agg(F.max(col).alias("mark"))


def changed_since(source: DataFrame, mark: DataFrame, col: str, inclusive: bool = False) -> DataFrame:
    """Rows of ``source`` strictly newer than the one-row ``mark`` (or at least as new).

    A NULL mark (an empty target) lets every row through; otherwise NULL ``col`` values never
    pass. The mark is a single-row aggregate, evaluated once as a scalar subquery.
    """
    value = F.col(col)
    mark_value = mark.select("mark").scalar()
    newer = (value >= mark_value) if inclusive else (value > mark_value)
    return source.filter(mark_value.isNull() | newer)


def upsert(target: DataFrame | None, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows whole, insert new keys, delete nothing.

    ``changes`` must hold at most one row per key.
    """
    if target is None:
        return changes
    kept = target.join(changes.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(changes)

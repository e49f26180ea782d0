"""Dividing a corpus into shards that are balanced in bytes, tokens and rows together.

Vector bin packing: documents with equal texts form a group that stays together, groups are
gathered into a bounded number of parcels, and each parcel, largest first, goes to the shard whose
remaining capacity points most nearly in the parcel's direction (the largest dot product). Parcels
come in three grades, so that the small ones level out what the large ones leave. A group too
large for one parcel is a load of its own, and is split only if no shard has room for all of it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.common import documents
from litlake.sources.storage import materialize

SHARDS = 24
#: Parcels of each grade, and the share of all groups that goes to it.
PARCELS = 2048
GRADES = (0.9, 0.09, 0.01)
#: A group with more than this share of all bytes, tokens or rows is placed by itself, in pieces of this share.
LARGEST_GROUP = 1 / 2048
#: A group up to this part of a shard is never split.
WHOLE_PART = 0.25
#: Bytes that a stored row takes besides its text.
ROW_BYTES = 8
#: Documents numbered by one sort.
ROWS_PER_RUN = 200_000

#: What to balance, and how much each counts: a loader waits for the shard with the most bytes.
_LOAD = ("bytes", "tokens", "rows")
WEIGHTS = (256.0, 1.0, 1.0)


def place(loads: np.ndarray, shards: int, weights: tuple[float, ...], groups: np.ndarray | None = None) -> np.ndarray:
    """The shard of each load vector (one row each, all components balanced by their weights).

    Capacities are equal. A load goes where its dot product with what is left is highest; the
    heaviest loads go first. Loads with the same number in ``groups`` go to one shard together,
    unless they are a large part of a shard and none has room for them all.
    """
    groups = np.arange(len(loads)) if groups is None else groups
    total = np.maximum(loads.sum(axis=0), 1)
    unit = loads / total
    left = np.full((shards, loads.shape[1]), 1 / shards)
    out = np.zeros(len(loads), np.int64)
    _, group = np.unique(groups, return_inverse=True)
    members = np.split(np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))[:-1]) if len(loads) else []
    whole = np.array([unit[m].sum(axis=0) for m in members]).reshape(-1, loads.shape[1])
    for g in np.lexsort((np.arange(len(whole)), -whole[:, 0], -whole.max(axis=1))):
        room = (left >= whole[g]).all(axis=1)
        together = len(members[g]) == 1 or room.any() or whole[g].max() <= WHOLE_PART / shards
        for part in [members[g]] if together else members[g][:, None]:
            load = unit[part].sum(axis=0)
            score = left @ (load * weights)
            k = np.argmax(np.where(room, score, -np.inf) if len(part) > 1 and room.any() else score)
            out[part] = k
            left[k] -= load
    return out


def balanced_shards(docs: DataFrame, shards: int = SHARDS, weights: tuple[float, ...] = WEIGHTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with its shard: (id, size, text_crc32, shard, slot).

    ``size`` is the text's length in UTF-8 bytes plus ``ROW_BYTES``; a null text has none and its
    checksum is 0. Equal texts share a shard, unless they are a large part of one and fit into none
    whole. ``slot`` numbers the rows of a shard from 0 without gaps, in no particular
    order; rows that repeat an id get slots of their own. Tokens are counted as runs of characters
    between spaces. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("checksum"),
        F.xxhash64(text, F.lit(0)).alias("content"),
        (F.length(text) - F.length(F.translate(text, " ", "")) + 1).cast("long").alias("tokens"),
        F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(1 << 40)).alias("spread"),
    ))
    load = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    total = rows.agg(*load).first()
    most = {k: (total[k] or 0) * LARGEST_GROUP for k in _LOAD}
    # At most one group in each component can fill a 2,048th of it, so this table is small.
    large = rows.groupBy("content").agg(*load).select(
        "content", F.ceil(F.greatest(*[F.col(k) / F.lit(max(most[k], 1.0)) for k in _LOAD])).alias("pieces")
    ).filter("pieces > 1")
    unit = F.pmod(F.xxhash64("content", F.lit(2)), F.lit(1 << 20)) / (1 << 20)
    grade = F.when(unit < GRADES[0], 0).when(unit < GRADES[0] + GRADES[1], 1).otherwise(2)
    parcel = F.when(F.col("pieces").isNull(), F.struct(grade.cast("long").alias("of"), F.pmod("content", F.lit(PARCELS)).alias("part")))
    parcel = parcel.otherwise(F.struct(F.col("content").alias("of"), F.pmod("spread", "pieces").alias("part")))
    rows = rows.join(F.broadcast(large), "content", "left").select("id", "size", "tokens", "checksum", "spread", parcel.alias("parcel"))
    parcels = rows.groupBy("parcel").agg(*load).orderBy("parcel").collect()  # bounded: three grades and the pieces
    # The parcels of a grade hold groups of their own; the pieces of a large group belong together.
    firsts: dict[int, int] = {}
    groups = np.array([i if (of := p["parcel"]["of"]) in range(len(GRADES)) else firsts.setdefault(of, i) for i, p in enumerate(parcels)], np.int64)
    to = place(np.array([[p[k] for k in _LOAD] for p in parcels], float).reshape(-1, len(_LOAD)), shards, weights, groups)
    placed = docs.sparkSession.createDataFrame(
        [(p["parcel"]["of"], p["parcel"]["part"], int(s)) for p, s in zip(parcels, to)], "of long, part long, shard int"
    ).select(F.struct("of", "part").alias("parcel"), "shard")
    runs = 1 + (total["rows"] or 0) // (shards * ROWS_PER_RUN)
    rows = rows.join(F.broadcast(placed), "parcel").withColumn("run", F.pmod("spread", F.lit(runs)))
    return _numbered(rows, id_col)


def _numbered(rows: DataFrame, id_col: str) -> DataFrame:
    """Slots without gaps: rows are numbered within short runs, and runs start where others end."""
    from pyspark.sql import Window

    counts = rows.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("shard", "run").orderBy("spread", "id")) - 1
    return rows.withColumn("own", own).join(starts, ["shard", "run"]).select(
        F.col("id").alias(id_col), "size", F.col("checksum").alias("text_crc32"), "shard", (F.col("start") + F.col("own")).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; copies of a text share a shard that can hold them."""
    return balanced_shards(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

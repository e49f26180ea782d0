"""Exact de-duplication of documents, comparing texts without their white space.

Two passes around a Bloom filter. The first pass counts hash slots and turns the slots that were
hit more than once into a filter; the second tests every row against it. Only rows that may be
repeated are shuffled and compared by their SHA-256; all others pass straight through. Everything
is DataFrame expressions, and texts themselves are read once and never shuffled: each becomes a
row of id, length and digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.common import WHITE_SPACE, documents, without_rows
from litlake.sources.storage import materialize

#: Bits of the filter: at most 16 MB to broadcast, whatever the input. A filter that fills up lets
#: more rows take the exact comparison; the result stays the same.
FILTER_BITS = 1 << 27


def _slots() -> list[Column]:
    """Two slots of the filter for a digest, numbered from 1."""
    h = F.xxhash64("digest")
    return [F.pmod(h, F.lit(FILTER_BITS)) + 1, F.pmod(F.shiftrightunsigned(h, 32), F.lit(FILTER_BITS)) + 1]


def _repeated_slots(rows: DataFrame) -> DataFrame:
    """The Bloom filter of slots hit more than once, as 4 KB bitmaps: (part, bits)."""
    hit = rows.select(F.explode(F.array(*_slots())).alias("slot")).groupBy("slot").count().filter("count > 1")
    return hit.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )


def _is_set(bits: Column, slot: Column) -> Column:
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(bits, (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1, F.lit(False))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row the copy that stays: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they are identical without ASCII white space; a null text counts as
    empty. Of equal texts the longest original stays (in code points), then the smallest id.
    Ids are expected to be unique; rows that repeat the id of the row that stays are kept as well.
    An empty table gives an empty result, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).alias("id"),
        F.length(text).cast("long").alias("length"),
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, "").cast("binary"), 256)).alias("digest"),
    ))
    repeated = F.broadcast(_repeated_slots(rows))
    first, second = _slots()
    tested = (
        rows.withColumns({"part": F.bitmap_bucket_number(first), "other": F.bitmap_bucket_number(second)})
        .join(repeated, "part", "left")
        .withColumn("maybe", _is_set(F.col("bits"), first)).drop("part", "bits")
        .join(repeated.withColumnsRenamed({"part": "other"}), "other", "left")
        .withColumn("maybe", F.col("maybe") & _is_set(F.col("bits"), second)).drop("other", "bits")
    )
    candidates = tested.filter("maybe")
    groups = candidates.groupBy("digest").agg(
        F.min(F.struct((-F.col("length")).alias("longest"), "id")).alias("first"),
        F.count(F.lit(1)).alias("group_size"),
    )
    compared = candidates.join(groups, "digest").select("id", F.col("first.id").alias("keep_id"), "group_size", "digest")
    alone = tested.filter(~F.col("maybe")).select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    return compared.unionByName(alone).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    return without_rows(docs, exact_duplicates(docs, id_col, text_col).filter(~F.col("kept")), id_col)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of every document stays."""
    return exact_duplicates(documents(spark, data_dir))

"""Rows that de-duplication keeps, with all their columns."""

from litlake.llm import exact_dedup, near_dedup


def test_copies_go_and_other_columns_stay(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [
        (1, text, "a"), (2, text + " more", "b"), (3, " ".join(f"other{i}" for i in range(200)), "c"),
        (4, None, "d"), (5, "", "e"), (6, text.replace(" ", "  "), "f"), (None, "no id at all", "g"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    near = near_dedup.drop_near_duplicates(docs)
    assert near.columns == docs.columns
    assert {r.kept for r in near.collect()} == {"a", "c", "d", "e", "g"}
    exact = exact_dedup.drop_exact_duplicates(docs)
    assert exact.columns == docs.columns
    assert {r.kept for r in exact.collect()} == {"b", "c", "d", "f", "g"}  # of equal texts the longest stays

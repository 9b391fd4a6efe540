"""Joins of frequent keys in blocks, against the plain join, on rows made up for the test."""

from stocktake.functions.ordering import join_in_blocks


def test_join_in_blocks(spark):
    rows = [("hot", batch, "x") for batch in range(20)] + [("hot", 3, "x"), ("cold", 7, "y"), ("alone", 1, "z")]
    rows = spark.createDataFrame(rows, "name string, batch long, note string")
    odd = spark.createDataFrame([(None, 1, "no key"), ("hot", None, "no order"), ("hot", -1, "before all")], rows.schema)
    per_key = spark.createDataFrame([("hot", 5), ("cold", 6), ("unused", 7), (None, 8)], "name string, first long")

    found = join_in_blocks(rows.unionAll(odd), per_key, "name", "batch", block_size=4)
    plain = rows.unionAll(odd).where("batch is not null").join(per_key, "name")
    assert found.columns == plain.columns
    assert sorted(found.collect()) == sorted(plain.collect())
    assert found.count() == 23
    assert join_in_blocks(rows.limit(0), per_key, "name", "batch").isEmpty()

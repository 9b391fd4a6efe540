"""Properties over generated input; every text here is made up by the generator."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stocktake.functions.sql_text import annotate, tokenize
from tests import brute_sql

PIECES = ["SELECT", "FROM", "JOIN", "AS", "as", "WITH", ",", "(", ")", ".", "'", '"', "`", "\\", "/*", "*/", "--",
          "\n", " ", "\t", "a.b", "`x y`", "db1.t_2", "é", "日本", "''", "1.5", ";"]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=40).map("".join), min_size=50, max_size=50))
def test_tokens_join_back_to_the_text(spark, texts):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "full_name string, ddl string")
    toks = tokenize(df, "ddl", ["full_name"])
    joined = (toks.groupBy("full_name").agg(F.array_sort(F.collect_list(F.struct("pos", "full"))).alias("ts"))
              .select("full_name", F.array_join(F.transform("ts", lambda x: x.getField("full")), "").alias("t")))
    got = {r.full_name: r.t for r in joined.collect()}
    for i, t in enumerate(texts):
        assert got.get(str(i), "") == t
        assert "".join(x for _, x, _ in brute_sql.tokens(t)) == t


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=30).map("".join), min_size=30, max_size=30))
def test_body_offsets_agree_with_scanner(spark, texts):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "full_name string, ddl string")
    offs = (annotate(tokenize(df, "ddl", ["full_name"]), ["full_name"])
            .groupBy("full_name").agg(F.min("body_off").alias("o")))
    got = {r.full_name: r.o for r in offs.collect()}
    for i, t in enumerate(texts):
        toks = brute_sql.tokens(t)
        b = brute_sql.body_start(toks)
        assert got.get(str(i)) == (toks[b][2] if b is not None else None)

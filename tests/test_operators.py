"""Small hand-built cases for the operators, including boundary rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.functions.parsing import parse_delimited, strict_int
from tidepool.functions.keywords import keyword_array, split_keywords_with_dictionary
from tidepool.operators import joins, routing, topn, windows
from tidepool.operators.scan import running_aggregates, sequence_bucket
from tidepool.operators.sequence import next_within
from tidepool.plans.text import count_words


def readings(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "seq long, id string, ts long, vc int")


def by_seq(df, col):
    return [r[col] for r in df.orderBy("seq").collect()]


def test_bucketed_scan_does_not_depend_on_bucket_width(spark):
    rows = [("s1" if i % 3 else "s2", i, (i * 7) % 11) for i in range(60)]
    df = readings(spark, rows)
    w = Window.partitionBy("id").orderBy("seq")
    expect = df.withColumn("s", F.sum("vc").over(w)).withColumn("m", F.max("vc").over(w)).orderBy("seq").collect()
    for width in (1, 4, 7, 1000):
        got = running_aggregates(df, ["id"], ["seq"], {"s": ("sum", F.col("vc").cast("long")), "m": ("max", F.col("vc"))},
                                 sequence_bucket("seq", width)).orderBy("seq").collect()
        assert [(r.s, r.m) for r in got] == [(r.s, r.m) for r in expect]


def test_flat_map_and_side_outputs(spark):
    df = readings(spark, [("one", 70, 7), ("two", 80, 8), ("none", 90, 9), ("two", 81, 8)])
    values = F.when(F.col("id") == "one", F.array(F.col("vc").cast("long"))).when(
        F.col("id") == "two", F.array(F.col("ts"), F.col("vc").cast("long")))
    assert sorted(r.value for r in routing.flat_map(df, values, ["seq"]).collect()) == [7, 8, 8, 80, 81]
    outs = routing.split_stream(df, [("late", F.col("ts") > 80), ("two", F.col("id") == "two")], "rest")
    assert {k: v.count() for k, v in outs.items()} == {"late": 2, "two": 1, "rest": 1}


def test_tumbling_window_counts(spark):
    df = readings(spark, [("x", t, 1) for t in [0, 29, 30, 39, 39, 40, 71]])
    got = windows.windowed(df, ["id"], F.timestamp_seconds("ts"), "10 seconds", [F.count(F.lit(1)).alias("n")])
    starts = sorted((r.window_start.second + 60 * r.window_start.minute, r.n) for r in got.collect())
    assert starts == [(0, 1), (20, 1), (30, 3), (40, 1), (70, 1)]


def test_window_top_n_breaks_ties_by_value(spark):
    df = readings(spark, [("x", t, v) for t, v in [(3, 9), (4, 9), (6, 5), (7, 4), (8, 4), (8, 5), (9, 6)]])
    got = topn.window_top_n(df, "vc", F.timestamp_seconds("ts"), "10 seconds", "5 seconds", 2).collect()
    by_end = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        by_end.setdefault(int(r.window_end.timestamp()), []).append((r.vc, r["count"]))
    assert by_end == {5: [(9, 2)], 10: [(4, 2), (5, 2)], 15: [(4, 2), (5, 2)]}


def test_window_and_interval_joins(spark):
    left = spark.createDataFrame([(0, "x", 104), (1, "x", 105), (2, "y", 100)], "lseq long, id string, lts long")
    right = spark.createDataFrame([(0, "x", 102), (1, "x", 107), (2, "x", 108), (3, "z", 100)], "rseq long, id string, rts long")
    wj = joins.window_join(left, right, ["id"], F.timestamp_seconds("lts"), F.timestamp_seconds("rts"), "5 seconds")
    ij = joins.interval_join(left, right, ["id"], "lts", "rts", -2, 2)
    assert sorted((r.lseq, r.rseq) for r in wj.collect()) == [(0, 0), (1, 1), (1, 2)]
    assert sorted((r.lseq, r.rseq) for r in ij.collect()) == [(0, 0), (1, 1)]


def test_stream_join_pairs_and_union(spark):
    a = spark.createDataFrame([(k,) for k in [7, 7, 7, 8, None]], "k int")
    b = spark.createDataFrame([(k,) for k in [7, 7, 9, None]], "k int")
    assert joins.stream_join(a, b, ["k"]).count() == 6
    assert routing.union_all(a, b).count() == 9


def test_count_window_fires_only_full_groups(spark):
    df = readings(spark, [(str(i), i, i) for i in range(1, 9)])
    assert windows.count_window(df, ["id"], ["seq"], 5, [F.sum("vc").alias("s")]).count() == 0
    df2 = readings(spark, [("a", i, i) for i in range(1, 12)])
    got = windows.count_window(df2, ["id"], ["seq"], 5, [F.sum("vc").alias("s")], width=3).orderBy("window_no").collect()
    assert [(r.window_no, r.s) for r in got] == [(0, 15), (1, 40)]


def test_sessions_split_on_touching_spans(spark):
    df = readings(spark, [("a", 0, 1), ("a", 4, 1), ("a", 9, 1), ("a", 20, 1)])
    got = windows.session_windows(df, ["id"], "ts", "seq", F.lit(5).cast("long"), [F.count(F.lit(1)).alias("n")],
                                  bucket_seconds=7).collect()
    assert sorted(r.n for r in got) == [1, 1, 2]


def test_next_within_bounds(spark):
    df = spark.createDataFrame([("m", 0, 0, True), ("m", 9999, 1, False), ("m", 30000, 2, True), ("m", 40000, 3, True)],
                               "mid string, ts long, o long, is_entry boolean")
    got = {r.o: r.next_is_entry for r in next_within(df, ["mid"], "ts", ["o"], 10000, ["is_entry"]).collect()}
    assert got == {0: False, 1: None, 2: None, 3: None}


def test_strict_integer_parsing(spark):
    df = spark.createDataFrame([("s1,1,2",), ("s1,+1,-2,,",), ("s1,1.5,2",), ("s1, 1,2",), ("s1,1",), (",1,2",),
                                ("s1,1,99999999999",), ("",)], "line string")
    got = [(r.ok, r.id, r.ts, r.vc) for r in parse_delimited(df, "line").collect()]
    assert got == [(True, "s1", 1, 2), (True, "s1", 1, -2), (False, None, None, None), (False, None, None, None),
                   (False, None, None, None), (True, "", 1, 2), (False, None, None, None), (False, None, None, None)]
    t = spark.createDataFrame([("007",), ("5 ",), ("-3",)], "s string").select(strict_int(F.col("s")).alias("v"))
    assert [r.v for r in t.collect()] == [7, None, -3]


def test_word_count_java_split_rules(spark):
    # Three two-word lines, one word repeated.
    df = spark.createDataFrame([("hello spark\nhello world\nhello java",), ("",), ("   ",), ("a  b ",), (None,)], "text string")
    got = {r.word: r["count"] for r in count_words(df, "text").collect()}
    assert got == {"hello": 3, "spark": 1, "world": 1, "java": 1, "": 2, "a": 1, "b": 1}


def test_keyword_runs(spark):
    df = spark.createDataFrame([("  Red\tSHOES 2024 ",), ("ｆｕｌｌ café 手机壳",), ("!!",)], "t string")
    got = [r.k for r in df.select(keyword_array(F.col("t")).alias("k")).collect()]
    assert got == [["red", "shoes", "2024"], ["ｆｕｌｌ", "café", "手机壳"], []]
    dic = spark.createDataFrame([("手机",), ("机壳",)], "word string")
    seg = split_keywords_with_dictionary(spark.createDataFrame([("买手机壳 red",)], "t string"), "t", dic)
    assert sorted(r.keyword for r in seg.collect()) == ["red", "买", "手机", "机壳"]


def test_custom_aggregate_partial_then_final(spark):
    from tidepool.operators.custom import custom_aggregate, map_with_setup
    df = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 5)], "k string, v int").repartition(4)
    got = custom_aggregate(df, ["k"], lambda: [0, 0], lambda s, p: [s[0] + int(p["v"].sum()), s[1] + len(p)],
                           lambda a, b: [a[0] + b[0], a[1] + b[1]], lambda s: s[0] / s[1], "mean", "double")
    assert {r.k: r.mean for r in got.collect()} == {"a": 24.5, "b": 5.0}
    opened = map_with_setup(df, lambda: {"add": 1}, lambda res, b: b.assign(v=b["v"] + res["add"]), df.schema)
    assert opened.agg(F.sum("v")).first()[0] == sum(range(50)) + 5 + 51


def test_custom_aggregate_folds_before_the_shuffle(spark):
    from tidepool.operators.custom import custom_aggregate
    rows = [(None if i % 5 == 0 else f"k{i % 3}", i) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(3)
    # every state counts how many tasks it was merged from
    got = custom_aggregate(df, ["k"], lambda: [0, 0], lambda s, p: [s[0] + len(p), 1], lambda a, b: [a[0] + b[0], a[1] + b[1]],
                           lambda s: f"{s[0]} {s[1]}", "out", "string")
    counts = {k: sum(r[0] == k for r in rows) for k in {r[0] for r in rows}}
    assert {r.k: r.out for r in got.collect()} == {k: f"{n} 3" for k, n in counts.items()}


def test_retained_join_bound(spark):
    from tidepool.operators.joins import retained_join
    left = spark.createDataFrame([("o1", 100), ("o2", 100)], "k string, t long")
    right = spark.createDataFrame([("o1", 1005), ("o2", 1006)], "k2 string, t2 long").withColumnRenamed("k2", "k")
    got = retained_join(left, right, ["k"], "t", "t2", 905).collect()
    assert [r.t2 for r in got] == [1005]


def test_hot_items_from_headerless_csv(spark, tmp_path):
    from tidepool.plans.clicks import hot_items_of
    from tidepool.sources.text import read_csv
    rows = [(1, 7, 1, "pv", 0), (2, 7, 1, "pv", 10), (3, 8, 1, "pv", 20), (4, 9, 1, "buy", 30), (5, 8, 1, "pv", 400)]
    path = str(tmp_path / "clicks")
    spark.createDataFrame(rows, "u long, i long, c int, b string, t long").write.csv(path)
    top = hot_items_of(read_csv(spark, path)).where(F.col("window_end") == F.timestamp_seconds(F.lit(3600))).collect()
    assert [(r["rank"], r.item_id, r.view_count) for r in top] == [(1, 7, 2), (2, 8, 2)]

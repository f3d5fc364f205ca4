"""Table store, CSV quarantine, layout, console ids and user ids over successive feeds, with hand-written rows."""

import random

import pytest
from pyspark.sql import functions as F

from reelgraph import jobs
from reelgraph.functions.columns import parsed_user_id
from reelgraph.operators.catalogue import genre_ratings_by_year, with_event_time
from reelgraph.operators.dense_ids import extend_users_index
from reelgraph.plans.layout import keyed_matrix_layout
from reelgraph.sources.csv import read_table_csv
from reelgraph.sources.tables import SCHEMAS, TableStore


def test_a_store_replaces_a_table_and_replays_a_batch(spark, tmp_path):
    store = TableStore(spark, root=str(tmp_path))
    for n in (3, 5):
        assert store.write("t", spark.range(n)).count() == n
        store.write("parts", spark.range(n), tag="0001")
    assert store.read("t").count() == 5 and store.committed_in_run("t")
    assert [(tag, spark.read.parquet(path).count()) for tag, path in store.tagged_parts("parts")] == [("0001", 5)]
    assert not TableStore(spark, root=str(tmp_path)).committed_in_run("t")


def test_preparation_runs_twice_on_one_store(spark, data_root, tmp_path):
    store = TableStore(spark, root=str(tmp_path))
    first = jobs.run_prepare_all(spark, f"{data_root}/sf0.001", store=store).collect()
    tables = {r.table_name: sorted(store.read(r.table_name).collect(), key=str) for r in first}
    again = jobs.run_prepare_all(spark, f"{data_root}/sf0.001", store=store).collect()
    assert again == first and len(first) == 10
    assert all(sorted(store.read(name).collect(), key=str) == rows for name, rows in tables.items())


def test_csv_keeps_line_breaks_and_reports_what_does_not_fit(spark, tmp_path):
    text = ('movieId,title,genres\n1,"two\nlines","a"\n\n2,"","b ""c"""\n3,,\n4,"few"\n5,"a","b","many"\nsix,"a","b"\n'
            '7,"blank\n\nline","x"\n')
    (tmp_path / "movies.csv").write_text(text)
    rows, bad = read_table_csv(spark, str(tmp_path / "movies.csv"), "movies")
    assert sorted(tuple(r) for r in rows.collect()) == [
        (1, "two\nlines", "a"), (2, "", 'b "c"'), (3, None, None), (7, "blank\n\nline", "x")]
    assert sorted(r.reason for r in bad.collect()) == ["blank_line"] + 3 * ["does_not_fit_schema"]


def test_a_hot_movie_spans_several_files(spark, tmp_path):
    matrix = spark.range(9000).select(F.col("id").cast("int").alias("users_ind"),
                                      F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 100).cast("int").alias("movies_ind"),
                                      F.lit(3.0).alias("rating"))
    copies = keyed_matrix_layout(matrix, TableStore(spark, root=str(tmp_path)), num_files=9)
    for copy in copies:
        sizes = [r["count"] for r in copy.groupBy(F.input_file_name()).count().collect()]
        assert sum(sizes) == 9000 and max(sizes) < 2000
        assert copy.exceptAll(matrix).isEmpty()


@pytest.mark.parametrize("line,user_id", [(" 12\r\n", 12), ("+7", 7), ("12\u0085", None), ("12\u2028", None), ("12\u2029", None), ("", None)])
def test_console_ids(spark, line, user_id):
    assert spark.createDataFrame([(line,)], "x string").select(parsed_user_id("x")).first()[0] == user_id


def test_user_ids_stay_over_successive_feeds(spark):
    index = spark.createDataFrame([(10, 1), (20, 2)], "userId long, ind int")
    one = extend_users_index(index, spark.createDataFrame([(20,), (30,)], "userId long"))
    two = extend_users_index(one, spark.createDataFrame([(5,), (30,)], "userId long"))
    assert sorted(tuple(r) for r in two.collect()) == [(5, 4), (10, 1), (20, 2), (30, 3)]


def test_genre_ratings_by_year(spark):
    genres = spark.createDataFrame([(1, "Drama"), (1, "Drama"), (1, ""), (2, "Drama")], "movieId long, genres string")
    rows = [(1, 4.0, 0), (1, 2.0, 31_535_999), (2, 5.0, 31_536_000), (2, 1.0, None), (3, 5.0, 0)]
    ratings = with_event_time(spark.createDataFrame(rows, "movieId long, rating double, timestamp int"))
    got = sorted((tuple(r) for r in genre_ratings_by_year(genres, ratings).collect()), key=str)
    assert got == [("", 1970, 2, 3.0), ("Drama", 1970, 2, 3.0), ("Drama", 1971, 1, 5.0), ("Drama", None, 1, 1.0)]


def test_one_large_csv_file_without_strings_is_read_by_many_tasks(spark, tmp_path):
    names = SCHEMAS["ratings"].fieldNames()
    values = {"rating": "3.5"}
    lines = [",".join(values.get(name, str(k)) for name in names) for k in range(1, 3001)]
    (tmp_path / "ratings.csv").write_text("\n".join([",".join(names), *lines[:1500], "", " \t", "1,x", *lines[1500:]]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        rows, bad = read_table_csv(spark, str(tmp_path / "ratings.csv"), "ratings")
        assert len(rows.inputFiles()) > 1
        assert sorted(r[0] for r in rows.collect()) == list(range(1, 3001))
        assert sorted((r.reason, r.line) for r in bad.collect()) == [("blank_line", ""), ("blank_line", " \t"), ("does_not_fit_schema", "1,x")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("size", ["40b", "300b", "1m"])
def test_one_large_csv_file_with_line_breaks_in_strings_is_read_by_many_tasks(spark, tmp_path, size):
    rng = random.Random(9)
    pieces = ["a", " ", ",", '"', "\n", "\r\n", "\n\n", "é", '","', "long words " * 9, "movieId,title,genres"]
    rows = [(k, *["".join(rng.choices(pieces, k=rng.randint(0, 6))) if rng.random() < 0.5 else rng.choice(["plain", "", None]) for _ in range(2)])
            for k in range(400)]
    text = ["" if v is None else str(v) if isinstance(v, int) else '"' + v.replace('"', '""') + '"' for r in rows for v in r]
    lines = [",".join(text[k:k + 3]) for k in range(0, len(text), 3)]
    # Damaged lines: a stray quote inside a plain value, and too few fields.
    damaged = ['900,5" disc,x"', "901,few"]
    (tmp_path / "movies.csv").write_bytes("\n".join(["movieId,title,genres", *lines[:200], *damaged, *lines[200:]]).encode() + b"\n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got, bad = read_table_csv(spark, str(tmp_path / "movies.csv"), "movies")
        got = {r.movieId: tuple(r) for r in got.collect()}
        assert got.pop(900, None) in (None, (900, '5" disc', 'x"'))
        assert got == {r[0]: r for r in rows}
        assert [r.line for r in bad.collect()] == ["901,few"]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)

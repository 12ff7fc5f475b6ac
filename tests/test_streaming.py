"""Streaming jobs reach the batch result, across a restart, on files built here."""

import datetime as dt
import os

from vidcat.operators.cleaning import clean_lines
from vidcat.streaming import changelog, jobs

# Made-up raw lines, delivered as three files; the newest snapshot arrives first.
FILES = [
    ["v1\t10\t1\t1\t1\tMusic\t2014-01-01T00:00:00.000Z", "v2\t5\t0\t0\t0\tGames\t2015-01-01T00:00:00Z"],
    ["v1\t8\t1\t1\t1\tMusic\t2014-01-01T00:00:00.000Z", "junk", "v3\tnull\t1\t1\t1\tGames\t"],
    ["v2\t5\t0\t0\t0\tGames\t2015-01-01T00:00:00Z", "v4\t1\t1\t1\t1\tMusic\t2016-01-01T00:00:00Z\t"],
]


def _deliver(folder, i):
    path = os.path.join(folder, f"f{i}.txt")
    with open(path, "w") as f:
        f.write("\n".join(FILES[i]) + "\n")
    os.utime(path, (1000 + i, 1000 + i))


def test_clean_stream_with_restart_equals_batch(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, p) for p in ("src", "table", "ckpt"))
    os.makedirs(src)
    _deliver(src, 0)
    jobs.start_clean_video_lines(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    _deliver(src, 1)
    _deliver(src, 2)
    jobs.start_clean_video_lines(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = jobs.clean_video_table(spark, table)
    want = clean_lines(spark.createDataFrame([(v,) for f in FILES for v in f], "value string"))
    assert sorted(got.collect()) == sorted(want.collect())
    # A third run with nothing new changes nothing.
    jobs.start_clean_video_lines(spark, src, table, ckpt).awaitTermination()
    assert sorted(jobs.clean_video_table(spark, table).collect()) == sorted(want.collect())


def test_category_counts_count_ids_once(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, p) for p in ("src", "table", "ckpt"))
    os.makedirs(src)
    for i in range(3):
        _deliver(src, i)
        jobs.start_category_counts(spark, src, table, ckpt).awaitTermination()
    got = {r["category"]: r["n_videos"] for r in jobs.category_counts(spark, table).collect()}
    assert got == {"Music": 2, "Games": 1}


def test_answers_count_however_late_they_arrive(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, p) for p in ("src", "table", "ckpt"))
    body = '{"items": [{"id": "a"}, {"id": "b"}]}'
    for day in (20, 11, 20, 2):  # the second answer is nine days late, the last one eighteen
        row = (day, "l", dt.datetime(2017, 12, day, 5, 30), "a,b", body)
        spark.createDataFrame([row], jobs.RESPONSE_SOURCE_SCHEMA).write.mode("append").parquet(src)
        jobs.start_items_per_hour(spark, src, table, ckpt).awaitTermination()
    assert {(r.window_start.day, r.n_responses, r.n_items) for r in jobs.items_per_hour(spark, table).collect()} == {(20, 2, 4), (11, 1, 2), (2, 1, 2)}


def test_folding_keeps_the_table_and_spares_readers_the_old_batches(spark, scratch):
    schema, order = "k STRING, n BIGINT", ["n"]

    def write(batch, *rows):
        changelog.batch_writer(scratch)(spark.createDataFrame(rows, schema), batch)

    def current():
        return {tuple(r) for r in changelog.current_rows(spark, scratch, schema, "k", order, ["k", "n"]).collect()}

    def fold():
        return changelog.fold_changes(spark, scratch, schema, "k", order)

    write(0, ("a", 1), ("b", 1))
    write(1, ("a", 3))
    assert current() == {("a", 3), ("b", 1)} and fold() == 2 and fold() == 0
    write(2, ("a", 2), ("c", 5))
    write(1, ("a", 99))  # a finished batch that Spark repeats is not written again
    assert current() == {("a", 3), ("b", 1), ("c", 5)}
    # A folding and a batch that stopped half-way: their files are there, but not marked as whole.
    spark.createDataFrame([("a", 77)], schema).write.parquet(os.path.join(scratch, "folded", "version=2", "bucket=0-of-64"))
    spark.createDataFrame([("a", 78)], schema).write.parquet(os.path.join(scratch, "changes", "batch_id=3", "_temporary"))
    assert current() == {("a", 3), ("b", 1), ("c", 5)} and fold() == 1 and current() == {("a", 3), ("b", 1), ("c", 5)}
    # Readers need the folded batches no more.
    assert changelog.read_changes(spark, scratch, schema, after=2).count() == 0

"""Review-store merges and the streaming jobs on small made-up feeds."""

import datetime as dt

from pyspark.sql import functions as F

from hybridrec.operators import cleaning
from hybridrec.sources.feed import RAW_FEED_SCHEMA
from hybridrec.streaming import jobs as sj
from hybridrec.streaming.merge import ReviewStore

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def _rec(rid, user, product, rating, content, ingested_h, batch, written_h=0):
    # Made-up feed records for the test.
    return (rid, user, "name", product, "Product", "Cat|Sub", rating, "1K", "$1", "t", content,
            T0 + dt.timedelta(hours=written_h), T0 + dt.timedelta(hours=ingested_h), batch)


BATCH_1 = [_rec("r1", "A1", "P1", "4", "ok", 1, 1), _rec("r2", "A2", "P1", "5", "fine", 1, 1),
           _rec("r3", "A3", "P2", "3", "meh", 1, 1), _rec("r3", "A3", "P2", "3", "meh", 1, 1)]
# r1 is revised with a bad rating, r2 with a new rating, r4 arrives 3 days late.
BATCH_2 = [_rec("r1", "A1", "P1", "five", "ok", 5, 2), _rec("r2", "A2", "P1", "2", "fine", 6, 2),
           _rec("r4", "A4", "P2", "1", "late", 80, 2), _rec("r3", "A3", "P2", "3", "meh", 1, 2)]


def _df(spark, rows):
    return spark.createDataFrame(rows, RAW_FEED_SCHEMA)


def _state(store):
    def rows(name, cols):
        return sorted(tuple(r[c] for c in cols) for r in store.table(name).collect())
    return (rows("latest", ["review_id", "ingested_at", "rating"]),
            rows("clean", ["review_id", "rating"]),
            rows("product_stats", ["product_id", "n", "s"]),
            rows("daily_counts", ["product_id", "day", "n"]),
            rows("rejects", ["review_id", "reason"]))


def test_merge_is_order_independent_and_idempotent(spark, scratch):
    forward = ReviewStore(spark, f"{scratch}/forward")
    assert forward.merge(_df(spark, BATCH_1), "b1")
    assert forward.merge(_df(spark, BATCH_2), "b2")
    assert not forward.merge(_df(spark, BATCH_1), "b1")
    backward = ReviewStore(spark, f"{scratch}/backward")
    backward.merge(_df(spark, BATCH_2), "b2")
    backward.merge(_df(spark, BATCH_1), "b1")
    assert _state(forward)[:4] == _state(backward)[:4]
    assert sorted(_state(forward)[4]) == sorted(_state(backward)[4])

    whole = _df(spark, BATCH_1 + BATCH_2)
    clean = sorted((r["review_id"], r["rating"]) for r in cleaning.clean_reviews(whole).collect())
    assert _state(forward)[1] == clean == [("r2", 2.0), ("r3", 3.0), ("r4", 1.0)]
    assert _state(forward)[2] == [("P1", 1, 2.0), ("P2", 2, 4.0)]
    # r4 arrived 80 hours after it was written: not counted per day.
    assert _state(forward)[3] == [("P1", dt.date(2025, 1, 1), 1), ("P2", dt.date(2025, 1, 1), 1)]
    rejects = sorted(_state(forward)[4])
    want = sorted((r["review_id"], r["reason"]) for r in cleaning.review_rejects(whole).collect())
    assert rejects == want


def test_review_stream_survives_restart(spark, scratch):
    src, ckpt, root = f"{scratch}/arrivals", f"{scratch}/ckpt", f"{scratch}/store"
    _df(spark, BATCH_1).coalesce(1).write.mode("append").parquet(src)
    store = sj.ingest_review_stream(spark, src, root, ckpt)
    assert sorted(r["review_id"] for r in sj.clean_table(store).collect()) == ["r1", "r2", "r3"]
    _df(spark, BATCH_2).coalesce(1).write.mode("append").parquet(src)
    store = sj.ingest_review_stream(spark, src, root, ckpt)
    stats = {r["product_id"]: (r["n_reviews"], r["avg_rating"]) for r in sj.product_stats_table(store).collect()}
    assert stats == {"P1": (1, 2.0), "P2": (2, 2.0)}
    # A third run with nothing new changes nothing.
    again = sj.ingest_review_stream(spark, src, root, ckpt)
    assert again.current() == store.current()


def test_request_stream_answers_each_request_once(spark, scratch):
    schema = "request_id bigint, user_id string, anchor_product_id string, top_n int, requested_at timestamp"
    src, ckpt, out = f"{scratch}/req", f"{scratch}/rckpt", f"{scratch}/answers"

    def answer(batch):
        return batch.select("request_id", F.lit(1).alias("rank"), "user_id")

    spark.createDataFrame([(1, "A", None, None, T0), (2, "B", None, 3, T0)], schema).write.mode("append").parquet(src)
    sj.score_request_stream(spark, src, out, ckpt, answer)
    spark.createDataFrame([(3, "A", None, None, T0)], schema).write.mode("append").parquet(src)
    result = sj.score_request_stream(spark, src, out, ckpt, answer)
    assert sorted(r["request_id"] for r in result.collect()) == [1, 2, 3]


def test_upsert_in_any_batch_order(spark, scratch):
    from hybridrec.plans.upsert import upsert_batches
    feed = _df(spark, BATCH_1 + BATCH_2)

    def table(order, name):
        return sorted(tuple(r) for r in upsert_batches(spark, feed, f"{scratch}/{name}", 2, order).collect())
    forward, backward = table(None, "fwd"), table([1, 0], "bwd")
    assert forward == backward
    assert sorted((r[0], r[6]) for r in forward) == [("r1", "five"), ("r2", "2"), ("r3", "3"), ("r4", "1")]
    # Merging everything again changes nothing.
    assert table(None, "fwd") == forward


def test_late_and_next_batches_reach_a_kept_table(spark, scratch):
    from hybridrec.plans.upsert import upsert_batches
    feed = _df(spark, BATCH_1).unionByName(_df(spark, BATCH_2)).withColumn("batch_id", F.col("batch_id") * 0)
    numbered = [feed.withColumn("batch_id", F.lit(n).cast("bigint")).withColumn("review_id", F.concat(F.lit(f"{n}-"), "review_id"))
                for n in (1, 2, 3, 4)]
    for numbers in ((0, 3), (0, 1, 3), (0, 1, 2, 3), (0, 1, 2, 3)):
        arrived = numbered[0]
        for n in numbers[1:]:
            arrived = arrived.unionByName(numbered[n])
        got = upsert_batches(spark, arrived, f"{scratch}/kept", 2)
        assert got.count() == arrived.select("review_id").distinct().count()


def test_a_new_checkpoint_merges_its_own_batches(spark, scratch):
    from hybridrec.streaming.jobs import ingest_review_stream
    for k, rows in enumerate((BATCH_1, BATCH_2)):
        _df(spark, rows).withColumn("review_id", F.concat(F.lit(f"{k}-"), "review_id")).write.parquet(f"{scratch}/in{k}")
        store = ingest_review_stream(spark, f"{scratch}/in{k}", f"{scratch}/store", f"{scratch}/checkpoint{k}")
    assert {r.review_id[0] for r in store.table("latest").select("review_id").collect()} == {"0", "1"}


def test_a_merge_shuffles_only_incoming_records(spark, scratch):
    from hybridrec.streaming import merge
    store = ReviewStore(spark, f"{scratch}/store", derived=False)
    for batch, name in ((BATCH_1, "b1"), (BATCH_2, "b2")):
        store.merge(_df(spark, batch), name)
        plan = merge._newest(store._stored(store.current()), _df(spark, BATCH_2))._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in plan


def test_merge_into_a_table_of_another_session(spark, scratch):
    """Such a table is not in the catalog; records without an id count as versions of one review."""
    store = ReviewStore(spark, f"{scratch}/store")
    store.merge(_df(spark, BATCH_1 + [_rec(None, "A5", "P3", "4", "first", 1, 1)]), "b1")
    spark.sql(f"DROP TABLE {store._bucketed(store.current())}")
    store.merge(_df(spark, BATCH_2 + [_rec(None, "A5", "P3", "2", "second", 2, 2), _rec("r2", "A2", "P1", "1", "older", 2, 2)]), "b2")
    assert {(r.review_id, r.rating) for r in store.table("latest").collect()} == {("r1", "five"), ("r2", "2"), ("r3", "3"), ("r4", "1"), (None, "2")}
    assert store.table("latest").count() == 5
    assert {r.product_id: (r.n, r.s) for r in store.table("product_stats").collect()} == {"P1": (1, 2.0), "P2": (2, 4.0), "P3": (1, 2.0)}

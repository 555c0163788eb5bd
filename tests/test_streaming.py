import os

import pyarrow.parquet as pq

from mentorloom.operators.messaging import conversation_list, notification_feed
from mentorloom.sources.tables import Tables
from mentorloom.streaming import conversations, feeds
from mentorloom.streaming import request_log as rls

from oracle import rows_of_spark


def split_by_key(base, name, key, parts, folder, copies=False, prefix="part"):
    """Write the table as several files in key order (later files hold later
    keys); with ``copies`` the last file also re-delivers some earlier rows."""
    table = pq.read_table(os.path.join(base, f"{name}.parquet")).sort_by(key)
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    step = (n + parts - 1) // parts
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if copies and i == parts - 1:
            import pyarrow as pa
            chunk = pa.concat_tables([chunk, table.slice(0, min(25, n))])
        pq.write_table(chunk, os.path.join(folder, f"{prefix}-{i:03d}.parquet"))
    return folder


def test_feed_stream_matches_batch_and_restarts(spark, sf0001, scratch):
    src = split_by_key(sf0001, "notifications", "id", 4, f"{scratch}/src", copies=True)
    out, ck = f"{scratch}/feed", f"{scratch}/ck"
    q = feeds.run_feed_stream(spark, src, out, ck, files_per_batch=1)
    q.awaitTermination()
    # A restarted query continues from its checkpoint with new files.
    split_by_key(sf0001, "notifications", "id", 1, src, prefix="again")
    q = feeds.run_feed_stream(spark, src, out, ck, files_per_batch=1)
    q.awaitTermination()
    got = sorted(rows_of_spark(feeds.read_feed(spark, out)))
    want = sorted(rows_of_spark(notification_feed(Tables.load(spark, sf0001))))
    assert got == want


def test_conversation_stream_matches_batch(spark, sf0001, scratch):
    src = split_by_key(sf0001, "messages", "id", 3, f"{scratch}/src", copies=True)
    out, ck = f"{scratch}/conv", f"{scratch}/ck"
    q = conversations.run_conversation_stream(spark, src, out, ck, files_per_batch=1)
    q.awaitTermination()
    t = Tables.load(spark, sf0001)
    got = sorted(rows_of_spark(conversations.read_conversations(t, out)))
    want = sorted(rows_of_spark(conversation_list(t)))
    assert got == want


def test_request_log_stream_matches_batch_in_any_order(spark, sf0001, scratch):
    from mentorloom.operators.request_log import apply_change_requests

    # The last part of the log arrives first, so its requests must wait.
    src = split_by_key(sf0001, "change_requests", "seq", 3, f"{scratch}/src", copies=True)
    for i, part in enumerate(("part-002", "part-000", "part-001")):
        os.utime(f"{src}/{part}.parquet", (i + 1, i + 1))
    out, ck = f"{scratch}/log", f"{scratch}/ck"
    q = rls.run_request_log_stream(spark, sf0001, src, out, ck, files_per_batch=1)
    q.awaitTermination()
    steps = spark.read.parquet(f"{out}/steps").count()
    assert steps == 3  # the first file also re-delivers the start of the log
    batch = apply_change_requests(Tables.load(spark, sf0001))
    streamed = rls.current_tables(spark, sf0001, out)
    for name, df in batch.tables.items():
        assert sorted(rows_of_spark(streamed[name]), key=str) == sorted(rows_of_spark(df), key=str), name
    got = sorted(rows_of_spark(rls.read_outcomes(spark, out)), key=str)
    assert got == sorted(rows_of_spark(batch.outcomes), key=str)


def test_requests_behind_a_missing_one_wait_for_the_end(spark, sf0001, scratch):
    log = spark.read.parquet(f"{sf0001}/change_requests.parquet").where("seq != 5")
    log.write.parquet(f"{scratch}/out/arrived/batch=0")
    rls.apply_arrived(spark, sf0001, f"{scratch}/out")
    assert {r.seq for r in rls.read_outcomes(spark, f"{scratch}/out").collect()} == {1, 2, 3, 4}
    rls.apply_arrived(spark, sf0001, f"{scratch}/out", complete=True)
    assert rls.read_outcomes(spark, f"{scratch}/out").count() == log.select("seq").distinct().count()

"""Streams: each file is loaded or counted once, across restarts."""

import uuid
from pathlib import Path

from sessionlens.context import fresh_dir
from sessionlens.sources.actions import normalize
from sessionlens.sources.delimited import write_delimited
from sessionlens.streaming.action_ingest import ingest_new_files, read_ingested
from sessionlens.streaming.search_trends import hourly_searches, read_trends, update_trends
from sessionlens.tables import read_table


def test_new_files_are_loaded_once(spark, odd):
    actions = read_table(spark, odd, "visit_actions")
    first, second = actions.randomSplit([0.5, 0.5], seed=7)
    base = fresh_dir(spark, "stream-ingest")
    text, table, quarantine, ckpt = (f"{base}/{p}" for p in ("text", "table", "quarantine", "ckpt"))
    write_delimited(first, f"{text}/{uuid.uuid4().hex}")
    ingest_new_files(spark, f"{text}/*", table, quarantine, ckpt)
    loaded_first = read_ingested(spark, table).count()
    write_delimited(second, f"{text}/{uuid.uuid4().hex}")
    ingest_new_files(spark, f"{text}/*", table, quarantine, ckpt)
    ingest_new_files(spark, f"{text}/*", table, quarantine, ckpt)  # nothing new: no change
    loaded = read_ingested(spark, table).count()
    quarantined = spark.read.parquet(quarantine).count()
    assert loaded_first > 0
    assert loaded + quarantined == actions.count()
    assert quarantined == normalize(actions).where("action_time IS NULL").count()


def test_each_batch_of_searches_is_counted_once(spark, odd):
    actions = read_table(spark, odd, "visit_actions")
    base = fresh_dir(spark, "search-trends")
    log, store, checkpoint = (f"{base}/{p}" for p in ("log", "store", "checkpoint"))

    def right(rows):
        assert sorted(read_trends(spark, store).collect()) == sorted(hourly_searches(rows).collect())

    parts = actions.randomSplit([0.3, 0.3, 0.4], seed=3)
    parts[0].repartition(5).write.mode("append").parquet(log)
    update_trends(spark, log, store, checkpoint, max_files_per_batch=1, merge=2)
    right(parts[0])
    parts[1].repartition(2).write.mode("append").parquet(log)
    update_trends(spark, log, store, checkpoint, max_files_per_batch=1, merge=2)
    right(parts[0].union(parts[1]))
    # Without its last commit the stream starts over with a batch whose counts are already stored, as after a crash.
    commits = Path(checkpoint.removeprefix("file://")) / "commits"
    for file in (commits / "6", commits / ".6.crc"):
        file.unlink(missing_ok=True)
    parts[2].coalesce(1).write.mode("append").parquet(log)
    update_trends(spark, log, store, checkpoint, max_files_per_batch=1, merge=2)
    right(actions)
    ledger = spark.read.parquet(f"{store}/ledger").groupBy("first", "last").count().collect()
    assert (6, 6, 2) in ledger and (0, 7, 1) in ledger

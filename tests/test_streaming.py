"""Streaming scoring and running reports equal their batch counterparts, across a restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from invigil import schema
from invigil.operators.reports import exam_report
from invigil.operators.standin import standin_timeline
from invigil.streaming import frames as st
from invigil.streaming import report_log


def _frames(spark):
    base = dt.datetime(2026, 9, 1, 10, 0, 0)
    rows = []
    key = 0
    for exam, n in (("E1", 12), ("E2", 7)):
        for fid in range(1, n + 1):
            key += 1
            feats = {c: None for c in schema.FEATURES}
            if not (exam == "E2" and fid == 3):
                feats.update(face_present=1, no_of_face=1 if fid % 5 else 2, phone_present=int(fid == 4),
                             head_pose="left" if fid % 3 == 0 else "forward", gaze_direction="center")
            rows.append({"frame_key": key, "exam_id": exam, "frame_id": fid, "position_ms": 40.0 * (fid - 1),
                         "captured_at": base + dt.timedelta(seconds=fid),
                         "ingested_at": base + dt.timedelta(seconds=fid, milliseconds=300), **feats})
    ddl = ("frame_key long, exam_id string, frame_id long, position_ms double, captured_at timestamp, "
           "ingested_at timestamp, " + ", ".join(f"{n} {t}" for n, t in schema.FEATURE_TYPES))
    return spark.createDataFrame([tuple(r[c.split()[0]] for c in ddl.split(", ")) for r in rows], ddl)


def _landing_batches(frames):
    first = frames.where(F.col("frame_id") <= 5)
    second = frames.where((F.col("frame_id") > 5) & (F.col("frame_id") <= 9) & (F.col("frame_key") != 7))
    # The third arrival holds a late frame (key 7), replays of keys 2 and 8, and the rest.
    third = frames.where((F.col("frame_id") > 9) | F.col("frame_key").isin(2, 7, 8))
    return [first, second, third]


def test_stream_equals_batch_after_restart(spark, tmp_path):
    frames = _frames(spark)
    landing = str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "scores"), str(tmp_path / "scores_ckpt")
    rep, rep_ckpt = str(tmp_path / "report"), str(tmp_path / "report_ckpt")
    batches = _landing_batches(frames)

    def run_both():
        s = st.frame_stream(spark, landing, frames.schema, max_files_per_trigger=1)
        st.run_to_table(st.scored_stream(s, st.standin_probability), out, ckpt).awaitTermination()
        s = st.frame_stream(spark, landing, frames.schema, max_files_per_trigger=1)
        st.run_report(st.scored_stream(s, st.standin_probability), rep, rep_ckpt).awaitTermination()

    batches[0].coalesce(1).write.mode("append").parquet(landing)
    run_both()
    for b in batches[1:]:
        b.coalesce(1).write.mode("append").parquet(landing)
        run_both()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in standin_timeline(frames, 1, None, with_key=True).collect())
    assert got == want
    assert len(got) == 18
    report = sorted(tuple(r) for r in st.current_report(spark, rep).collect())
    batch_report = sorted(tuple(r) for r in exam_report(standin_timeline(frames, 1, None)).collect())
    assert report == batch_report
    assert os.path.isdir(ckpt)


def test_compaction_changes_no_report(spark, tmp_path):
    """The log is compacted after every arrival, once after being cut off, and twice in a row."""
    frames = _frames(spark)
    landing, log, ckpt = (str(tmp_path / n) for n in ("landing", "log", "ckpt"))
    assert report_log.compact_report(spark, log) == -1
    folded = []
    for i, batch in enumerate(_landing_batches(frames)):
        batch.coalesce(1).write.mode("append").parquet(landing)
        stream = st.frame_stream(spark, landing, frames.schema, max_files_per_trigger=1)
        st.run_report(st.scored_stream(stream, st.standin_probability), log, ckpt).awaitTermination()
        want = sorted(map(tuple, report_log.current_report(spark, log).collect()))
        if i == 1:  # a compaction that was cut off before its line in the manifest
            spark.createDataFrame([], report_log.LOG_ROWS).write.parquet(f"{log}/_compaction/snapshot-cut-off")
        folded.append(report_log.compact_report(spark, log))
        assert sorted(map(tuple, report_log.current_report(spark, log).collect())) == want
        assert sorted(map(tuple, report_log.compacted_report(spark, log).collect())) == want
    assert folded == sorted(set(folded)) and report_log.compact_report(spark, log) == folded[-1]
    assert want == sorted(map(tuple, exam_report(standin_timeline(frames, 1, None)).collect()))
    assert report_log.folded_batches(spark, log) == list(range(folded[-1] + 1))
    # Readers scan no batch that is folded: its files may be damaged or missing.
    for part in (tmp_path / "log").glob("batch_id=*/*.parquet"):
        part.write_bytes(b"")
    assert sorted(map(tuple, report_log.current_report(spark, log).collect())) == want


def test_state_is_far_smaller_than_a_row_for_each_frame(spark, tmp_path):
    """Two thousand frames of two exams, half of them sent again after a restart; keys lie far apart."""
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    frames = spark.range(2000).selectExpr("id * 70001 + 1099511627776 AS frame_key", "concat('E', id % 2) AS exam_id", "id AS frame_id",
                                          "id * 40.0D AS position_ms", "1 AS phone_present", "1 AS no_of_face", "'left' AS head_pose", "'up' AS gaze_direction")
    for part in (frames.where("frame_id < 1500"), frames.where("frame_id >= 500")):
        part.write.mode("append").parquet(landing)
        query = st.run_to_table(st.scored_stream(st.frame_stream(spark, landing, frames.schema), st.standin_probability), out, ckpt)
        query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    found = [r.frame_key for r in spark.read.parquet(out).collect()]
    assert len(found) == len(set(found)) == 2000


def test_thinly_spread_frames_share_rows_of_state(spark, tmp_path):
    """A recording of six million frame numbers of which 150 arrive, most of them more than once."""
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    frames = spark.range(150).selectExpr("id * 70001 + 1099511627776 AS frame_key", "'E' AS exam_id", "id * 40000 AS frame_id",
                                         "id * 40.0D AS position_ms", "1 AS phone_present", "1 AS no_of_face", "'left' AS head_pose", "'up' AS gaze_direction")
    for part in (frames.where("frame_id < 4000000"), frames.union(frames.limit(50))):
        part.write.mode("append").parquet(landing)
        query = st.run_to_table(st.scored_stream(st.frame_stream(spark, landing, frames.schema), st.standin_probability), out, ckpt)
        query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < 40
    assert sorted(r.frame_key for r in spark.read.parquet(out).collect()) == [i * 70001 + 1099511627776 for i in range(150)]


def test_state_is_stored_by_its_changes_unless_the_session_chose(spark):
    key, fresh, chosen = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", spark.newSession(), spark.newSession()
    chosen.conf.set(key, "false")
    for session in (fresh, chosen):
        st.use_rocksdb_state(session)
    assert (fresh.conf.get(key), chosen.conf.get(key)) == ("true", "false")


def test_state_has_few_partitions_unless_the_caller_chose(spark, tmp_path):
    """However many partitions the session shuffles into; a restart keeps the number, and the session its own."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    frames = _frames(session)
    landing = str(tmp_path / "landing")
    frames.write.parquet(landing)

    def partitions(run, name, **chosen):
        stream = st.scored_stream(st.frame_stream(session, landing, frames.schema), st.standin_probability)
        query = run(stream, str(tmp_path / name), str(tmp_path / f"{name}_ckpt"), **chosen)
        query.awaitTermination()
        return {s["numShufflePartitions"] for s in query.lastProgress["stateOperators"]}

    few = max(st.LEAST_STATE_PARTITIONS, st.STATE_PARTITIONS_PER_CORE * session.sparkContext.defaultParallelism)
    assert partitions(st.run_to_table, "scores") == partitions(st.run_report, "report") == {few}
    assert partitions(st.run_to_table, "chosen", state_partitions=5) == {5}
    frames.limit(1).write.mode("append").parquet(landing)
    assert partitions(st.run_to_table, "chosen") == {5}
    assert session.conf.get("spark.sql.shuffle.partitions") == "1000"

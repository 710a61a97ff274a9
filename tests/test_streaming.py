"""Stream jobs over files that arrive in two steps, with a restart in between."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labelflow import LABELS
from labelflow.sources.tables import SCHEMAS, read_table
from labelflow.streaming import comments as streams
from tests.compare import assert_same_rows, utc_naive

UTC = dt.timezone.utc


def _write(folder, name, rows):
    table = pa.table({
        "comment_id": [r[0] for r in rows],
        "comment_text": [r[1] for r in rows],
        "received_at": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, os.path.join(folder, name))


def _t(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


FIRST = [("a1", "hello", _t(1, 10, 5)), ("a2", None, _t(1, 10, 50)), ("a3", "  NA ", None),
         ("a4", "x\r\ny", _t(1, 11, 0)), ("a1", "hello", _t(1, 10, 5))]
# Second delivery: a repeated comment, a comment hours late, and one days late.
SECOND = [("a2", None, _t(1, 10, 50)), ("b1", "late", _t(1, 10, 30)), ("b2", "later", _t(1, 9, 59)),
          ("b3", "new", _t(3, 0, 0))]


@pytest.fixture()
def source(tmp_path):
    folder = tmp_path / "source"
    folder.mkdir()
    return str(folder)


def test_ingest_survives_restart(spark, source, tmp_path):
    out = str(tmp_path / "ingest")
    _write(source, "part-1.parquet", FIRST)
    streams.run_ingest(spark, source, out, pattern="*.parquet")
    _write(source, "part-2.parquet", SECOND)
    table = streams.run_ingest(spark, source, out, pattern="*.parquet")
    streams.run_ingest(spark, source, out, pattern="*.parquet")
    got = spark.read.schema(SCHEMAS["test_comments"]).parquet(table).collect()
    ids = [r["comment_id"] for r in got]
    assert sorted(ids) == ["a1", "a2", "a3", "a4", "b1", "b2", "b3"]
    assert {r["comment_id"]: r["comment_text"] for r in got}["a4"] == "x\r\ny"


def test_hourly_counts_late_rows_in_their_hour(spark, source, tmp_path):
    out = str(tmp_path / "hourly")
    _write(source, "part-1.parquet", FIRST)
    streams.run_hourly(spark, source, out, pattern="*.parquet")
    _write(source, "part-2.parquet", SECOND)
    table = streams.run_hourly(spark, source, out, pattern="*.parquet")
    got = {utc_naive(r["hour_start"]): r["comments"] for r in spark.read.parquet(table).collect()}
    want = {_t(1, 9): 1, _t(1, 10): 3, _t(1, 11): 1, _t(3, 0): 1}
    assert got == {utc_naive(k): v for k, v in want.items()}


def test_a_table_may_be_a_folder_of_files(spark, source):
    table = os.path.join(source, "test_comments.parquet")
    os.mkdir(table)
    _write(table, "part-1.parquet", FIRST)
    _write(table, "part-2.parquet", SECOND)
    hours = {utc_naive(r["hour_start"]): r["comments"]
             for r in streams.hourly_arrivals_stream(spark, source).collect()}
    assert hours == {utc_naive(k): v for k, v in
                     {_t(1, 9): 1, _t(1, 10): 3, _t(1, 11): 1, _t(3, 0): 1}.items()}
    assert streams.ingest_test_stream(spark, source).count() == 7


def test_scores_of_a_table_in_a_folder(spark, marked):
    folder, flags = marked
    scores = streams.stream_score_comments(spark, folder)
    assert sorted(r["comment_id"] for r in scores.collect()) == sorted(flags)


def test_a_saved_scoring_model_knows_the_words_of_each_label(spark, marked, tmp_path):
    folder, flags = marked
    fitted = streams.fit_scoring_model(spark, read_table(spark, folder, "train_comments"))
    fitted.save(spark, str(tmp_path / "model"))
    comments = read_table(spark, folder, "test_comments")
    first, again = ({r["comment_id"]: r for r in model.scores(comments).collect()}
                    for model in (fitted, streams.ScoringModel.load(spark, str(tmp_path / "model"))))
    assert first == again
    for k, label in enumerate(LABELS):
        assert all((first[i][label] > 0.5) == bool(own[k]) for i, own in flags.items())


@pytest.mark.parametrize("job,sql", [
    (streams.ingest_test_stream, streams.INGEST_TEST_STREAM_SQL),
    (streams.hourly_arrivals_stream, streams.HOURLY_ARRIVALS_STREAM_SQL),
])
def test_stream_ends_where_the_batch_count_ends(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)

"""Files and reports that hold unusual values: empty texts, inner spaces, nulls, dots."""

import math

from labelflow.operators import blend, metrics
from labelflow.plans import corpus_jobs, sequence_jobs
from labelflow.session import output_path, write_json_report
from labelflow.sources.corpus import clean_train, read_corpus_csv, write_csv
from labelflow.sources.vectors import read_vector_text
from tests import brute


def test_empty_and_null_text_survive_csv(spark, tmp_path):
    rows = [("a", ""), ("b", None), ("c", 'x "y"\n z ')]
    write_csv(spark.createDataFrame(rows, "comment_id string, comment_text string"), str(tmp_path / "c"))
    back = read_corpus_csv(spark, str(tmp_path / "c"), labels=None)
    assert sorted(map(tuple, back.collect())) == rows


def test_words_with_spaces_in_vector_files(spark, tmp_path):
    (tmp_path / "v.txt").write_text("2 3\nnew york 1 2 3\ncat 4 5 x\n")
    found = {r.word: r.vector for r in read_vector_text(spark, str(tmp_path), 3).collect()}
    assert found == {"2": [3.0], "new york": [1.0, 2.0, 3.0], "cat": [4.0, 5.0, None]}


def test_log_loss_leaves_out_null_scores(spark):
    rows = spark.createDataFrame([("g", 0.5, 1), ("g", None, 1), ("h", None, 0)],
                                 "g string, score double, y int")
    found = {r.g: r.log_loss for r in metrics.log_loss(rows, ["g"]).collect()}
    assert math.isclose(found["g"], math.log(2)) and found["h"] is None


def test_correlation_of_models_with_dots(spark):
    rows = [(m, str(i), float(i) / 9) for m in ("a.1", "b.2") for i in range(9)]
    scores = spark.createDataFrame(rows, "model string, comment_id string, toxic double")
    assert math.isclose(blend.score_correlation(scores, ["toxic"]).first().correlation, 1.0)


def test_reports_replace_older_ones(spark):
    path = write_json_report(spark, [{"auc": None}], "reports", "auc", schema="auc double")
    assert path == output_path(spark, "reports", "auc") and spark.read.text(path).count() == 1
    write_json_report(spark, [], "reports", "auc")
    assert spark.read.schema("auc double").json(path).count() == 0


def test_ids_with_any_other_row_are_not_clean(spark):
    rows = [("a", "x", 0), ("a", "x", 7), ("b", None, 1), ("b", None, 1), ("c", "", 1), ("c", None, 1)]
    train = spark.createDataFrame(rows, "comment_id string, comment_text string, toxic int")
    assert [tuple(r) for r in clean_train(train, ["toxic"]).collect()] == [("b", None, 1)]


def test_loading_a_second_folder_keeps_the_first(spark, small_dir, odd_dir):
    first = corpus_jobs.load_train_corpus(spark, small_dir)
    corpus_jobs.load_train_corpus(spark, odd_dir)
    assert first.count() == len(brute.clean_train(small_dir))


def test_sequence_scoring_without_positive_validation_rows(spark, small_dir):
    found = sequence_jobs.sequence_vector_scoring(spark, small_dir)
    assert found.count() == len(brute.distinct_test(small_dir))

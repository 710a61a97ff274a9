"""Word vectors read from GloVe and fastText text files, checked against the lines written."""

import pytest

from labelflow.operators.vectors import clean_vectors
from labelflow.sources.vectors import read_vector_text


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_glove_lines(spark, tmp_path):
    path = str(tmp_path / "glove.txt")
    _write(path, ["the 0.1 -0.2 0.3", "The 1 2 3", "café -1e-3 0 4.5", "short 1 2"])
    got = {r["word"]: r["vector"] for r in read_vector_text(spark, path).collect()}
    assert got["the"] == pytest.approx([0.1, -0.2, 0.3])
    assert got["The"] == [1.0, 2.0, 3.0]
    assert got["café"] == pytest.approx([-0.001, 0.0, 4.5])
    assert len(got["short"]) == 2


def test_fasttext_header_trailing_spaces_and_repeats(spark, tmp_path):
    path = str(tmp_path / "wiki.vec")
    # A header line, trailing spaces, a repeated word and a line of the wrong width.
    _write(path, ["4 3", "a 1 2 3 ", "b 0 0 1 ", "a 1 2 4 ", "c 1 2 ", ""])
    raw = read_vector_text(spark, path)
    assert raw.count() == 5
    clean = {r["word"]: r["vector"] for r in clean_vectors(raw, 3).collect()}
    assert clean == {"a": [1.0, 2.0, 4.0], "b": [0.0, 0.0, 1.0]}


def test_round_trip_of_the_vector_table(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/word_vectors.parquet")
    rows = table.collect()
    path = str(tmp_path / "vectors.txt")
    _write(path, [" ".join([r["word"], *[repr(float(v)) for v in r["vector"]]]) for r in rows])
    back = read_vector_text(spark, path).collect()
    assert sorted((r["word"], tuple(r["vector"])) for r in back) == sorted(
        (r["word"], tuple(r["vector"])) for r in rows)

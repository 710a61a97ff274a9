"""Round trips through translators that fail on some texts."""

import uuid

from labelflow.operators.translate import round_trips, translated
from labelflow.plans.common import select_labels


def test_one_failure_leaves_the_other_texts_translated():
    def moody(texts, target):
        if "bad" in texts:
            raise ValueError
        return [None if t == "mute" else target + t for t in texts]
    assert translated(moody, ["a", "bad", "mute", "b"], "es:") == ["es:a", None, None, "es:b"]
    assert translated(lambda texts, target: texts[1:], ["a", "b"], "es") == [None, None]


def test_each_distinct_text_is_translated_once_per_pivot(spark, tmp_path):
    folder = str(tmp_path)

    def noted(texts, target):
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as calls:
            calls.write("".join(f"{target}|{t}\n" for t in texts))
        return [None if target == "en" and "no way back" in t else f"[{target}]{t}" for t in texts]

    rows = [(i, ["same", "Ünï  ", "no way back", None, "same"][i % 5], i % 2) for i in range(50)]
    table = spark.createDataFrame(rows, "comment_id long, comment_text string, toxic int")
    found = round_trips(table, "comment_text", ["es", "de"], noted, batch=2).collect()
    assert len(found) == 100
    for r in found:
        text = rows[r.comment_id][1]
        fails = text in (None, "no way back")
        assert r.comment_text == (text if fails else f"[en][{r.pivot}]{text}")
        assert r.translated != fails and r.toxic == rows[r.comment_id][2]
    calls = [line for path in tmp_path.iterdir() for line in path.read_text().splitlines()]
    assert sorted(calls) == sorted({*calls}) and len(calls) == 12
    assert round_trips(table.limit(0), "comment_text", ["es"], noted).count() == 0


def test_labels_are_all_other_columns(spark):
    table = spark.createDataFrame([("a", "b", 1, 0)], "comment_id string, comment_text string, x int, `y.z` int")
    assert select_labels(table).columns == ["comment_id", "x", "y.z"]
    assert select_labels(table, ["x"]).columns == ["comment_id", "x"]

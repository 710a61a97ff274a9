"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``
and ``sf0.1`` table folders and the small ``odd`` folder (nulls, repeated
rows and repeated keys).
"""

import os
import random

import pytest
from pyspark.sql import SparkSession

from labelflow import LABELS
from labelflow.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[4]").appName("labelflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def marked(spark, tmp_path_factory):
    """Made-up comments in which one word per label tells whether the label is set."""
    folder = str(tmp_path_factory.mktemp("marked"))
    draw = random.Random(4)
    words = ["".join(draw.choices("bdgklmnprst", k=3)) + draw.choice("aeiou") for _ in range(60)]
    markers = [f"mark{c.replace('_', '')}" for c in LABELS]

    def comment(number):
        flags = [int(draw.random() < 0.3) for _ in LABELS]
        text = draw.choices(words, k=8) + [m for m, flag in zip(markers, flags) if flag]
        draw.shuffle(text)
        return f"{number:016x}", " ".join(text), flags

    train, test = ([comment(i) for i in ids] for ids in (range(400), range(1000, 1150)))
    tables = {
        "train_comments": [(i, t, *flags) for i, t, flags in train],
        "test_comments": [(i, t, None) for i, t, _ in test],
        "word_vectors": [(w, [draw.gauss(0, 1) for _ in range(50)]) for w in words + markers],
        "slang_rules": [(1, "token", "u", "you")], "polarity_lexicon": [(words[0], 0.5)],
        "model_scores": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder, {i: flags for i, _, flags in test}

"""The sentiment classifier: held-out accuracy and scoring rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from postlytics.plans import model


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    path = str(tmp_path_factory.mktemp("model") / "polarity")
    held = model.polarity_model_train(spark, base, path).toPandas()
    return base, path, held


def test_held_out_accuracy_beats_majority(trained):
    _, _, held = trained
    assert len(held) >= 100
    accuracy = (held.label_true == held.label_pred).mean()
    majority = held.label_true.value_counts(normalize=True).max()
    assert accuracy >= majority + 0.10


def test_scoring_loads_saved_model(spark, trained):
    base, path, _ = trained
    scored = model.polarity_model_score(spark, base, path)
    stats = scored.agg(F.min("polarity"), F.max("polarity"), F.count(F.lit(1)), F.countDistinct("record_id")).first()
    assert -1.0 <= stats[0] and stats[1] <= 1.0 and stats[2] == stats[3]
    labels = {r.label for r in scored.select("label").distinct().collect()}
    assert labels <= {"very positive", "positive", "neutral", "negative", "very negative"}


def test_scoring_does_not_train(spark, sf0001, tmp_path):
    with pytest.raises(FileNotFoundError, match="polarity_model_train"):
        model.polarity_model_score(spark, sf0001, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_same_text_same_score(spark, trained):
    base, path, _ = trained
    m = model.load_model(spark, base, path)
    rows = spark.createDataFrame([(1, "great day #x"), (2, "great day #x"), (3, "awful queue")],
                                 "record_id long, clean string")
    out = {r.record_id: (r.label, r.polarity) for r in model.score_posts(m, rows).collect()}
    assert out[1] == out[2]

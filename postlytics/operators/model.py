"""A Naive Bayes sentiment classifier over post words, with MLlib.

Hashtags, mentions and links are removed from the lower-cased clean text,
the remaining words are hashed (no vocabulary is collected on the driver),
and a chi-squared test keeps the words most tied to the labels, which
matters with the few thousand labelled posts a team can afford. The fitted
pipeline gives a probability for each of the five labels; the model
polarity is their weighted sum.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF, IndexToString, RegexTokenizer, SQLTransformer, StringIndexer, StringIndexerModel,
    UnivariateFeatureSelector,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.sentiment import NEGATIVE, POSITIVE, VERY_NEGATIVE, VERY_POSITIVE

# Weight of each label's probability in the model polarity.
POLARITY_WEIGHTS = {VERY_POSITIVE: 1.0, POSITIVE: 0.5, NEGATIVE: -0.5, VERY_NEGATIVE: -1.0}

_STRIP_TAGS_AND_LINKS = (
    r"SELECT *, regexp_replace(lower(clean), '(^|\\s)[#@]\\S*|https?://\\S*', ' ') AS _txt FROM __THIS__")


def build_pipeline(num_features: int = 1 << 18, selected: int = 500, smoothing: float = 0.3) -> Pipeline:
    """Text in column ``clean`` and label in ``label`` -> fitted classifier."""
    selector = (UnivariateFeatureSelector(featuresCol="_tf", outputCol="_sel", labelCol="_label_idx",
                                          selectionMode="numTopFeatures")
                .setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(selected))
    return Pipeline(stages=[
        SQLTransformer(statement=_STRIP_TAGS_AND_LINKS),
        RegexTokenizer(inputCol="_txt", outputCol="_words", pattern="[a-z']+", gaps=False),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        StringIndexer(inputCol="label", outputCol="_label_idx", stringOrderType="alphabetAsc"),
        selector,
        NaiveBayes(featuresCol="_sel", labelCol="_label_idx", modelType="multinomial", smoothing=smoothing,
                   predictionCol="_pred", probabilityCol="_prob", rawPredictionCol="_raw"),
    ])


def fit(examples: DataFrame, **kwargs) -> PipelineModel:
    return build_pipeline(**kwargs).fit(examples)


def _indexer(model: PipelineModel) -> StringIndexerModel:
    return next(s for s in model.stages if isinstance(s, StringIndexerModel))


def label_names(model: PipelineModel) -> list[str]:
    return list(_indexer(model).labels)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``label_pred`` and ``polarity`` (in [-1, 1]) to rows with ``clean``.

    Works on rows without a ``label`` column: the label indexer only runs
    in training.
    """
    names = label_names(model)
    scoring = PipelineModel([s for s in model.stages if not isinstance(s, StringIndexerModel)])
    out = IndexToString(inputCol="_pred", outputCol="label_pred", labels=names).transform(scoring.transform(df))
    probs = vector_to_array(F.col("_prob"))
    weights = [POLARITY_WEIGHTS.get(n, 0.0) for n in names]
    polarity = sum((probs[i] * w for i, w in enumerate(weights) if w), F.lit(0.0))
    return out.withColumn("polarity", F.least(F.lit(1.0), F.greatest(F.lit(-1.0), polarity))).drop(
        "_txt", "_words", "_tf", "_sel", "_raw", "_prob", "_pred")

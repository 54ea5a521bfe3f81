"""Headline category model: words of the title to one of the feed's categories.

A Spark ML pipeline (tokenizer, hashed term frequencies, IDF, multinomial naive Bayes) trained
on titles from answers that were fetched for a category.  Naive Bayes trains in one aggregation
pass over the data, so training cost grows linearly and stays distributed; the model is saved so
later runs can label new messages without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.text import WORD_PATTERN


def category_pipeline(features: int = 1 << 16) -> Pipeline:
    """The unfitted pipeline: words, hashed term counts, IDF weights, label index, naive Bayes."""
    tokens = RegexTokenizer(inputCol="title", outputCol="_words", pattern=WORD_PATTERN, gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=features)
    idf = IDF(inputCol="_tf", outputCol="_features")
    label = StringIndexer(inputCol="category", outputCol="_label", handleInvalid="skip")
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred", modelType="multinomial")
    return Pipeline(stages=[tokens, tf, idf, label, nb])


def train_category_model(training: DataFrame) -> PipelineModel:
    """Fit the pipeline on ``title, category`` rows."""
    return category_pipeline().fit(training.select("title", "category"))


def predict_category(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted``, the predicted category, to rows with a ``title`` column.

    The label indexer is skipped at scoring time, so rows need no ``category`` column.
    """
    labels = model.stages[3].labels
    to_text = IndexToString(inputCol="_pred", outputCol="predicted", labels=labels)
    classifier = model.stages[4]
    features = PipelineModel(stages=model.stages[:3]).transform(rows)
    return to_text.transform(classifier.transform(features)).drop("_words", "_tf", "_features", "rawPrediction", "probability", "_pred")


def accuracy(scored: DataFrame, truth: str = "category", predicted: str = "predicted") -> float:
    """Share of rows whose prediction equals the truth."""
    row = scored.agg(F.avg((F.col(truth) == F.col(predicted)).cast("double")).alias("acc")).collect()[0]
    return float(row["acc"] or 0.0)

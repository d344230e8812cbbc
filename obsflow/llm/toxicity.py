"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The features, in ``toxic_features``, are lexicon densities, the proximity of abusive terms to forms of
address, and rates of capitals, punctuation and obfuscation. The lexicon is learned from the same labels,
in ``toxic_lexicon``. Scoring is one pass over the texts, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    least,
    lit,
    pmod,
    struct,
    tanh,
    xxhash64,
)

from obsflow.llm.arrays import text_chunks
from obsflow.llm.tables import prepare_texts, scratch_tables
from obsflow.llm.toxic_features import FEATURES, Lexicon, dense_features
from obsflow.llm.toxic_lexicon import FOLDS, learn_lexicon

_CHUNK_BYTES = 2**20
_CALIBRATION_FOLD = 0
# If either split has fewer examples of a class than this, training and calibration both use all examples.
_MIN_EXAMPLES_FOR_HOLDOUT = 5
# Weight of the uncalibrated probability, which preserves the ranking where the calibration curve is flat.
_TIE_BREAK = 2**-32


def _features(text: Column, variant: Column, lexicon: Lexicon) -> Column:
    def extract_features(texts: pa.Array, variants: pa.Array) -> pa.Array:
        matrix = np.empty((len(texts), len(FEATURES)))
        for rows, chunk in text_chunks(texts, _CHUNK_BYTES):
            matrix[rows] = dense_features(chunk, lexicon, variants[rows].to_numpy())
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES), matrix.ravel()
        )

    return arrow_udf(extract_features, "ARRAY<DOUBLE>")(text.cast("string"), variant)


def _with_margin(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).select(
        *df.columns, vector_to_array(col("rawPrediction"))[1].alias("margin")
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Model returned by ``fit_toxicity``. If either class had no training examples, only ``base_rate`` is set."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add ``score_col``, the probability that each row's full text is toxic. Null text is scored as empty.

        Rows are neither deduplicated nor dropped, and identical texts get identical scores.
        """
        if self.trees is None:
            return docs.withColumn(score_col, lit(self.base_rate))
        features = array_to_vector(_features(col(text_col), lit(FOLDS), self.lexicon))
        featurized = docs.select(struct("*").alias("row"), features.alias("features"))
        scored = self.calibration.transform(_with_margin(featurized, self.trees))
        score = (1 - _TIE_BREAK) * col("prediction") + _TIE_BREAK * (
            1 + tanh("margin")
        ) / 2
        return scored.select(
            col("row").withField(score_col, score).alias("row")
        ).select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 200_000,
    trees: int = 20,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 1 or 0 in ``labels``.

    The fit uses at most ``max_examples`` labels, sampled by a hash of their ids, and a lexicon of at
    most ``max_terms`` terms. These two limits bound all data that is collected or broadcast. One fifth of
    the examples is held out from tree training for calibration.

    Null labels, and labels without a document, are ignored. Rows with a null id are dropped, and the rest
    are deduplicated by id and then by text. A text is toxic if any of its labels is 1. If a class has no
    examples, every text is scored with the smoothed base rate, which is 0 if there are no examples at all.
    """
    label = col(label_col).cast("int")
    labelled = labels.select(
        col(id_col).cast("long").alias("doc_id"), label.alias("label")
    ).dropna()
    labelled = (
        labelled.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample = labelled.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(
        max_examples
    )
    texts = prepare_texts(docs, id_col, text_col).join(broadcast(sample), "doc_id")
    deduplicated = (
        texts.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("key", xxhash64("text"))
    )

    with scratch_tables(docs.sparkSession, "toxicity") as store:
        examples = store(
            deduplicated.withColumn("fold", pmod("key", lit(FOLDS)).cast("int"))
        )
        is_holdout = col("fold") == _CALIBRATION_FOLD
        min_split_size = least(count_if(is_holdout), count_if(~is_holdout))
        class_counts = (
            examples.groupBy("label")
            .agg(count("*").alias("texts"), min_split_size.alias("spare"))
            .collect()
        )
        total = sum(row.texts for row in class_counts)
        base_rate = sum(row.texts * row.label for row in class_counts) / (total + 1)
        if len(class_counts) < 2:
            return ToxicityModel(base_rate)

        lexicon = learn_lexicon(examples, max_terms)
        features = _features(col("text"), col("fold"), lexicon)
        featurized = store(
            examples.select(
                "key", "fold", "label", array_to_vector(features).alias("features")
            )
        )
        # Split candidates are sampled by row position, so a fixed order makes the fit deterministic.
        featurized = featurized.orderBy("key").limit(max_examples)
        skip_holdout = lit(
            min(row.spare for row in class_counts) < _MIN_EXAMPLES_FOR_HOLDOUT
        )
        gbt = GBTClassifier(
            maxIter=trees, maxDepth=3, stepSize=0.3, maxBins=64, seed=seed
        )
        gbt_model = gbt.fit(featurized.filter(~is_holdout | skip_holdout))
        calibration = IsotonicRegression(featuresCol="margin").fit(
            _with_margin(featurized.filter(is_holdout | skip_holdout), gbt_model)
        )
        return ToxicityModel(base_rate, lexicon, gbt_model, calibration)

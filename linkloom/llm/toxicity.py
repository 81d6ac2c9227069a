"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Training uses a bounded sample of labelled texts. Scoring is a single pass over the full texts with
no shuffle, and each score depends only on its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.functions.draws import DEFAULT_SEED, scramble
from linkloom.llm.rows import wrap_in_struct, text_or_empty
from linkloom.llm.toxicity_features import extract_dense_features
from linkloom.llm.toxicity_lexicon import NUM_FOLDS, FULL_EDITION, learn_lexicon
from linkloom.llm.workers import ship_library, text_slabs
from linkloom.plans.lineage import (
    materialize,
    scratch_space,
    materialize_to_parquet,
    tally,
)
from linkloom.sources.schemas import DOUBLE, columns, create_literal_df

THRESHOLD = 0.7
# This fold is held out from tree training and used to calibrate the predictions.
CALIBRATION_FOLD = 0
# Weight of the raw probability in the score. Preserves ranking where the calibration curve is flat.
UNCALIBRATED_SHARE = 0.001
EXAMPLES_PER_TASK = 20_000
# Minimum leaf sizes prevent the trees from overfitting to individual mislabelled examples.
BOOSTING = {
    "labelCol": "toxic",
    "stepSize": 0.3,
    "maxBins": 128,
    "minInstancesPerNode": 3,
    "minWeightFractionPerNode": 0.005,
}


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier created by `fit`. If `trees` is None, every text scores `base_rate`."""

    base_rate: float
    lexicon: Broadcast | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 50_000,
        lexicon_size: int = 20_000,
        num_trees: int = 20,
        depth: int = 3,
        seed: int = DEFAULT_SEED,
    ) -> ToxicityModel:
        """Train on documents whose `toxic` value in `labels` is 0 or 1, joined on `doc_id`.

        Up to `max_examples` documents are randomly sampled. Duplicate texts are merged into one
        example by majority vote, with ties labelled toxic. Other label values and rows with null
        ids are ignored. If the training folds lack either class, as with empty input, the model
        always predicts the fraction of toxic examples, or 0 if there are no examples.
        """
        if min(max_examples, lexicon_size, num_trees, depth) < 1:
            raise SettingsError("the sizes of a toxicity model must be positive")
        spark = docs.sparkSession
        is_training = F.col("fold") != CALIBRATION_FOLD
        with scratch_space():
            texts = materialize_to_parquet(
                _sample_examples(docs, labels, max_examples, seed)
            )
            stats = tally(
                texts,
                count=F.count("*"),
                toxic_share=F.avg("toxic"),
                share_for_trees=F.avg(F.when(is_training, F.col("toxic"))),
            )
            if stats["share_for_trees"] in (None, 0, 1):
                return cls(stats["toxic_share"] or 0.0)

            ship_library(spark)
            lexicon = spark.sparkContext.broadcast(learn_lexicon(texts, lexicon_size))
            features = _build_feature_vector(lexicon, edition=F.col("fold")).alias(
                "features"
            )
            # Repartition and sort so that training does not depend on the input partitioning.
            examples = materialize(
                texts.select("draw", "fold", "toxic", features)
                .repartition(stats["count"] // EXAMPLES_PER_TASK + 1, "draw")
                .sortWithinPartitions("draw")
            )
        classifier = GBTClassifier(
            maxIter=num_trees, maxDepth=depth, seed=seed, **BOOSTING
        )
        trees = classifier.fit(examples.where(is_training))
        calibration = _calibrate(
            _predict_probability(trees, examples.where(~is_training))
        )
        return cls(stats["toxic_share"], lexicon, trees, calibration)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability from 0 to 1 that `text` is toxic.

        Null text is scored as an empty string. Returns one row per input row, including duplicates,
        so empty input gives empty output. An existing `score` is replaced; other columns are kept.
        """
        return self._scored(
            wrap_in_struct(docs, ["score"], text=text_or_empty())
        ).select("row.*", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows scoring below `threshold`, with only their original columns."""
        scored = self._scored(wrap_in_struct(docs, text=text_or_empty()))
        return scored.where(F.col("score") < threshold).select("row.*")

    def _scored(self, df: DataFrame) -> DataFrame:
        if self.trees is None:
            return df.withColumn("score", F.lit(self.base_rate))
        featurized = df.withColumn(
            "features", _build_feature_vector(self.lexicon, F.lit(FULL_EDITION))
        )
        calibrated = self.calibration.transform(
            _predict_probability(self.trees, featurized)
        )
        adjustment = UNCALIBRATED_SHARE * (F.col("estimate") - F.col("calibrated"))
        return calibrated.withColumn("score", F.col("calibrated") + adjustment)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents and deduplicate them by text.

    Returns `text`, `toxic`, `draw` and `fold`. Sampling uses only the ids, so the corpus text is
    read once and only the sampled texts are shuffled.
    """
    sampled_labels = (
        labels.where(F.col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(F.col("toxic").cast("int")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(scramble(seed, "doc_id"))
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
        .withColumn("draw", scramble(seed, F.xxhash64("text")))
        .withColumn("fold", F.pmod("draw", NUM_FOLDS).cast("int"))
    )


def _build_feature_vector(lexicon: Broadcast, edition: Column) -> Column:
    @F.arrow_udf("array<double>")
    def toxicity_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, editions in batches:
            for chunk in text_slabs(texts):
                features = extract_dense_features(
                    texts[chunk], lexicon.value, editions[chunk].to_numpy()
                )
                values = np.column_stack(list(features.values())).ravel()
                offsets = np.arange(0, len(values) + 1, len(features), dtype=np.int32)
                yield pa.ListArray.from_arrays(offsets, values)

    return array_to_vector(toxicity_features("text", edition))


def _predict_probability(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn(
        "estimate", vector_to_array(F.col("probability"))[1]
    )


def _calibrate(predictions: DataFrame) -> IsotonicRegressionModel:
    # The prior regularizes the curve towards the raw probability where calibration data is sparse.
    schema = columns(estimate=DOUBLE, toxic=DOUBLE)
    prior = create_literal_df(
        predictions.sparkSession, [(n / 10, n / 10) for n in range(11)], schema
    )
    regression = IsotonicRegression(
        featuresCol="estimate", labelCol="toxic", predictionCol="calibrated"
    )
    grouped = predictions.select(schema.names).union(prior).groupBy("estimate")
    weighted_points = grouped.agg(
        F.avg("toxic").alias("toxic"), F.count("*").alias("texts")
    )
    return regression.setWeightCol("texts").fit(weighted_points)

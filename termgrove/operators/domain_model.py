"""A naive Bayes classifier for concept domains, with leave-one-out scoring.

The model consists of two count tables. Holding out a concept only requires subtracting its counts, so a single
training pass is enough to score each concept against a model of all the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrove.functions.text import match_key, words
from termgrove.operators.frames import repartition_by_key, task_count, union_all
from termgrove.sources.scratch import Checkpoint, save

# Approximate number of observations a feature needs to carry as much weight as the label prior.
SMOOTHING = 2.0

# A feature shared by all concepts, so its counts are the label counts.
_ALL_CONCEPTS_FEATURE = "*"
# Scores this close are treated as tied, since they differ only by floating-point summation order.
_TIE_TOLERANCE = 1e-9
# These two settings only control how the work is distributed and do not affect results.
_TYPICAL_FEATURE_COUNT = 8
_MAX_COMMON_FEATURES = 4096


def predict_domains(concept: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Return each ``concept_id`` with its actual ``label``, ``predicted`` label and prediction ``confidence``."""
    label = F.nullif(match_key("domain_id"), F.lit("")).alias("label")
    labelled = save(
        concept.select(
            "concept_id", label, "concept_name", "concept_class_id", "vocabulary_id"
        )
    )
    scores = _scores(labelled, smoothing)
    scores = scores.withColumn(
        "gap", F.max("score").over(Window.partitionBy("concept_id")) - F.col("score")
    )
    predictions = scores.groupBy("concept_id").agg(
        F.min(F.when(F.col("gap") < _TIE_TOLERANCE, F.col("candidate"))).alias(
            "predicted"
        ),
        (1 / F.sum(F.exp(-F.col("gap")))).alias("confidence"),
    )
    return labelled.rows.select("concept_id", "label").join(
        predictions, "concept_id", "left"
    )


def _scores(labelled: Checkpoint, smoothing: float) -> DataFrame:
    """Compute the leave-one-out log ``score`` of each ``candidate`` label for each concept."""
    features = F.explode(_extract_features()).alias("feature")
    concept_features = repartition_by_key(
        labelled, "concept_id", _TYPICAL_FEATURE_COUNT
    ).select("concept_id", "label", features)
    feature_counts = save(
        concept_features.dropna()
        .groupBy("feature", F.col("label").alias("candidate"))
        .count()
    )
    label_counts = feature_counts.rows.filter(
        F.col("feature") == _ALL_CONCEPTS_FEATURE
    ).selectExpr("candidate", "count AS holders")
    label_counts = save(label_counts, total=F.sum("holders"))

    held_out_count = F.col("candidate").eqNullSafe(F.col("label")).cast("int")
    training_count = (label_counts.metrics["total"] or 0) - F.isnotnull("label").cast(
        "int"
    )
    prior = (F.col("holders") - held_out_count) / training_count
    feature_weight = F.log1p((F.col("count") - held_out_count) / (smoothing * prior))
    weight = F.when(F.col("feature") == _ALL_CONCEPTS_FEATURE, F.log(prior)).otherwise(
        feature_weight
    )
    num_partitions = task_count(
        concept_features.sparkSession, labelled.count * label_counts.count
    )
    # A feature contributes nothing to a label it never occurs with, so those pairs can be omitted.
    return (
        _join_feature_counts(concept_features, feature_counts, num_partitions)
        .filter(F.col("count") > held_out_count)
        .join(label_counts.lookup, "candidate")
        .groupBy("concept_id", "candidate")
        .agg(F.sum(weight).alias("score"))
    )


def _join_feature_counts(
    concept_features: DataFrame, feature_counts: Checkpoint, num_partitions: int
) -> DataFrame:
    """Join each row to every ``candidate`` and ``count`` for its feature, partitioning the result by concept.

    Rows are exploded by label only after the last shuffle. The few common features are broadcast to avoid skew, since
    all concepts of one class or vocabulary would otherwise go to a single task.
    """
    candidate_counts = F.expr("collect_list(struct(candidate, count)) AS tallies")
    per_feature = save(
        feature_counts.rows.groupBy("feature").agg(
            candidate_counts, F.sum("count").alias("seen")
        ),
        total=F.sum("seen"),
    )
    is_common = F.col("seen") * _MAX_COMMON_FEATURES > (
        per_feature.metrics["total"] or 0
    )
    common = F.broadcast(
        per_feature.rows.filter(is_common).selectExpr(
            "feature", "tallies AS common_tallies"
        )
    )
    rare = concept_features.join(common, "feature", "left_anti").join(
        per_feature.lookup, "feature"
    )
    repartitioned = union_all(
        [rare, concept_features.join(common, "feature", "left_semi")]
    ).repartition(num_partitions, "concept_id")
    joined = repartitioned.join(common, "feature", "left")
    return joined.select(
        *concept_features.columns, F.inline(F.coalesce("tallies", "common_tallies"))
    )


def domain_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the ``labelled`` concept count, the ``accuracy`` on them and the majority-class baseline."""
    return (
        predictions.dropna(subset="label")
        .groupBy("label")
        .agg(
            F.count("*").alias("concepts"),
            F.count_if(F.col("predicted") == F.col("label")).alias("right"),
        )
        .selectExpr(
            "coalesce(sum(concepts), 0) AS labelled",
            "sum(right) / sum(concepts) AS accuracy",
            "max(concepts) / sum(concepts) AS baseline_accuracy",
        )
    )


def _extract_features() -> Column:
    """Extract a concept's distinct name tokens, plus its class and vocabulary, prefixed to avoid token collisions."""
    categorical_features = F.array(
        F.lit(_ALL_CONCEPTS_FEATURE),
        F.concat(F.lit("class:"), match_key("concept_class_id")),
        F.concat(F.lit("vocabulary:"), match_key("vocabulary_id")),
    )
    return F.concat(categorical_features, F.array_distinct(words("concept_name")))

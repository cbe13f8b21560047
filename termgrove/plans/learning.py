"""Jobs that train models on the vocabulary to predict missing domains and parents. Predictions are out-of-sample."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from termgrove.operators.domain_model import domain_accuracy, predict_domains
from termgrove.operators.parent_model import suggest_parents, suggestion_hit_rate
from termgrove.operators.vocabulary import hierarchy_links
from termgrove.sources.schemas import CONCEPT, RELATIONSHIP
from termgrove.sources.scratch import save
from termgrove.sources.workspace import Workspace

log = logging.getLogger(__name__)

DOMAIN_QUALITY = "domain_model_quality"
PARENT_QUALITY = "parent_model_quality"


def predict_concept_domains(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict every concept's domain from its name, class and vocabulary.

    A missing domain makes a filtered import drop a whole branch, and a confident prediction that differs from
    the label indicates a possible labeling error. Publishes the held-out accuracy as ``domain_model_quality``.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    predictions = save(predict_domains(workspace.table(CONCEPT))).rows
    _report_metrics(workspace, DOMAIN_QUALITY, domain_accuracy(predictions))
    return predictions


def suggest_missing_parents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Suggest three parents for every leaf concept, to help attach concepts that are not in any hierarchy.

    Publishes the hit rate on held-out links as ``parent_model_quality``.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    concept, relationship = workspace.tables(CONCEPT, RELATIONSHIP)
    links = save(hierarchy_links(concept, relationship))
    suggestions = save(suggest_parents(concept, links)).rows
    _report_metrics(workspace, PARENT_QUALITY, suggestion_hit_rate(suggestions, links))
    return suggestions


def _report_metrics(
    workspace: Workspace, table_name: str, metrics_df: DataFrame
) -> None:
    workspace.publish({table_name: metrics_df})
    log.info("%s: %s", table_name, workspace.table(table_name).first().asDict())

"""Queries that apply the corpus operators, with production settings, to the tables in a directory.

``data_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.llm.boilerplate import remove_boilerplate
from termgrove.llm.clustering import cluster_vectors
from termgrove.llm.decontamination import find_contamination
from termgrove.llm.embeddings import near_duplicate_vectors
from termgrove.llm.language_fitting import fit_language_identifier
from termgrove.llm.mixing import assign_round_robin_weights, plan_mix
from termgrove.llm.quality import fit_quality_classifier
from termgrove.llm.simhash import near_duplicate_groups
from termgrove.llm.token_counts import count_tokens
from termgrove.llm.toxicity_fitting import fit_toxicity_scorer
from termgrove.llm.training import is_held_out
from termgrove.llm.url_filter import apply_url_rules
from termgrove.llm.vectors import is_valid_vector, quantise
from termgrove.llm.whitening import fit_whitening
from termgrove.sources.scratch import save, spilled

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2
# Vectors are quantised to integers in steps of 1/1024. For whitening, a large offset is also added.
VECTOR_SCALE, WHITENING_OFFSET = 1024, 100_000
TOKENIZER_FILE = "piece_bpe_32k.model"
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash (three-word shingles) and near-duplicate group (Hamming distance <= 3)."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document for a data mix 1.5 times the corpus size."""
    documents = read_table(spark, data_dir, "documents")
    plan_df = plan_mix(
        documents,
        assign_round_robin_weights(documents, MIX_WEIGHTS),
        budget=MIX_BUDGET,
        max_copies=MIX_MAX_COPIES,
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, using a classifier fitted on the training labels."""
    documents = read_table(spark, data_dir, "documents")
    classifier = fit_quality_classifier(documents, training_labels(spark, data_dir))
    return _select_predictions(classifier.score(documents), QUALITY_THRESHOLD)


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count each document's ``tokens`` (Viterbi segmentation) and ``merged_tokens`` (BPE, same vocabulary).

    The model defaults to ``TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    outputs = {"tokens": "unigram", "merged_tokens": "merges"}
    return count_tokens(
        read_table(spark, data_dir, "documents"), model_path, outputs
    ).select("doc_id", *outputs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, using a lexicon fitted on the training labels."""
    documents = read_table(spark, data_dir, "documents")
    scorer = fit_toxicity_scorer(documents, training_labels(spark, data_dir))
    return _select_predictions(scorer.score(documents), TOXICITY_THRESHOLD)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, returning each document's text and removed line count."""
    return remove_boilerplate(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "lines_removed"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``. Pages that match no rule are allowed."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = spark.tvf.inline(rules_array).toDF("host", "path", "verdict")
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at a cosine similarity threshold of 0.95."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and probability, using SVMs fitted with a third held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out("doc_id", folds=3, fold=1)
    predictions_df = fit_language_identifier(documents.filter(~held_out)).identify(
        documents
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster (k=8, ten iterations), with cluster and total inertia and a centroid hash."""
    embeddings = read_table(spark, data_dir, "embeddings")
    clustering = cluster_vectors(
        embeddings, dimensions=64, clusters=8, iterations=10, scale=VECTOR_SCALE, seed=3
    )
    (inertia,) = clustering.clusters.rows.selectExpr(
        "if(count(inertia) = count(1), try_sum(inertia), NULL)"
    ).first()
    clusters_df = clustering.clusters.lookup.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    return clustering.assignments.join(clusters_df, "cluster").select(
        "vec_id", "cluster", "distance", *clusters_df.columns[1:]
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's top eight whitened components, one per row, with validation metrics."""
    valid_df = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector(F.col("embedding"))
    )
    quantised_df = valid_df.select(
        "vec_id",
        quantise(F.col("embedding"), VECTOR_SCALE, WHITENING_OFFSET).alias("embedding"),
    )
    with spilled(spark, quantised_df) as vectors:
        whitening = fit_whitening(vectors, components=8)
        error = whitening.identity_error(vectors)
        deviation = whitening.deviation("embedding").alias("deviation")
        whitened_df = save(
            whitening.transform(vectors).select("vec_id", deviation, "whitened")
        ).rows
    return whitened_df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.mean.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(whitening.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(error).alias("identity_error"),
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )

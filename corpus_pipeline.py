"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the output of the previous stage. ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage processes texts of any length without truncation, passes extra
columns through regardless of their names, accepts null ids, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.llm import queries
from termgrove.llm.boilerplate import remove_boilerplate
from termgrove.llm.decontamination import drop_contaminated
from termgrove.llm.mixing import assign_round_robin_weights, mix_sources
from termgrove.llm.quality import fit_quality_classifier
from termgrove.llm.simhash import drop_near_duplicates
from termgrove.sources.scratch import new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and classifier-rejected documents. Identical texts get the same outcome."""
    classifier = fit_quality_classifier(docs, queries.training_labels(spark, sf_dir))
    return classifier.keep(docs, queries.QUALITY_THRESHOLD)


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from all but their first document, and recompute ``n_chars``.

    All rows are retained, including duplicates, and null texts stay null. Documents that lose all their lines
    become empty and are deduplicated by the next stage. A text left with under a fifth of its words and fewer
    than fifty is also emptied, since its quality score no longer applies. Null sources do not count towards the five.
    """
    cleaned = remove_boilerplate(
        docs, keep_first=True, min_words_left=50, count_column=None
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash near-duplicate group (3-word shingles, Hamming distance <= 3).

    Duplicate rows are reduced to one, and null and blank texts form a single group. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, including variants with different numbers, names or units.

    Null and empty texts are retained. Duplicate rows are either all retained or all dropped.
    """
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. ``copy`` numbers each document's copies.

    Null and blank texts are dropped, the null source sorts last, and duplicate rows count once.
    """
    weights = assign_round_robin_weights(docs, queries.MIX_WEIGHTS)
    return mix_sources(
        docs, weights, budget=queries.MIX_BUDGET, max_copies=queries.MIX_MAX_COPIES
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", strip_shared_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is written to a new directory under ``spark.checkpoint.dir`` and read back, so losing an
    executor only recomputes part of one stage. A stage's directory is deleted once the next one has been written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    previous_path = None
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_path = scratch_dir / name
        stage_df.write.parquet(str(stage_path))
        docs = spark.read.schema(stage_df.schema).parquet(str(stage_path))
        if previous_path:
            previous_path.remove()
        previous_path = stage_path
    return docs

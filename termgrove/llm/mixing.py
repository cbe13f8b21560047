"""Resample sources to target mixture weights using pivotal sampling (dependent rounding).

All documents in a source have the same fractional expected copy count. Rounding them independently would miss
the target by about the square root of the source's size. Instead, documents are paired, and mass (measured in
words) is transferred between them until one has an integer copy count (Deville and Tillé, 1998). Each step
preserves both the total mass and the expected copy count of each document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.llm.documents import (
    document_key,
    deduplicate_by_key,
    pack_rows,
    word_count,
)
from termgrove.operators.frames import union_all
from termgrove.operators.numbering import number_rows
from termgrove.sources.scratch import Checkpoint, save


def assign_round_robin_weights(
    documents: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the distinct sources, sorted by code point with nulls last.

    The result has the columns ``source`` and ``weight``.
    """
    sources_df = documents.select(F.col(source_column).alias("source")).distinct()
    ranked_df = number_rows(sources_df, "place", [F.col("source").asc_nulls_last()])
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked_df.select(
        "source",
        weights[((F.col("place") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The result has one row per document, with its id, source, ``size``, ``source_size``, ``target``, ``copies``
    and ``taken`` (the word count across all copies).

    The overall target, ``budget`` times the total word count, is allocated according to ``weights``, a DataFrame
    with the columns ``source`` and ``weight``. Each source's target is capped at ``max_copies`` times its size,
    and the excess is redistributed. Each source ends up within half a document of its target, because its last
    fractional copy count is rounded to the nearest integer. The result depends on the rows, ``seed`` and
    ``fan_in``, but not on the input partitioning.

    Null and blank texts have size 0 and get no copies. Documents are never split, regardless of length. A null
    source is treated as a regular source, and sources without a positive weight get no copies. Rows are
    deduplicated by id, source and text; ids may be null or non-unique. Other columns are ignored. Empty input
    gives empty output.
    """
    columns = (id_column, text_column, source_column)
    return _compute_copy_counts(
        documents, weights, budget, max_copies, seed, fan_in, *columns
    ).select(
        F.col("key.id").alias(id_column),
        F.col("source").alias(source_column),
        *("size", "source_size", "target", "copies"),
        F.expr("copies * size AS taken"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Replicate each document according to its copy count from ``plan_mix``, preserving all columns.

    Adds a 1-based ``copy`` index per document, overwriting any existing column of that name.
    """
    columns = (id_column, text_column, source_column)
    plan_df = _compute_copy_counts(
        documents, weights, budget, max_copies, seed, fan_in, *columns
    ).filter("copies > 0")
    sampled_df = deduplicate_by_key(
        pack_rows(documents.drop("copy"), document_key(*columns))
    ).join(plan_df, "key")
    return sampled_df.selectExpr("row", "explode(sequence(1, copies)) AS copy").select(
        "row.*", "copy"
    )


def _compute_copy_counts(
    documents: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    seed: int,
    fan_in: int,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "budget must be at least 0, max_copies at least 1 and fan_in at least 2"
        )
    key = document_key(id_column, text_column, source_column)
    sizes_df = documents.select(
        key, F.col(source_column).alias("source"), word_count(text_column).alias("size")
    )
    sizes_df = save(sizes_df.distinct()).rows
    targets = _allocate_source_targets(sizes_df, weights, budget, max_copies)
    rates_df = sizes_df.join(targets.lookup, F.expr("source <=> name")).withColumns(
        {
            "rate": F.expr("if(size = 0, 0, target / source_size)"),
            "nodes": F.ceil(F.col("documents") / fan_in),
            "lot": F.xxhash64(F.lit(seed), "key"),
        }
    )
    candidates_df = rates_df.filter("rate % 1 > 0").selectExpr(
        "source",
        "nodes",
        "pmod(lot, nodes) AS node",
        "struct(lot, key, size, rate % 1 * size AS mass) AS entry",
    )
    rounded_up_df = _pivotal_sample(candidates_df, fan_in).withColumn("extra", F.lit(1))
    return rates_df.join(rounded_up_df, "key", "left").withColumn(
        "copies", F.expr("int(rate) + coalesce(extra, 0)")
    )


def _allocate_source_targets(
    sizes_df: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> Checkpoint:
    """Allocate a target word count to each source by water-filling.

    The level (words per unit of weight) is raised until the uncapped sources absorb the remaining budget.
    """
    totals_df = sizes_df.groupBy(F.col("source").alias("name"))
    totals_df = totals_df.agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    max_weights_df = weights.groupBy("source").agg(
        F.expr("max(nanvl(double(weight), 0)) AS weight")
    )
    weighted_df = totals_df.join(max_weights_df, F.expr("name <=> source"), "left")
    weighted_df = weighted_df.selectExpr(
        *totals_df.columns, "greatest(weight, 0) AS weight"
    )
    sources = save(weighted_df, words=F.expr("coalesce(sum(source_size), 0)"))

    cap = F.col("source_size") * float(max_copies)
    level = 0.0
    prev_count = -1
    while True:
        is_capped = F.col("weight") * level >= cap
        count, capped_words, uncapped_weight = sources.rows.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if count == prev_count or not uncapped_weight:
            return sources.view(
                sources.rows.withColumn("target", F.least(cap, F.col("weight") * level))
            )
        level = max(
            level, (budget * sources.metrics["words"] - capped_words) / uncapped_weight
        )
        prev_count = count


def _pivotal_sample(df: DataFrame, fan_in: int) -> DataFrame:
    """Return the keys of the documents whose copy count is rounded up.

    Runs a tree aggregation per source. Each node reduces about ``fan_in`` entries and passes the one undecided
    entry to its parent, which bounds how much of a source a task must hold at once.
    """
    selected_dfs = []
    while True:
        nodes_df = df.groupBy("source", "nodes", "node").agg(
            F.sort_array(F.collect_list("entry")).alias("all")
        )
        initial_state = F.expr(
            "named_struct('open', all[0], 'won', slice(all.key, 1, 0))"
        )
        outcome = F.aggregate(
            F.expr("slice(all, 2, size(all))"), initial_state, _pivotal_step
        )
        reduced = save(
            nodes_df.select("source", "nodes", "node", outcome.alias("outcome")),
            widest=F.max("nodes"),
        )
        roots_df = reduced.rows.filter(
            "nodes = 1 AND 2 * outcome.open.mass > outcome.open.size"
        )
        selected_dfs += [
            reduced.rows.selectExpr("explode(outcome.won) AS key"),
            roots_df.select("outcome.open.key"),
        ]
        if reduced.metrics["widest"] in (None, 1):
            return union_all(selected_dfs)
        df = reduced.rows.filter("nodes > 1").select(
            "source",
            F.ceil(F.col("nodes") / fan_in).alias("nodes"),
            F.expr(f"node div {fan_in} AS node"),
            F.col("outcome.open")
            .withField("lot", F.xxhash64("outcome.open.lot", F.lit("rise")))
            .alias("entry"),
        )


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Apply one pivotal sampling step to the undecided entry in ``state`` and the next entry, ``challenger``.

    One of the two receives their combined mass, capped at its size. The recipient is chosen with the probability
    that preserves the expected mass of both entries.
    """
    pivot = state["open"]
    total_mass = pivot["mass"] + challenger["mass"]
    max_mass = F.least(pivot["size"], total_mass)
    min_mass = F.greatest(total_mass - challenger["size"], F.lit(0))
    uniform_draw = F.shiftrightunsigned(F.xxhash64(challenger["lot"]), 11) / float(
        1 << 53
    )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_rounded_up = F.struct(
            donor.withField("mass", total_mass - recipient["size"]).alias("open"),
            F.array_append(state["won"], recipient["key"]).alias("won"),
        )
        donor_rounded_down = F.struct(
            recipient.withField("mass", total_mass).alias("open"),
            state["won"].alias("won"),
        )
        return F.when(total_mass >= recipient["size"], recipient_rounded_up).otherwise(
            donor_rounded_down
        )

    pivot_is_recipient = uniform_draw * (max_mass - min_mass) < pivot["mass"] - min_mass
    return F.when(pivot_is_recipient, transfer_mass(pivot, challenger)).otherwise(
        transfer_mass(challenger, pivot)
    )

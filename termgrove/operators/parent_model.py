"""Suggest parents for leaf concepts, based on the features that linked concepts share with their parents.

A *feature* (the ``clue`` column) is a word, a word within a vocabulary and domain, an n-gram or skip-gram of two or
three words, the full name with one word removed, or a category (a combination of vocabulary, domain and class). A
*rule* groups matches by feature type, position in each name, and the number of candidates that have the feature.
The model estimates the fraction of each rule's matches that are true links, and a candidate's score for a
concept is the sum of the weights (``evidence``) of all their matches.

No feature is discarded, so the result is identical to scoring all pairs, with ties broken by the smaller id. Each
concept is first paired with every candidate for its rare features and a few for each frequent one. Their partial
scores set a threshold, and only candidates that can still reach it are fully scored. The concept is then compared with
the posting lists of its essential frequent features, without which no candidate can reach the threshold (Turtle and
Flood's MaxScore, 1995). These comparisons scale with concepts times candidates, but each task emits only the top k.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from termgrove.functions.text import match_key, words
from termgrove.operators.frames import repartition_by_key, task_count, union_all
from termgrove.operators.numbering import number_rows
from termgrove.operators.scoring import SCORE_SCHEMA, top_k_candidates
from termgrove.operators.sieve import filter_possible_matches
from termgrove.operators.vocabulary import CHILD, PARENT
from termgrove.sources.scratch import Checkpoint, save

NUM_SUGGESTIONS = 3
# Concepts are split into folds, and each fold is scored using only the links of the other folds.
NUM_FOLDS = 5
# A feature with more candidates than this is frequent. This affects the search strategy, never the result.
RARE_HOLDERS = 16
# Approximate number of candidates, and of concepts, per block when searching a frequent feature.
BLOCK_HOLDERS = 16_384
# N-gram and skip-gram patterns, as offsets from the first word.
WORD_PATTERNS = ((), (1,), (2,), (1, 2), (1, 3), (2, 3))
# Word positions are capped at this value, so all later words share one position bucket.
LAST_POSITION = 4

_CATEGORY_LEVELS = (
    (),
    ("vocabulary_id",),
    ("vocabulary_id", "domain_id"),
    ("vocabulary_id", "domain_id", "concept_class_id"),
)
_RULE_KEYS = ["slot", "parent_slot", "rarity"]
_PAIR_KEYS = ["concept_id", PARENT]
_CANDIDATE_FEATURE_KEYS = ["clue", "parent_slot"]
_TILE_KEYS = ["crowd", "batch", "block"]
# Approximate feature count for a four-word name.
_FEATURES_PER_CONCEPT = 30
# Weights are summed as fixed-point integers so that scores do not depend on summation order.
_SCORE_SCALE = 1_000_000
_FREQUENT_FEATURE_SCORE_SQL = "aggregate(array_intersect(crowds, profile), 0L, (so_far, one) -> so_far + worth[array_position(crowds, one) - 1])"


def suggest_parents(
    concept: DataFrame, links: Checkpoint, top_k: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Return ``concept_id``, ``place``, ``parent_concept_id``, ``score`` and ``is_link`` for each leaf's suggestions."""
    parents = links.distinct(f"{PARENT} AS concept_id", "true AS is_candidate")
    flagged = concept.select("concept_id", "concept_name", *_CATEGORY_LEVELS[-1]).join(
        parents.lookup, "concept_id", "left"
    )
    concept = repartition_by_key(save(flagged), "concept_id", _FEATURES_PER_CONCEPT)
    index, frequent_features, profiles = _build_candidate_index(
        _extract_features(concept.filter("is_candidate")), top_k
    )
    matches = (
        _extract_features(concept.filter("is_candidate IS NULL"))
        .join(index.lookup, "clue")
        .drop("clue")
    )
    derived_cols = {
        "rarity": F.expr("ceil(log2(holders))"),
        "fold": F.pmod(F.xxhash64("concept_id"), F.lit(NUM_FOLDS)),
    }
    matches = save(
        matches.withColumns(derived_cols),
        pairs=F.expr("coalesce(sum(size(listed)), 0)"),
    )
    linked = links.view(
        links.rows.selectExpr(f"{CHILD} AS concept_id", PARENT, "true AS is_link")
    )

    rules = save(
        _fit_rule_weights(
            matches.rows, linked.rows.join(profiles.lookup, PARENT, "left")
        )
    )
    # Safe to broadcast: the number of rules is bounded by the slots and rarity buckets.
    weights = matches.rows.join(F.broadcast(rules.rows), [*_RULE_KEYS, "fold"])
    weights = weights.repartition(
        task_count(concept.sparkSession, matches.metrics["pairs"]), "concept_id"
    )
    shortlists = save(
        _build_shortlists(
            _with_score_bounds(weights), frequent_features.metrics["kinds"], top_k
        )
    )
    ranked = _rank_candidates(shortlists, frequent_features, profiles, top_k).join(
        linked.lookup, _PAIR_KEYS, "left"
    )
    score = (F.col("total") / _SCORE_SCALE).alias("score")
    return ranked.select("concept_id", "place", PARENT, score, "is_link").fillna(
        False, "is_link"
    )


def suggestion_hit_rate(suggestions: DataFrame, links: Checkpoint) -> DataFrame:
    """Return one row: the number of leaf ``concepts`` with a parent, and the fraction with a true parent suggested."""
    with_parent = suggestions.join(
        links.distinct(f"{CHILD} AS concept_id").lookup, "concept_id", "left_semi"
    )
    hits = with_parent.groupBy("concept_id").agg(
        F.bool_or("is_link").cast("int").alias("hit")
    )
    return hits.agg(F.count("*").alias("concepts"), F.avg("hit").alias("hit_rate"))


def _extract_features(concept: DataFrame) -> DataFrame:
    """Return ``concept_id``, the feature hash (``clue``) and a ``slot`` encoding the feature's type and position.

    The slot is negative for concept-level features, which no longer feature contains: categories and the full name.
    """
    tokenized = concept.withColumn("words", words("concept_name"))
    concept_features = [
        [F.lit(level), *map(match_key, columns)]
        for level, columns in enumerate(_CATEGORY_LEVELS)
    ]
    concept_features.append([F.when(F.size("words") > 0, F.array_join("words", " "))])
    concept_features = [
        _hash_feature(F.lit(-slot), *parts)
        for slot, parts in enumerate(concept_features, 1)
    ]

    word, position = F.col("word"), F.col("position")
    other_words = F.expr(
        "concat_ws(' ', slice(words, 1, position), slice(words, position + 2, size(words)))"
    )
    word_features = [
        [word, *(F.get("words", position + offset) for offset in pattern)]
        for pattern in WORD_PATTERNS
    ]
    word_features += [
        [word, *map(match_key, _CATEGORY_LEVELS[2])],
        [F.when(F.size("words") > 1, other_words)],
    ]
    bucket = F.least(position, F.lit(LAST_POSITION))
    word_features = [
        _hash_feature(bucket + i * (LAST_POSITION + 1), *parts)
        for i, parts in enumerate(word_features)
    ]

    word_rows = tokenized.select("*", F.posexplode("words").alias("position", "word"))
    word_rows = word_rows.select("concept_id", F.inline(F.array(*word_features)))
    return (
        tokenized.select("concept_id", F.inline(F.array(*concept_features)))
        .unionByName(word_rows)
        .filter("clue IS NOT NULL")
    )


def _hash_feature(slot: Column, *parts: Column) -> Column:
    all_non_null = reduce(and_, (part.isNotNull() for part in parts))
    return F.struct(
        F.when(all_non_null, F.xxhash64(*parts)).alias("clue"), slot.alias("slot")
    )


def _build_candidate_index(
    features: DataFrame, top_k: int
) -> tuple[Checkpoint, Checkpoint, Checkpoint]:
    """Return an inverted index of candidate features, the frequent features, and each candidate's ``profile`` of those.

    Each entry has a candidate count (``holders``) and a posting list (``listed``), truncated for frequent features.
    Frequent features also get an id (``crowd``): categories first, then the rest by descending frequency.
    """
    postings = save(
        features.selectExpr(
            "clue", "slot AS parent_slot", f"concept_id AS {PARENT}"
        ).distinct()
    )
    capped_postings = _first(
        postings.rows, _CANDIDATE_FEATURE_KEYS, max(RARE_HOLDERS + 1, top_k)
    ).groupBy(_CANDIDATE_FEATURE_KEYS)
    posting_lists = save(
        capped_postings.agg(F.sort_array(F.collect_list(PARENT)).alias("listed"))
    )
    is_frequent = F.size("listed") > RARE_HOLDERS
    frequent_lists = save(
        posting_lists.rows.filter(is_frequent).withColumn(
            "listed", F.slice("listed", 1, top_k)
        )
    )

    prefiltered = filter_possible_matches(postings.rows, frequent_lists, "clue")
    frequencies = (
        prefiltered.groupBy(_CANDIDATE_FEATURE_KEYS)
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > RARE_HOLDERS)
    )
    is_category = F.col("parent_slot").between(-len(_CATEGORY_LEVELS), -1)
    frequent_features = number_rows(
        frequencies,
        "crowd",
        [is_category.desc(), F.desc("holders"), *_CANDIDATE_FEATURE_KEYS],
    )
    frequent_features = save(
        frequent_features.withColumn("crowd", F.col("crowd").cast("int")),
        kinds=F.count_if(is_category),
    )
    profiles = prefiltered.join(
        frequent_features.lookup, _CANDIDATE_FEATURE_KEYS
    ).groupBy(PARENT)
    profiles = save(profiles.agg(F.expr("sort_array(collect_list(crowd)) AS profile")))

    rare_lists = posting_lists.rows.filter(~is_frequent).withColumn(
        "holders", F.size("listed")
    )
    return (
        posting_lists.view(
            union_all(
                [
                    rare_lists,
                    frequent_lists.rows.join(
                        frequent_features.lookup, _CANDIDATE_FEATURE_KEYS
                    ),
                ]
            )
        ),
        frequent_features,
        profiles,
    )


def _with_score_bounds(weights: DataFrame) -> DataFrame:
    """Sum ``evidence`` by concept and feature, and add ``reach``, a cumulative upper bound over the frequent features.

    A candidate has one feature per slot, except in the last position bucket, so a slot adds only its maximum weight.
    """
    summed = weights.groupBy("concept_id", "parent_slot", "crowd", "listed").agg(
        F.sum("evidence").alias("evidence")
    )
    frequent_weight = F.expr("if(crowd IS NULL, 0, evidence)")
    slot_window = Window.partitionBy("concept_id", "parent_slot").orderBy("crowd")
    is_last_bucket = F.col("parent_slot") % (LAST_POSITION + 1) == LAST_POSITION
    previous_max = F.when(
        ~is_last_bucket,
        F.max(frequent_weight).over(
            slot_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    gains = summed.withColumn(
        "gain",
        F.greatest(frequent_weight - F.coalesce(previous_max, F.lit(0)), F.lit(0)),
    )
    return gains.withColumn(
        "reach", F.sum("gain").over(Window.partitionBy("concept_id").orderBy("crowd"))
    )


def _build_shortlists(weights: DataFrame, kinds: int, top_k: int) -> DataFrame:
    """Return one row per concept with a score threshold (``to_beat``) and the candidates that can reach it (``rivals``).

    ``crowds`` and ``worth`` hold the concept's frequent features and their weights. The first ``idle`` features need
    no search, because they cannot reach the threshold or are categories. Categories are nested, so a candidate that
    shares nothing else cannot outrank the first candidates of the most specific category it shares.
    """
    # The row with a null candidate represents the frequent feature itself.
    pairs = weights.withColumn(
        PARENT,
        F.expr("explode(if(crowd IS NULL, listed, concat(listed, array(NULL))))"),
    )
    pairs = pairs.groupBy(
        *_PAIR_KEYS,
        F.expr(f"if({PARENT} IS NULL, struct(crowd, evidence, reach), NULL) AS clue"),
    ).agg(
        F.sum("evidence").alias("known"),
        F.expr("sum(if(crowd IS NULL, evidence, 0)) AS rare"),
        F.expr(f"bool_or(crowd <= {kinds}) AS by_kind"),
    )
    per_concept = pairs.groupBy("concept_id").agg(
        F.expr("sort_array(collect_list(clue)) AS clues"),
        F.expr(
            f"collect_list(if(clue IS NULL, struct({PARENT}, known, rare, by_kind), NULL)) AS met"
        ),
        F.expr("coalesce(max(clue.reach), 0) AS of_crowds"),
        F.expr(f"max(if(clue.crowd <= {kinds}, clue.reach, 0)) AS of_kinds"),
    )
    threshold = F.expr(f"coalesce(get(sort_array(met.known, false), {top_k - 1}), 0)")
    can_reach_threshold = "if(one.rare > 0, one.rare + of_crowds >= to_beat, one.by_kind AND of_kinds >= to_beat)"
    return per_concept.withColumn("to_beat", threshold).selectExpr(
        "concept_id",
        "to_beat",
        "clues.crowd AS crowds",
        "clues.evidence AS worth",
        f"filter(met, one -> {can_reach_threshold}) AS rivals",
        f"size(filter(clues, one -> one.reach < to_beat OR one.crowd <= {kinds})) AS idle",
    )


def _rank_candidates(
    shortlists: Checkpoint,
    frequent_features: Checkpoint,
    profiles: Checkpoint,
    top_k: int,
) -> DataFrame:
    """Return each concept's ``top_k`` candidates with their rank (``place``) and ``total`` score."""
    shortlisted = shortlists.rows.select("concept_id", F.inline("rivals")).join(
        profiles.lookup, PARENT, "left"
    )
    retrieved = _search_frequent_features(
        shortlists, frequent_features, profiles, top_k
    ).toDF(*_PAIR_KEYS, "total")
    num_partitions = task_count(
        retrieved.sparkSession, shortlists.count * _FEATURES_PER_CONCEPT
    )
    pairs = union_all(
        [shortlisted.select(*_PAIR_KEYS, "rare", "profile"), retrieved]
    ).repartition(num_partitions, "concept_id")
    pairs = pairs.join(
        shortlists.rows.repartition(num_partitions, "concept_id").hint("shuffle_hash"),
        "concept_id",
    )
    scores = pairs.selectExpr(
        *_PAIR_KEYS,
        f"coalesce(total, rare + {_FREQUENT_FEATURE_SCORE_SQL}, rare) AS total",
    )
    scores = scores.groupBy(_PAIR_KEYS).agg(F.max("total").alias("total"))
    return _first(scores, ["concept_id"], top_k, F.desc("total"))


def _search_frequent_features(
    shortlists: Checkpoint,
    frequent_features: Checkpoint,
    profiles: Checkpoint,
    top_k: int,
) -> DataFrame:
    """Return each concept's ``top_k_candidates`` for each of its essential frequent features.

    Each search scores only the features up to the current one, so a pair gets its full score at its last shared feature.
    Candidates with the same ``profile`` have equal scores, so only the first ``top_k`` of them are scored.
    """
    probes = shortlists.rows.select(
        "*", F.posexplode("crowds").alias("earlier", "crowd")
    ).filter("earlier >= idle")
    prefix_sql = "slice({0}, 1, earlier + 1) AS {0}".format
    probes = probes.selectExpr(
        "crowd",
        "concept_id AS id",
        prefix_sql("crowds"),
        prefix_sql("worth"),
        "to_beat",
    )
    probed_features = (
        probes.groupBy("crowd")
        .count()
        .join(frequent_features.lookup.select("crowd", "holders"), "crowd")
    )
    split_counts = {
        "batches": F.ceil(F.col("count") / BLOCK_HOLDERS),
        "blocks": F.ceil(F.col("holders") / BLOCK_HOLDERS),
    }
    probed_features = save(
        probed_features.withColumns(split_counts),
        sent=F.expr("coalesce(sum(count * blocks + holders * batches), 0)"),
    )
    split_features = save(
        probed_features.rows.filter("batches * blocks > 1").select(
            "crowd", *split_counts
        )
    )
    candidates = _first(profiles.rows, ["profile"], top_k).selectExpr(
        "*", "posexplode(profile) AS (earlier, crowd)"
    )
    candidates = filter_possible_matches(
        candidates.selectExpr("crowd", f"{PARENT} AS id", prefix_sql("profile")),
        probed_features,
        "crowd",
    )
    num_partitions = task_count(probes.sparkSession, probed_features.metrics["sent"])

    def group_by_tile(df: DataFrame, salt_sql: str, replicate_sql: str) -> GroupedData:
        tiled = df.join(split_features.lookup, "crowd", "left").fillna(
            1, list(split_counts)
        )
        return (
            tiled.selectExpr(*df.columns, salt_sql, replicate_sql)
            .repartition(num_partitions, *_TILE_KEYS)
            .groupBy(_TILE_KEYS)
        )

    probes = group_by_tile(
        probes,
        "pmod(xxhash64(id), batches) AS batch",
        "explode(sequence(0L, blocks - 1)) AS block",
    )
    candidates = group_by_tile(
        candidates,
        "pmod(xxhash64(id), blocks) AS block",
        "explode(sequence(0L, batches - 1)) AS batch",
    )
    return probes.cogroup(candidates).applyInArrow(
        lambda left, right: top_k_candidates(left, right, top_k), SCORE_SCHEMA
    )


def _first(
    candidates: DataFrame, group_keys: list[str], count: int, *order_by: Column
) -> DataFrame:
    """Return the top ``count`` candidates per group with their rank (``place``), breaking ties by the smaller id."""
    rank = F.row_number().over(
        Window.partitionBy(group_keys).orderBy(*order_by, PARENT)
    )
    return candidates.withColumn("place", rank).filter(F.col("place") <= count)


def _fit_rule_weights(matches: DataFrame, linked: DataFrame) -> DataFrame:
    """Fit each rule's out-of-fold weight (``evidence``): the negative log probability that a match is not a link.

    Smoothing gives rarer features more weight when the other folds have little data.
    """
    trial_counts = matches.groupBy(*_RULE_KEYS, "fold").agg(
        F.sum("holders").alias("tries")
    )
    positives = matches.withColumn(
        "listed", F.when(F.isnull("crowd"), F.col("listed"))
    ).join(linked, "concept_id")
    positives = positives.filter(
        f"array_contains(listed, {PARENT}) OR array_contains(profile, crowd)"
    )
    positives = positives.groupBy(*_RULE_KEYS, "fold").agg(F.count("*").alias("hits"))
    fold_counts = trial_counts.join(positives, [*_RULE_KEYS, "fold"], "left").fillna(
        0, "hits"
    )
    hits, trials = (
        F.sum(name).over(Window.partitionBy(*_RULE_KEYS)) - F.col(name)
        for name in ("hits", "tries")
    )
    link_rate = (hits + F.pow(0.5, F.col("rarity") + 1)) / (trials + 2)
    return fold_counts.select(
        *_RULE_KEYS,
        "fold",
        F.ceil(-_SCORE_SCALE * F.log1p(-link_rate)).alias("evidence"),
    )

"""Learning a language identifier from labelled documents. Each of its machines is fitted in a task of its own."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.llm.language import (
    FEATURES,
    LanguageFamily,
    LanguageIdentifier,
    gram_features,
    normalize_letters,
)
from termgrove.llm.svm import fit_svm, platt_slope
from termgrove.llm.tasks import to_list_array, to_matrix, iter_texts
from termgrove.operators.numbering import number_rows
from termgrove.sources.scratch import Checkpoint, save

# Groups of related languages, by their ISO 639-1 codes.
LANGUAGE_FAMILIES = {
    "Baltic": "lt lv".split(),
    "Celtic": "br cy ga gd".split(),
    "Dravidian": "kn ml ta te".split(),
    "Finnic": "et fi".split(),
    "Germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "Indo-Aryan": "as bn gu hi mr ne pa ur".split(),
    "Iranian": "fa ku ps tg".split(),
    "Malayo-Polynesian": "id jv ms su tl".split(),
    "Romance": "ca es fr gl it oc pt ro".split(),
    "Semitic": "am ar he mt".split(),
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "Turkic": "az kk ky tk tr tt uz".split(),
}

# Every task that identifies languages holds all machines, at 256 kB each.
MAX_CLASSIFIERS = 800

# Whole documents are easy to tell apart, so each also lends excerpts of so many words, to teach the short cases.
_EXCERPT_WORDS = (1, 2, 3, 6, 16)
# One document in so many is kept from the machines, and turns their margins into probabilities instead.
_CALIBRATION_STEP = 8

# The languages on the positive side of a machine, and those on its negative side.
BinaryProblem = tuple[Sequence[str], Sequence[str]]


def fit_language_identifier(
    documents: DataFrame,
    *,
    families: Mapping[str, Iterable[str]] = LANGUAGE_FAMILIES,
    max_rows_per_side: int = 1000,
    cost: float = 2.0,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageIdentifier:
    """Learn one linear machine for each family against the rest, and one for each two languages within a family.

    Each side of a machine learns from at most ``max_rows_per_side`` distinct texts, or from one of each of its
    languages if those are more. Its languages share that bound evenly, and their texts are chosen by a hash. A label
    is looked up in ``families`` as it is, and then by its first letters, so ``pt-BR`` is Romance. Any other label is a
    family of its own. ``cost`` weighs errors against the size of the weights.

    Rows with a null label, or with a text that is null or has no letter, teach nothing. A text counts once per
    label however often it is repeated, and is read in full however long it is. Other columns are ignored. An
    empty table gives an identifier that knows no language.
    """
    labelled = documents.select(
        F.col(label_column).cast("string").alias("language"),
        F.col(text_column).alias("text"),
    )
    labelled = labelled.filter(F.isnotnull("language") & F.col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn("digest", F.xxhash64("text"))
    ranked = number_rows(
        labelled.select("language", "digest").distinct(),
        "rank",
        ["digest"],
        by=["language"],
    )
    chosen = save(ranked.filter(F.col("rank") <= max_rows_per_side))

    known = chosen.rows.filter("rank = 1").select("language").take(MAX_CLASSIFIERS + 1)
    members = _group_by_family(sorted(row.language for row in known), families)
    duels = {
        name: [([a], [b]) for a, b in combinations(languages, 2)]
        for name, languages in members.items()
    }
    routes = [
        (own, [row.language for row in known if row.language not in own])
        for own in members.values()
    ]
    contests = [
        *routes,
        *(contest for contests in duels.values() for contest in contests),
    ]
    if len(contests) > MAX_CLASSIFIERS:
        raise ValueError(
            f"the labels in {label_column} would need more than {MAX_CLASSIFIERS} machines"
        )

    weights = _fit_classifiers(
        _build_training_examples(labelled, chosen), contests, max_rows_per_side, cost
    )
    ends = np.cumsum([len(routes), *map(len, duels.values())])
    router, *within = (
        np.ascontiguousarray(part.T) for part in np.split(weights, ends[:-1])
    )
    return LanguageIdentifier(
        list(map(LanguageFamily, members, members.values(), within)), router
    )


def _group_by_family(
    languages: Iterable[str], families: Mapping[str, Iterable[str]]
) -> dict[str, list[str]]:
    family_of = {code: name for name, codes in families.items() for code in codes}
    members = defaultdict(list)
    for language in languages:
        code = re.match("[a-z]*", language.lower())[0]
        members[family_of.get(language) or family_of.get(code, language)].append(
            language
        )
    return dict(members)


def _build_training_examples(labelled: DataFrame, chosen: Checkpoint) -> DataFrame:
    """The features of each chosen text and of its excerpts, which are counted from 1 as its ``variant``."""
    sample = labelled.join(chosen.lookup, ["language", "digest"]).groupBy(
        "language", "rank"
    )
    sample = sample.agg(F.min("text").cast("binary").alias("text"))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, rank, text in zip(
                batch["language"], batch["rank"].to_pylist(), iter_texts(batch["text"])
            ):
                if spaced := normalize_letters(text):
                    places, values = zip(
                        *map(gram_features, [spaced, *_sample_excerpts(spaced, rank)])
                    )
                    count = len(places)
                    origin = {
                        "language": [language.as_py()] * count,
                        "rank": [rank] * count,
                        "variant": range(count),
                    }
                    yield pa.record_batch(
                        {**origin, "places": list(places), "values": list(values)}
                    )

    schema = "language string, rank long, variant long, places array<int>, values array<float>"
    return sample.mapInArrow(featurise, schema)


def _sample_excerpts(spaced: bytes, seed: int) -> Iterator[bytes]:
    words = spaced.split()
    chance = random.Random(seed)
    for length in _EXCERPT_WORDS:
        if length < len(words):
            start = chance.randrange(len(words) - length + 1)
            yield b" ".join(words[start : start + length])


def _fit_classifiers(
    examples: DataFrame, contests: Sequence[BinaryProblem], max_rows: int, cost: float
) -> np.ndarray:
    """A row of weights for each contest. They are zero for a family that has no other to be told from."""
    entries = [
        {
            "machine": number,
            "language": language,
            "sign": sign,
            "quota": max(max_rows // len(side), 1),
        }
        for number, sides in enumerate(contests)
        for sign, side in zip((1, -1), sides)
        for language in side
        if all(sides)
    ]

    def fit(table: pa.Table) -> pa.Table:
        order = table.select(["language", "rank", "variant"]).to_pylist()
        learning, signs, checking = [], [], []
        for number in sorted(
            range(len(order)), key=lambda number: tuple(order[number].values())
        ):
            row = tuple(
                table[name][number].values.to_numpy() for name in ("places", "values")
            )
            sign = table["sign"][number].as_py()
            if order[number]["rank"] % _CALIBRATION_STEP:
                learning.append(row)
                signs.append(sign)
            else:
                checking.append((*row, sign))
        fitted = fit_svm(learning, signs, FEATURES, cost)
        fitted *= platt_slope(
            np.array(
                [sign * (fitted[places] @ values) for places, values, sign in checking]
            )
        )
        return pa.table(
            {
                "machine": table["machine"][:1],
                "weights": to_list_array(fitted[None].astype(np.float32)),
            }
        )

    weights = np.zeros((len(contests), FEATURES), np.float32)
    if entries:
        roster = F.broadcast(
            examples.sparkSession.createDataFrame(pa.Table.from_pylist(entries))
        )
        dealt = examples.join(roster, "language").filter("rank <= quota")
        dealt = dealt.withColumn(
            "machine", F.col("machine").cast("int")
        ).repartitionById(len(contests), "machine")
        machines = (
            dealt.groupBy("machine")
            .applyInArrow(fit, "machine int, weights array<float>")
            .toArrow()
        )
        if machines.num_rows:
            weights[machines["machine"].to_numpy()] = to_matrix(machines["weights"])
    return weights

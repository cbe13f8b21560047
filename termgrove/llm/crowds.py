"""Count the links in very large groups of near-duplicates without pairwise comparison of their members.

By the triangle inequality, vectors within half the threshold angle of a centre are all linked, so the size of this
*core* determines its link count. Vectors beyond 1.5 times that angle cannot link to the core. Only the *rim*
between the two radii has to be compared with the core, which keeps the counts exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.llm.shards import group_by_dimension
from termgrove.sources.scratch import Checkpoint, save, clear_partitioning

# Fewer sampled vectors than this are not enough to indicate a dense group.
_MIN_SAMPLE_COUNT = 8
# Margin in radians that keeps both bounds conservative under floating-point error.
_SAFETY_MARGIN = 1e-6


def find_dense_centres(
    sample: pa.Table, total_count: int, min_size: int, min_cosine: float
) -> dict[int, np.ndarray]:
    """Return the centres of groups estimated from ``sample`` to exceed ``min_size`` members, keyed by dimension.

    Centres are more than twice the threshold angle apart, so there are no links between cores.
    """
    centres = {}
    size_threshold = max(
        _MIN_SAMPLE_COUNT, min_size * sample.num_rows / max(total_count, 1)
    )
    for _, unit_vecs in group_by_dimension(sample["vector"]):
        linked, selected = unit_vecs @ unit_vecs.T >= min_cosine, []
        while (sizes := linked.sum(axis=1)).max() > size_threshold:
            group = linked[sizes.argmax()].copy()
            centre = unit_vecs[group].sum(axis=0)
            centre /= np.linalg.norm(centre)
            if all(
                centre @ other < _scaled_angle_cosine(2, min_cosine, _SAFETY_MARGIN)
                for other in selected
            ):
                selected.append(centre)
            linked[:, group] = False
        if selected:
            centres[unit_vecs.shape[1]] = np.array(selected)
    return centres


def resolve_dense_groups(
    vectors: Checkpoint,
    centres: dict[int, np.ndarray],
    tile_size: int,
    min_cosine: float,
) -> tuple[Checkpoint, DataFrame]:
    """Return the ``vectors`` outside all cores, and (``id``, ``links``, ``root``) rows for links involving a core."""

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, unit_vecs in group_by_dimension(batch["vector"]):
                if (dim := unit_vecs.shape[1]) in centres:
                    cosines = unit_vecs @ centres[dim].T
                    row_idx, group_idx = np.nonzero(
                        cosines >= _scaled_angle_cosine(1.5, min_cosine, _SAFETY_MARGIN)
                    )
                    in_core = cosines[row_idx, group_idx] > _scaled_angle_cosine(
                        0.5, min_cosine, -_SAFETY_MARGIN
                    )
                    assigned = batch.take(indices[row_idx]).append_column(
                        "crowd", pa.array(group_idx + (dim << 32))
                    )
                    yield assigned.append_column("in_core", pa.array(in_core))

    def count_rim_links(tile: pa.Table) -> pa.Table:
        ((_, unit_vecs),) = group_by_dimension(tile["vector"])
        core = tile["in_core"].to_numpy()
        copies = tile["copies"].to_numpy()
        links = np.zeros(len(tile), np.int64)
        linked = unit_vecs[core] @ unit_vecs[~core].T >= min_cosine
        links[core], links[~core] = np.einsum("ij,j", linked, copies[~core]), np.einsum(
            "ij,i", linked, copies[core]
        )
        return (
            tile.select(["id", "first"])
            .append_column("links", pa.array(links))
            .filter(links > 0)
        )

    assigned = save(
        vectors.rows.mapInArrow(
            assign_groups, f"{vectors.rows.schema.toDDL()}, crowd long, in_core boolean"
        )
    )
    group_stats = assigned.rows.groupBy("crowd").agg(
        F.expr("min(id) FILTER (WHERE in_core) AS first"),
        F.expr("sum(copies) FILTER (WHERE in_core) AS core_copies"),
        F.expr(f"ceil(count_if(in_core) / {tile_size}) AS core_slices"),
        F.expr(f"ceil(count_if(NOT in_core) / {tile_size}) AS rim_slices"),
    )
    members = clear_partitioning(
        assigned.rows.join(save(group_stats.dropna()).lookup, "crowd")
    )
    replicated = members.filter("rim_slices > 0").selectExpr(
        "*",
        "pmod(xxhash64(id), if(in_core, core_slices, rim_slices)) AS own",
        "explode(sequence(0L, if(in_core, rim_slices, core_slices) - 1)) AS other",
    )
    tiles = replicated.withColumn(
        "tile",
        F.expr("if(in_core, own * rim_slices + other, other * rim_slices + own)"),
    )
    rim_links = tiles.groupBy("crowd", "tile").applyInArrow(
        count_rim_links, "id long, first long, links long"
    )
    core_links = members.filter("in_core").selectExpr(
        "id", "first", "core_copies - copies AS links"
    )
    core_ids = assigned.view(assigned.rows.filter("in_core").select("id"))
    remaining = save(vectors.rows.join(core_ids.lookup, "id", "left_anti"))
    return remaining, core_links.unionByName(rim_links).selectExpr(
        "id", "links", "nullif(first, id) AS root"
    )


def _scaled_angle_cosine(factor: float, min_cosine: float, margin: float) -> float:
    """Return ``cos(factor * arccos(min_cosine) + margin)``, with the angle clipped to [0, pi]."""
    return float(np.cos(np.clip(factor * np.arccos(min_cosine) + margin, 0, np.pi)))

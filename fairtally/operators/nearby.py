"""Count the points within a great-circle distance of each centre.

Positions are converted to 3D Cartesian coordinates, so the cubic grid needs no special handling for the poles or
the date line. Each cell holds its *centres* (the query locations) and the *candidates* (points that may be in range).
Each candidate is tested against the centres' bounding box rather than against every centre. If its radius covers
the whole box, it is added to a subtotal shared by those centres. If it misses the box, it is pruned. Only
candidates that partially overlap the box are tested against smaller boxes.

Spark subdivides dense cells this way until their centres fit in one task, and packs the candidates into blocks.
Each task then bisects the boxes further in NumPy. Centre-point pairs are never materialized: a cluster that lies
entirely within range takes linear time, and n candidates that all partially overlap a cluster of m centres take
about O(n * sqrt(m)).
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sha2,
    sin,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from fairtally.operators.joins import (
    join_summary,
    build_bloom_filter,
    split_by_bloom_filter,
    stacked,
)
from fairtally.workspace import materialize, materialize_all

# Pickle this module by value so executors can run the UDF without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS_METRES = 6_371_000
BLOCK_POINTS = 4_000
POSITION = ("longitude", "latitude")
_AXES = ("x", "y", "z")
_CUTS_PER_AXIS = 4
# Centres closer together than this are split by hash, so subdivision terminates after a few levels.
_MIN_CELL_METRES = 0.001
_POINT_BATCH_SIZE = 8_000


def count_nearby(
    centres: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    label_col: str,
    radius_metres: float,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Count the ``points`` with matching ``keys`` within ``radius_metres`` of each centre.

    Returns one row per distinct ``keys`` and ``POSITION`` in ``centres``, with the point count (``n_nearby``) and
    the number of distinct non-null values in the string column ``label_col`` (``n_labels``). Positions must be
    valid coordinates in degrees. Centres with a null key or no points in range are omitted.
    Each unit of work has at most ``block_points`` centres and about as many points.
    """
    chord = 2 * EARTH_RADIUS_METRES * math.sin(radius_metres / EARTH_RADIUS_METRES / 2)
    cell_width = 4 * max(chord, 1)
    centre_keys = [*keys, *POSITION]
    cell_keys = [*keys, "cell"]
    label_hash = unhex(sha2(label_col, 256)).alias("label")
    candidates = _with_cartesian_coordinates(
        points.dropna(subset=keys)
        .groupBy(*centre_keys, label_hash)
        .agg(count("*").alias("n"))
    ).drop(*POSITION)
    # Replicate each candidate to every cell its radius overlaps, so a centre only has to search its own cell.
    for axis in _AXES:
        first_cell, last_cell = (
            floor((col(axis) + offset) / cell_width) for offset in (-chord, chord)
        )
        candidates = candidates.withColumn(
            f"cell_{axis}", explode(sequence(first_cell, last_cell))
        )
    candidates = candidates.select(
        *keys,
        array(*(f"cell_{axis}" for axis in _AXES)).alias("cell"),
        *_AXES,
        "label",
        "n",
    )
    grid_centres = _with_cartesian_coordinates(
        centres.select(*centre_keys).dropna(subset=keys).distinct()
    ).withColumns(
        {
            "cell": array(*(floor(col(axis) / cell_width) for axis in _AXES)),
            "n": lit(0),
            "n_own": lit(0),
        }
    )

    grid_centres = materialize(grid_centres)
    # Most replicas land in cells with no centre, so filter them out before materializing or shuffling.
    candidates, leaves = (
        materialize(build_bloom_filter(grid_centres, "cell")(candidates)),
        [],
    )
    while True:
        dense_cells = materialize(
            _compute_bounding_boxes(grid_centres, cell_keys).filter(
                col("n_centres") > block_points
            )
        )
        if dense_cells.isEmpty():
            break
        leaves.append(
            [
                join_summary(df, dense_cells, cell_keys, "left_anti")
                for df in (grid_centres, candidates)
            ]
        )
        grid_centres, candidates = materialize_all(
            *_subdivide_dense_cells(grid_centres, candidates, dense_cells, keys, chord)
        )
    grid_centres, candidates = map(stacked, zip(*leaves, (grid_centres, candidates)))

    block_counts = _count_by_block(
        grid_centres, _blocks(candidates, cell_keys, block_points), keys, chord
    )
    by_centre = stacked(
        [
            block_counts,
            grid_centres.filter(col("n") > 0).select(*centre_keys, "n", "n_own"),
        ]
    ).groupBy(*centre_keys)
    n_labels = F.sum("n_own") + count_distinct("shared_label")
    return by_centre.agg(F.sum("n").alias("n_nearby"), n_labels.alias("n_labels"))


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    longitude, latitude = map(radians, POSITION)
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return df.withColumns(
        {
            axis: EARTH_RADIUS_METRES * component
            for axis, component in zip(_AXES, unit_vector)
        }
    )


def _compute_bounding_boxes(centres: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    low, high = (
        struct(*(agg_fn(axis).alias(axis) for axis in _AXES))
        for agg_fn in (F.min, F.max)
    )
    return centres.groupBy(*cell_keys).agg(
        low.alias("low"), high.alias("high"), count("*").alias("n_centres")
    )


def _subdivide_dense_cells(
    centres: DataFrame,
    candidates: DataFrame,
    dense_cells: DataFrame,
    keys: Sequence[str],
    chord: float,
) -> tuple[DataFrame, DataFrame]:
    """Subdivide ``dense_cells`` and return their centres with updated subtotals, and the unresolved candidates.

    Once a label is counted in a subtotal, it is set to null on the cell's other candidates to avoid double counting.
    """
    cell_keys = [*keys, "cell"]
    low = col("low")
    high = col("high")
    extent = greatest(*(high[axis] - low[axis] for axis in _AXES))
    axis_bins = (
        floor((col(axis) - low[axis]) / extent * _CUTS_PER_AXIS) for axis in _AXES
    )
    grid_index = sum(
        least(axis_bin, lit(_CUTS_PER_AXIS - 1)) * _CUTS_PER_AXIS**i
        for i, axis_bin in enumerate(axis_bins)
    )
    hash_bucket = pmod(xxhash64(*POSITION, "cell"), lit(_CUTS_PER_AXIS**2))
    child_cell = array_append(
        "cell", when(extent > _MIN_CELL_METRES, grid_index).otherwise(hash_bucket)
    )
    centres = materialize(
        join_summary(centres, dense_cells, cell_keys, "inner")
        .withColumn("cell", child_cell)
        .select(centres.columns)
    )

    parent_cell = F.slice("cell", 1, size("cell") - 1).alias("cell")
    boxes = _compute_bounding_boxes(centres, cell_keys).select(
        *keys, parent_cell, struct(col("cell").alias("inner"), low, high).alias("box")
    )
    boxes = boxes.groupBy(*cell_keys).agg(collect_list("box").alias("boxes"))
    axis_gaps = [(low[axis] - col(axis), col(axis) - high[axis]) for axis in _AXES]
    min_dist_sq = sum(
        gap * gap for gap in (greatest(*gaps, lit(0.0)) for gaps in axis_gaps)
    )
    max_dist_sq = sum(gap * gap for gap in (least(*gaps) for gaps in axis_gaps))
    box_pairs = join_summary(candidates, boxes, cell_keys, "inner").select(
        *candidates.columns, inline("boxes")
    )
    box_pairs = box_pairs.filter(min_dist_sq <= chord**2).withColumns(
        {"cell": col("inner"), "covers": max_dist_sq <= chord**2}
    )
    box_pairs = materialize(box_pairs.select(*candidates.columns, "covers"))

    covering = materialize(
        box_pairs.filter("covers")
        .groupBy(*cell_keys, "label")
        .agg(F.sum("n").alias("n_covering"))
    )
    subtotals = covering.groupBy(*cell_keys).agg(
        F.sum("n_covering").alias("n_more"), count("label").alias("n_own_more")
    )
    updated_counts = {
        name: col(name) + coalesce(f"{name}_more", lit(0)) for name in ("n", "n_own")
    }
    unresolved = join_summary(
        box_pairs.filter(~col("covers")), covering, [*cell_keys, "label"]
    )
    unresolved = unresolved.withColumn(
        "label", when(col("n_covering").isNull(), col("label"))
    )
    updated_centres = join_summary(centres, subtotals, cell_keys).withColumns(
        updated_counts
    )
    return updated_centres.select(centres.columns), unresolved.select(
        candidates.columns
    )


def _blocks(
    candidates: DataFrame, cell_keys: Sequence[str], block_size: int
) -> DataFrame:
    """Pack each cell's candidates into blocks by label, so distinct labels can be counted per block.

    A label with too many candidates for one block is split across dedicated blocks, tagged with ``shared_label``.
    Cells that fit in one block skip the per-label count and its joins.
    """
    large_cells = (
        candidates.groupBy(*cell_keys)
        .agg(count("*").alias("n_in_cell"))
        .filter(col("n_in_cell") > block_size)
    )
    large_cells = materialize(large_cells)
    large_cell_rows, small_cell_rows = (
        (candidates.limit(0), candidates)
        if large_cells.isEmpty()
        else split_by_bloom_filter(candidates, large_cells, "cell")
    )
    large_labels = (
        large_cell_rows.groupBy(*cell_keys, "label")
        .agg(count("*").alias("n_of_label"))
        .filter(col("n_of_label") > block_size)
    )
    with_counts = stacked(
        [
            join_summary(
                join_summary(large_cell_rows, large_cells, cell_keys),
                large_labels,
                [*cell_keys, "label"],
            ),
            small_cell_rows,
        ]
    )
    is_large_label = col("n_of_label").isNotNull()
    n_blocks = ceil(coalesce("n_of_label", "n_in_cell", lit(1)) / block_size)
    block_id = pmod(
        when(is_large_label, xxhash64(*_AXES)).otherwise(xxhash64("label")), n_blocks
    )
    by_block = with_counts.groupBy(
        *cell_keys,
        when(is_large_label, col("label")).alias("shared_label"),
        block_id.alias("block"),
    )
    return by_block.agg(collect_list(struct(*_AXES, "label", "n")).alias("spots"))


def _count_by_block(
    centres: DataFrame, blocks: DataFrame, keys: Sequence[str], chord: float
) -> DataFrame:
    """Compute each block's partial counts for every centre in its cell.

    Blocks are explicitly repartitioned across all shuffle partitions, however small they are in bytes.
    """

    @arrow_udf("array<struct<n: long, n_own: long>>")
    def count_in_range(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for centre_lists, candidate_lists in batches:
            _, chunk_starts = np.unique(
                candidate_lists.offsets.to_numpy()[:-1] // _POINT_BATCH_SIZE,
                return_index=True,
            )
            for start, end in zip(
                chunk_starts, [*chunk_starts[1:], len(candidate_lists)]
            ):
                yield _count_by_bisection(
                    centre_lists[start:end], candidate_lists[start:end], chord**2
                )

    cell_keys = [*keys, "cell"]
    shared_label = col("shared_label")
    n_partitions = int(centres.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    centres_by_cell = centres.groupBy(*cell_keys).agg(
        collect_list(struct(*POSITION, *_AXES)).alias("centres")
    )
    joined = join_summary(blocks, centres_by_cell, cell_keys, "inner").repartition(
        n_partitions, *cell_keys, shared_label, "block"
    )
    counted = joined.select(
        *keys,
        shared_label,
        inline(
            arrays_zip("centres", count_in_range("centres", "spots").alias("counts"))
        ),
    )
    return counted.filter(col("counts.n") > 0).select(
        *keys,
        *(f"centres.{name}" for name in POSITION),
        "counts.n",
        when(shared_label.isNull(), col("counts.n_own")).otherwise(0).alias("n_own"),
        shared_label,
    )


def _count_by_bisection(
    centre_lists: pa.Array, candidate_lists: pa.Array, radius_sq: float
) -> pa.Array:
    """Count the points and distinct labels in range of each centre, among the candidates in the same row.

    All boxes at one depth are processed in a single vectorized step. ``centre_idx`` lists their centres, ordered by
    box. ``box_idx`` and ``candidate_idx`` hold the unresolved pairs; pairs with the same box and label are contiguous.
    """
    centres = centre_lists.flatten()
    candidates = candidate_lists.flatten()
    centre_coords, candidate_coords = (
        np.array([structs.field(axis).to_numpy() for axis in _AXES])
        for structs in (centres, candidates)
    )
    weights = candidates.field("n").to_numpy()
    labels = (
        candidates.field("label").dictionary_encode().indices.fill_null(-1).to_numpy()
    )
    box_sizes = centre_lists.value_lengths().to_numpy()
    box_idx = np.repeat(
        np.arange(len(box_sizes)), candidate_lists.value_lengths().to_numpy()
    )
    candidate_idx, centre_idx = np.lexsort((labels, box_idx)), np.arange(len(centres))
    uncounted = labels[candidate_idx] >= 0
    totals = np.zeros((2, len(centres)))
    while len(candidate_idx):
        box_starts, centre_box = np.cumsum(box_sizes) - box_sizes, np.repeat(
            np.arange(len(box_sizes)), box_sizes
        )
        low, high = (
            ufunc.reduceat(centre_coords[:, centre_idx], box_starts, axis=1)
            for ufunc in (np.minimum, np.maximum)
        )
        min_dist_sq = max_dist_sq = 0
        for axis_low, axis_high, coords in zip(low, high, candidate_coords):
            below = axis_low[box_idx] - coords[candidate_idx]
            above = coords[candidate_idx] - axis_high[box_idx]
            min_dist_sq += np.maximum(np.maximum(below, above), 0) ** 2
            max_dist_sq += np.minimum(below, above) ** 2
        covers = max_dist_sq <= radius_sq

        is_group_start = (
            np.diff(box_idx, prepend=-1) | np.diff(labels[candidate_idx], prepend=0)
        ) != 0
        group_idx = np.cumsum(is_group_start) - 1
        group_covers = (np.bincount(group_idx, covers) > 0)[group_idx]
        totals[0, centre_idx] += np.bincount(
            box_idx[covers], weights[candidate_idx[covers]], len(box_sizes)
        )[centre_box]
        totals[1, centre_idx] += np.bincount(
            box_idx[is_group_start & group_covers & uncounted], minlength=len(box_sizes)
        )[centre_box]
        unresolved = ~covers & (min_dist_sq <= radius_sq)
        box_idx = box_idx[unresolved]
        candidate_idx = candidate_idx[unresolved]
        uncounted = (uncounted & ~group_covers)[unresolved]

        needs_split = np.bincount(box_idx, minlength=len(box_sizes)) > 0
        centre_idx, centre_box = (
            centre_idx[needs_split[centre_box]],
            centre_box[needs_split[centre_box]],
        )
        centre_idx = centre_idx[
            np.lexsort(
                (
                    centre_coords[(high - low).argmax(axis=0)[centre_box], centre_idx],
                    centre_box,
                )
            )
        ]
        box_sizes = np.column_stack(
            [box_sizes[needs_split] // 2, (box_sizes[needs_split] + 1) // 2]
        ).ravel()
        box_idx = 2 * (np.cumsum(needs_split) - 1)[box_idx]
        box_idx = np.concatenate([box_idx, box_idx + 1])
        candidate_idx = np.tile(candidate_idx, 2)
        uncounted = np.tile(uncounted, 2)

    counts = pa.StructArray.from_arrays(list(totals.astype(np.int64)), ["n", "n_own"])
    offsets = centre_lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(offsets - offsets[0], counts)

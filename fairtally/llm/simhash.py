"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), compared exactly in tiles.

Fingerprints within Hamming distance ``radius`` have popcounts that differ by at most ``radius``. The distinct
fingerprints are therefore bucketed into tiles by popcount, and two tiles are compared, using XOR and bit count,
only if their popcounts are close enough. No other candidate pairs are generated.

A single popcount over all 64 bits would leave a third of all pairs to compare, regardless of corpus size. The
same bound holds for the summed popcount differences of disjoint bit fields, so the fingerprint is split into as
many fields as are needed for each bucket to fit in one tile. The work per fingerprint then grows only with the
logarithm of the corpus size, to the power of the radius.

Two tiles are shuffled to the midpoint of their popcounts, so one replica of a tile serves many pairs. With k fields
and a radius of 2, a tile has 2k² + 2k + 1 neighbouring buckets, but is sent to only 2k + 1 comparison groups.
"""

import itertools
import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    struct,
    try_element_at,
    zip_with,
)

from fairtally.llm.arrays import concat_ranges
from fairtally.llm.frames import (
    DOCUMENT_KEY,
    apply_blockwise,
    document_key,
    sanitize_text,
    salted_join,
    spare_name,
)
from fairtally.llm.words import WHITE_SPACE, build_translation_table, split_words
from fairtally.operators.components import BLOCK_EDGES, connected_components
from fairtally.operators.joins import split_by_bloom_filter
from fairtally.workspace import materialize

SEED = 42
_ALPHABET = build_translation_table(WHITE_SPACE, lower_case=True)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_COMPARISON_BATCH_SIZE = 1 << 16

# The popcount difference for each bit field.
CountDelta = tuple[int, ...]


@dataclass(frozen=True)
class SimHash:
    """Documents match if the fingerprints of their ``shingle_words``-word shingles differ in at most ``radius`` bits.

    ``tile_size`` is the approximate maximum number of fingerprints per tile. It does not affect the results.
    """

    shingle_words: int = 3
    radius: int = 2
    tile_size: int = 4096


def fingerprint(
    text: Column | str, shingle_words: int = SimHash.shingle_words
) -> Column:
    """Compute the 64-bit SimHash as a long: the bits set in over half the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace, with A-Z lower-cased. Shingles are joined by spaces and weighted by
    frequency. A text shorter than ``shingle_words`` is one shingle; null text or text with no words gives zero.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        words = split_words(texts, _ALPHABET)
        widths = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], n_shingles)
        rows = np.repeat(np.arange(len(texts)), n_shingles)
        shingles = words.phrases(starts, starts + widths[rows])
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)),
            "<u8",
            len(shingles),
        )
        bit_counts = [
            np.bincount(rows * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return pa.array(
            np.packbits(
                2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
            ).view("<i8")
        )

    return apply_blockwise(compute_simhash, "long", sanitize_text(text))


def near_duplicate_groups(
    docs: DataFrame, rule: SimHash = SimHash(), id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the integer ``id``, ``fingerprint`` and ``component_id`` of each input row.

    ``component_id`` is the minimum id in the row's connected component, including its own. All texts with no words
    share one group. Rows with a null id are matched normally, and a group of only such rows has a null
    ``component_id``. Rows that share an id are matched independently on their own text. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(
            col(id).alias("id"),
            fingerprint(text, rule.shingle_words).alias("fingerprint"),
        )
    )
    members = with_component_roots(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("least")), rule
    )
    labels = members.groupBy("root").agg(F.min("least").alias("component_id"))
    labelled = salted_join(
        members.select("fingerprint", "root"), labels, "root", col("fingerprint")
    )
    grouped = salted_join(fingerprints, labelled, "fingerprint", col("id"))
    return grouped.select(col("id").alias(id), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, rule: SimHash = SimHash(), id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep only the row with the minimum id in each of the ``near_duplicate_groups``, preserving all columns.

    A row with a null id is kept only if all ids in its group are null. Rows with the same id and text are
    deduplicated. Only candidates for removal, selected by a fixed-size Bloom filter, are shuffled.
    """
    key_col, keep_col, row_num_col = map(spare_name, ("key", "stays", "turn"))
    keyed = docs.withColumn(key_col, struct(*document_key(id, text)))
    fingerprints = materialize(
        keyed.select(
            key_col, fingerprint(text, rule.shingle_words).alias("fingerprint")
        )
    )
    members = with_component_roots(
        fingerprints.groupBy("fingerprint").agg(F.min(key_col).alias(key_col)), rule
    )
    canonical_keys = members.groupBy("root").agg(
        F.min(key_col).alias(key_col), lit(True).alias(keep_col)
    )
    key_stats = (
        fingerprints.groupBy(key_col).count().join(canonical_keys, key_col, "left")
    )
    duplicate_keys = materialize(
        key_stats.filter(col(keep_col).isNull() | (col("count") > 1)).select(
            key_col, keep_col
        )
    )

    candidates, non_candidates = split_by_bloom_filter(keyed, duplicate_keys, key_col)
    retained = candidates.join(
        duplicate_keys.filter(col(keep_col).isNull()), key_col, "left_anti"
    )
    retained = retained.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return non_candidates.drop(key_col).union(
        retained.filter(col(row_num_col) == 1).drop(key_col, row_num_col)
    )


def with_component_roots(fingerprints: DataFrame, rule: SimHash) -> DataFrame:
    """Add ``root``, the representative fingerprint of each connected component. Fingerprints must be distinct."""
    fingerprints = materialize(fingerprints)
    masks = _choose_field_masks(fingerprints.count(), rule.tile_size)
    routing = TileRouting(len(masks), rule.radius)
    groups = _build_comparison_groups(
        _build_tiles(fingerprints.select("fingerprint"), masks, rule.tile_size), routing
    )
    compare = partial(_compare_tiles, partners=routing.partners, radius=rule.radius)
    edges = materialize(groups.mapInArrow(compare, "one long, other long"))
    # Each task resolves its own edges locally, so coalescing into full partitions saves iterations.
    roots = connected_components(edges.coalesce(1 + edges.count() // BLOCK_EDGES))
    with_roots = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _choose_field_masks(n_fingerprints: int, tile_size: int) -> list[int]:
    """Return masks, as longs, for the fewest bit fields whose largest expected popcount bucket fits in one tile."""
    for n_fields in range(1, 65):
        fields = [range(first_bit, 64, n_fields) for first_bit in range(n_fields)]
        max_probability = math.prod(
            math.comb(len(bits), len(bits) // 2) / 2 ** len(bits) for bits in fields
        )
        if n_fingerprints * max_probability <= tile_size:
            break
    return [
        sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits) for bits in fields
    ]


def _build_tiles(
    fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Group fingerprints with equal ``counts`` into tiles, splitting skewed buckets into several parts."""
    popcounts = array(
        *(
            bit_count(col("fingerprint").bitwiseAND(lit(mask).cast("long")))
            for mask in masks
        )
    )
    bucketed = fingerprints.withColumn("counts", popcounts)
    part_counts = bucketed.groupBy("counts").agg(
        ceil(F.count("*") / tile_size).alias("n_parts")
    )
    with_part_counts = salted_join(bucketed, part_counts, "counts", col("fingerprint"))
    part = pmod(F.hash("fingerprint"), col("n_parts")).alias("part")
    return materialize(
        with_part_counts.groupBy("counts", part).agg(
            collect_list("fingerprint").alias("tile")
        )
    )


def _enumerate_deltas(n_fields: int, radius: int) -> list[CountDelta]:
    """Return all popcount deltas over ``n_fields`` fields with an L1 norm of at most ``radius``."""
    if not n_fields:
        return [()]
    return [
        (diff, *rest)
        for diff in range(-radius, radius + 1)
        for rest in _enumerate_deltas(n_fields - 1, radius - abs(diff))
    ]


def _midpoint_offset(delta: CountDelta) -> CountDelta:
    """Return the offset from a tile to its midpoint with a tile ``delta`` away. Both get the same midpoint."""
    inverse = tuple(-diff for diff in delta)
    if delta < inverse:
        return tuple(
            diff + inverse_offset
            for diff, inverse_offset in zip(delta, _midpoint_offset(inverse))
        )
    remaining, offset = sum(map(abs, delta)) // 2, []
    for diff in delta:
        offset.append(max(-remaining, min(remaining, diff)))
        remaining -= abs(offset[-1])
    return tuple(offset)


class TileRouting:
    """Routing table that assigns tiles to comparison groups.

    ``trips`` lists the midpoint offsets, indexed by route id. ``towards`` maps each neighbour's delta to a route id.
    Within a group, a tile is compared with the tiles on the ``partners`` of its own route, so each pair of
    neighbours is compared exactly once.
    """

    def __init__(self, n_fields: int, radius: int) -> None:
        midpoint_offsets = {
            delta: _midpoint_offset(delta)
            for delta in _enumerate_deltas(n_fields, radius)
        }
        self.trips = sorted(set(midpoint_offsets.values()))
        route_ids = {offset: route_id for route_id, offset in enumerate(self.trips)}
        self.towards = {
            delta: route_ids[offset] for delta, offset in midpoint_offsets.items()
        }
        self.partners: list[list[int]] = [[] for _ in self.trips]
        for delta, route_id in self.towards.items():
            if delta >= (inverse := tuple(-diff for diff in delta)):
                self.partners[route_id].append(self.towards[inverse])


def _explode_routes(routes: Iterable[tuple[CountDelta, int]]) -> Column:
    """Explode routes into rows of ``trip`` (route id) and ``step`` (delta), using a single literal in the plan."""
    routes_json = json.dumps(
        [{"step": delta, "trip": route_id} for delta, route_id in routes]
    )
    return inline(
        from_json(lit(routes_json), "array<struct<trip: int, step: array<int>>>")
    )


def _build_comparison_groups(tiles: DataFrame, routing: TileRouting) -> DataFrame:
    """Return one row per comparison group, with its tile replicas in the ``guests`` column.

    Each replica has its ``tile``, route id (``trip``), ``part`` and the target part to compare with (``seeks``).
    For buckets with several parts, each pair of part numbers gets its own group. A group therefore holds at most
    two tiles per route, and the comparisons for a skewed bucket are spread across many tasks.
    """
    hot_buckets = (
        tiles.filter(col("part") > 0)
        .groupBy("counts")
        .agg(F.max("part").alias("last_part"))
    )
    neighbours = hot_buckets.select("*", _explode_routes(routing.towards.items()))
    neighbours = neighbours.groupBy(
        zip_with("counts", "step", lambda count, diff: count - diff).alias("counts"),
        "trip",
    )
    targets = neighbours.agg(F.max("last_part").alias("last_part")).groupBy("counts")
    targets = targets.agg(
        map_from_entries(collect_list(struct("trip", "last_part"))).alias("last_parts")
    )
    targets = tiles.select("counts", "part").join(targets, "counts")

    replicas = tiles.join(targets, ["counts", "part"], "left").select(
        "*", _explode_routes(zip(routing.trips, itertools.count()))
    )
    last_part = coalesce(try_element_at("last_parts", col("trip")), lit(0))
    replicas = replicas.withColumn("seeks", explode(sequence(lit(0), last_part)))
    midpoint = zip_with("counts", "step", lambda count, diff: count + diff)
    groups = replicas.groupBy(
        midpoint, least("part", "seeks"), greatest("part", "seeks")
    )
    return groups.agg(
        collect_list(struct("trip", "part", "seeks", "tile")).alias("guests")
    ).select("guests")


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], partners: list[list[int]], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *key_columns, tile_column = batch["guests"].flatten().flatten()
        tiles = np.split(
            tile_column.flatten().to_numpy(),
            np.cumsum(tile_column.value_lengths().to_numpy())[:-1],
        )
        replicas = zip(*(column.to_pylist() for column in key_columns), tiles)
        edges = [np.zeros((2, 0), np.int64)]
        for group_size in batch["guests"].value_lengths().to_pylist():
            group = list(itertools.islice(replicas, group_size))
            tiles_by_key = {(route_id, part): tile for route_id, part, _, tile in group}
            for route_id, part, target_part, tile in group:
                partner_keys = (
                    (other, target_part)
                    for other in partners[route_id]
                    if other != route_id or part <= target_part
                )
                if partner_tiles := [
                    tiles_by_key[key] for key in partner_keys if key in tiles_by_key
                ]:
                    edges.append(
                        _find_spanning_edges(
                            tile, np.concatenate(partner_tiles), radius
                        )
                    )
        yield pa.record_batch(list(np.hstack(edges)), ["one", "other"])


def _find_spanning_edges(
    tile: np.ndarray, other_tile: np.ndarray, radius: int
) -> np.ndarray:
    """Return edges that preserve the connectivity of all matches between two tiles, at most one per fingerprint."""
    nodes = np.concatenate([tile, other_tile])
    parents = np.arange(len(nodes))
    chunk_size = max(1, _COMPARISON_BATCH_SIZE // len(other_tile))
    for start in range(0, len(tile), chunk_size):
        distances = np.bitwise_count(
            (tile[start : start + chunk_size, None] ^ other_tile).view(np.uint64)
        )
        src, dst = np.divmod(np.flatnonzero(distances <= radius), len(other_tile))
        src, dst = src + start, dst + len(tile)
        while (parents[src] != parents[dst]).any():
            np.minimum.at(
                parents,
                np.maximum(parents[src], parents[dst]),
                np.minimum(parents[src], parents[dst]),
            )
            while (parents[parents] != parents).any():
                parents = parents[parents]
    return np.stack([nodes, nodes[parents]])[:, nodes != nodes[parents]]

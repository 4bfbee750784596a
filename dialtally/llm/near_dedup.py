"""Groups of near-duplicate documents, from banded HyperMinHash sketches.

Documents with equal shingle sets become one node. Nodes that agree in a band are candidates, and
the bands that have the same least node, their anchor, are searched together as one neighbourhood.
A neighbourhood is cut into blocks of bounded size. A task gets a tile of one or two blocks, screens
its candidates by their estimated similarity, confirms them on the full sets and returns only a
spanning forest, so pairs are never listed.

The first pass searches each block with its anchor, which joins most of any large group. The second
pass searches the tiles between blocks, except among the members of the largest group so far, and
without those that have too many shingles of their own to be linked. Every pair of candidates is
thus examined, connected already, or proven apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.numbers import null_to_zero
from dialtally.llm.exact_shingles import ShingleSets
from dialtally.llm.frames import broadcast_if_few, spread
from dialtally.llm.hyperminhash import (
    BUCKETS,
    REGISTER,
    band_codes,
    band_keys,
    band_width,
    estimate_jaccard,
    sketch,
)
from dialtally.llm.private_shingles import count_private_shingles
from dialtally.llm.texts import flatten_bytes
from dialtally.operators.components import find_component_roots
from dialtally.operators.skew import broadcast_if_small
from dialtally.storage.folders import checkpoint

# A candidate is confirmed unless its estimate is this many standard errors below the threshold.
_PREFILTER_STD_ERRORS = 5.0

BLOCK_SHINGLES = 100_000
_BLOCKS_PER_TASK = 8
_TILE_KEYS = ("anchor", "low", "high")


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if the Jaccard index of their shingle sets reaches ``threshold``.

    ``miss_rate`` is the chance that a pair right at the threshold agrees in no band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5

    @property
    def band_width(self) -> int:
        """How many registers make a band."""
        return band_width(self.threshold, self.miss_rate)


@dataclass(frozen=True)
class _Neighbourhoods:
    """The nodes that share a band, with the totals that size the tasks and broadcasts for them.

    ``members`` has each ``node`` once per ``anchor``, with its ``load`` on a task. ``divided`` has
    the anchors whose members need several ``blocks``.
    """

    members: DataFrame
    divided: DataFrame
    member_count: int
    load: int
    divided_load: int

    def lookup(self, table: DataFrame) -> DataFrame:
        """A narrow table of at most one row per member, as the small side of a join."""
        return broadcast_if_few(table, self.member_count)


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    A component is named after its smallest ``doc_id``, and that document is kept. A null or blank
    text has no shingles and is linked with nothing. Long texts are compared whole, and a pair
    exactly at the threshold is linked. Repeated rows share a verdict. A null id names a component
    only if it has no other. Other columns are ignored, and no rows give no rows.
    """
    return _assign_duplicate_groups(documents, similarity, block_shingles).drop(
        "identity"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """One row of each of the ``near_duplicate_groups``, with all its columns.

    Of rows that repeat an id and a text, the first by their other columns stays.
    """
    exceptions = checkpoint(
        _assign_duplicate_groups(documents, similarity, block_shingles)
        .groupBy("identity", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    rows = documents.select(F.struct("*").alias("row"), _row_key())
    single = rows.join(
        broadcast_if_small(exceptions.select("identity")), "identity", "left_anti"
    )
    repeated = exceptions.filter("kept").select("identity")
    if repeated.isEmpty():
        return single.select("row.*")
    once = (
        rows.join(broadcast_if_small(repeated), "identity", "left_semi")
        .groupBy("identity")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return single.unionByName(once).select("row.*")


def _row_key() -> Column:
    """Tells rows apart even where ids repeat or are null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("identity")


def _assign_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    sketched = sketch("text", similarity.shingle_words).alias("sketch")
    sketches = checkpoint(
        documents.select(_row_key(), sketched).select("identity", "sketch.*")
    )
    first_row = F.min(
        F.struct(F.isnull("identity.doc_id"), "identity", "n_shingles", "registers")
    )
    nodes = checkpoint(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(first_row.alias("first"))
        .select("digest", "first.identity", "first.n_shingles", "first.registers")
        .withColumn("node", F.monotonically_increasing_id())
    )
    near = _build_neighbourhoods(nodes, similarity, block_shingles)
    roots = _find_component_roots(
        near, _get_node_contents(documents, nodes, near), similarity, block_shingles
    )
    component_id = F.coalesce("component_id", "identity.doc_id")
    return sketches.join(
        _assign_component_ids(nodes, roots, near), "digest", "left"
    ).select(
        "identity",
        "identity.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.equal_null("identity.doc_id", component_id).alias("kept"),
    )


def _build_neighbourhoods(
    nodes: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> _Neighbourhoods:
    band = F.explode(band_keys("registers", similarity.band_width)).alias("band")
    bands = nodes.select("node", "n_shingles", band)
    # As a table of its own, this side lets adaptive execution split the join's crowded bands.
    anchors = checkpoint(
        bands.groupBy("band")
        .agg(F.min("node").alias("anchor"), F.count("*").alias("nodes"))
        .filter(F.col("nodes") > 1)
    )
    members = (
        bands.join(anchors, "band").select("anchor", "node", "n_shingles").distinct()
    )
    members = checkpoint(members).withColumn("load", F.col("n_shingles") + BUCKETS)
    sizes = checkpoint(
        members.groupBy("anchor").agg(
            F.count("*").alias("members"),
            F.sum("load").alias("total_load"),
            _block_count(F.sum("load"), block_shingles).alias("blocks"),
            F.min("n_shingles").alias("least_shingles"),
        )
    )
    is_divided = F.col("blocks") > 1
    divided_count, *totals = sizes.agg(
        F.count_if(is_divided),
        null_to_zero(F.sum("members")),
        null_to_zero(F.sum("total_load")),
        null_to_zero(F.sum(F.when(is_divided, F.col("total_load")))),
    ).first()
    divided = sizes.filter(is_divided).select("anchor", "blocks", "least_shingles")
    return _Neighbourhoods(members, broadcast_if_few(divided, divided_count), *totals)


def _get_node_contents(
    documents: DataFrame, nodes: DataFrame, near: _Neighbourhoods
) -> DataFrame:
    """The sketch and one text of each node that is a member of a neighbourhood."""
    wanted = nodes.join(near.lookup(near.members.select("node")), "node", "left_semi")
    wanted = checkpoint(wanted.select("node", "identity", "n_shingles", "registers"))
    texts = (
        documents.select(_row_key(), "text")
        .join(near.lookup(wanted.select("identity")), "identity", "left_semi")
        .dropDuplicates(["identity"])
    )
    return checkpoint(wanted.join(texts, "identity").drop("identity"))


def _find_component_roots(
    near: _Neighbourhoods,
    contents: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Each linked ``node`` with the ``root`` of its component."""
    search = partial(_search, contents, similarity, block_shingles)
    roots = find_component_roots(
        search(_tiles_within_blocks(near.members, near.divided), near.load)
    )
    if not near.divided_load:
        return roots

    crowded = near.members.join(near.divided, "anchor")
    texts = contents.join(near.lookup(crowded.select("node")), "node", "left_semi")
    private = count_private_shingles(texts, similarity.shingle_words, near.divided_load)
    linkable = _prune_candidates(crowded, private, similarity.threshold)
    labelled = checkpoint(_with_component(linkable, near.lookup(roots)))
    tiles, load = _tiles_between_blocks(labelled, block_shingles)
    if not load:
        return roots
    links = checkpoint(search(tiles, load))
    return roots if links.isEmpty() else find_component_roots(roots.union(links))


def _assign_component_ids(
    nodes: DataFrame, roots: DataFrame, near: _Neighbourhoods
) -> DataFrame:
    """Each node's ``digest``, with the least id in its component as ``component_id``."""
    ids = nodes.select("node", "digest", "identity.doc_id")
    labelled = _with_component(ids, near.lookup(roots))
    # Where this is too large to broadcast, the checkpoint lets a large component's join be split.
    names = checkpoint(
        labelled.groupBy("component")
        .agg(F.min("doc_id").alias("least_id"), F.count("*").alias("nodes"))
        .filter(F.col("nodes") > 1)
    )
    named = labelled.join(near.lookup(names), "component", "left")
    return named.select(
        "digest", F.coalesce("least_id", "doc_id").alias("component_id")
    )


def _prune_candidates(
    members: DataFrame, private: DataFrame, threshold: float
) -> DataFrame:
    """The members that would reach the threshold if their smallest neighbour had all they share."""
    most_shared = F.col("n_shingles") - null_to_zero("private")
    least_union = null_to_zero("private") + F.greatest(most_shared, "least_shingles")
    return (
        members.join(private, "node", "left")
        .filter(most_shared >= F.floor(least_union * threshold))
        .select("anchor", "node", "load")
    )


def _tiles_within_blocks(members: DataFrame, divided: DataFrame) -> DataFrame:
    """One tile per block, each with the anchor added."""
    blocks = F.when(
        F.col("node") == F.col("anchor"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    block = F.explode(blocks.otherwise(F.array(spread(F.col("blocks"), "node"))))
    sized = members.join(divided, "anchor", "left").fillna({"blocks": 1})
    placed = sized.withColumn("block", block)
    return _assign_tiles(
        placed.withColumns({"component": F.col("node"), "partner": F.col("block")})
    )


def _tiles_between_blocks(
    members: DataFrame, block_shingles: int
) -> tuple[DataFrame, int]:
    """The tiles that pair all outside a neighbourhood's core with its members, and their load."""
    core = F.col("core_blocks")
    rest = F.col("rest_blocks")
    core_load = F.col("core_load")
    rest_load = F.col("rest_load")
    shapes = checkpoint(
        members.groupBy("anchor", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("anchor")
        .agg(
            F.max_by("component", "load").alias("core"),
            F.max("load").alias("core_load"),
            (F.sum("load") - F.max("load")).alias("rest_load"),
        )
        .filter(rest_load > 0)
        .withColumn("core_blocks", _block_count(core_load, block_shingles))
        .withColumn("rest_blocks", _block_count(rest_load, block_shingles))
    )
    tile_load = F.sum(core_load * rest + rest_load * (rest + core))
    count, load = shapes.agg(F.count("*"), null_to_zero(tile_load)).first()

    in_core = F.col("component") == F.col("core")
    block = F.when(in_core, rest + spread(core, "node")).otherwise(spread(rest, "node"))
    partners = F.sequence(F.lit(0), F.when(in_core, rest).otherwise(rest + core) - 1)
    placed = members.join(broadcast_if_few(shapes, count), "anchor").withColumn(
        "block", block
    )
    return _assign_tiles(placed.withColumn("partner", F.explode(partners))), load


def _assign_tiles(placed: DataFrame) -> DataFrame:
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    tiles = placed.withColumns({"low": low, "high": high})
    return tiles.select(*_TILE_KEYS, "block", "node", "component")


def _block_count(load: Column, block_shingles: int) -> Column:
    return F.ceil(load / block_shingles).cast("int")


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    component = F.coalesce("root", "node").alias("component")
    return nodes.join(roots, "node", "left").select(*nodes.columns, component)


def _search(
    contents: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    tiles: DataFrame,
    load: int,
) -> DataFrame:
    # Near copies compress so well that tasks sized by their bytes would be far too long.
    tasks = load // (_BLOCKS_PER_TASK * block_shingles) + 1
    return (
        tiles.join(contents, "node")
        .repartition(tasks, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: _find_spanning_edges(tile, similarity), "node long, root long"
        )
    )


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Links that connect all components of a tile between which there is a similar pair."""
    registers = (
        flatten_bytes(tile["registers"].combine_chunks())[0]
        .view(REGISTER)
        .reshape(-1, BUCKETS)
    )
    codes = band_codes(registers, similarity.band_width)
    sizes = tile["n_shingles"].to_numpy()
    blocks = tile["block"].to_numpy()
    one_block = tile["low"][0] == tile["high"][0]
    before = tile["component"].to_numpy()
    components = before.copy()
    full_sets = cache(
        lambda: ShingleSets(tile["text"].combine_chunks(), similarity.shingle_words)
    )
    threshold = similarity.threshold
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()

    for row in range(1, len(tile)):
        apart = (components[:row] != components[row]) & (
            one_block | (blocks[:row] != blocks[row])
        )
        others = np.flatnonzero(apart)
        others = others[(codes[others] == codes[row]).any(axis=1)]
        if not len(others):
            continue
        estimates, used = estimate_jaccard(
            registers[row], sizes[row], registers[others], sizes[others]
        )
        margin = (
            _PREFILTER_STD_ERRORS * np.sqrt(threshold * (1 - threshold) / used)
            + 1 / used
        )
        likely = estimates >= threshold - margin
        # The likeliest goes first and alone, since one link settles its whole component.
        waiting = others[likely][np.argsort(-estimates[likely])]
        at_once = 1
        while len(waiting):
            tried = waiting[:at_once]
            waiting = waiting[at_once:]
            at_once = 32 * at_once
            shared, union = full_sets().overlaps(row, tried)
            for other in tried[shared * denominator >= union * numerator].tolist():
                low, high = sorted(components[[row, other]])
                components[components == high] = low
            waiting = waiting[components[waiting] != components[row]]
    moved = components != before
    return pa.table({"node": before[moved], "root": components[moved]})

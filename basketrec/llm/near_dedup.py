"""Near-duplicate detection: connected components of documents with similar word shingle sets.

1. All documents with identical shingle sets are collapsed into one *node*.
2. Each node's SetSketch registers are split into LSH bands. The node with the most collisions in
   each bucket is its *leader*, and all nodes with the same leader form a candidate group (*star*).
3. Stars are partitioned into *cells* of bounded size. Within a cell, pairs that share a band are
   filtered by a likelihood estimate and then verified on their full sets. Already connected pairs
   are skipped, and each cell emits only a spanning forest.
4. A star that spans several cells may have edges between them. Members outside its largest
   component (*outliers*) are compared with all other members in a second pass, unless their unique
   shingles rule out a match.

No candidate is dropped and no pair list is shuffled. False negatives come only from banding and
estimation, each bounded by the probability ``max_miss``, and every edge is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from basketrec.llm.arrays import RaggedArray, mix64, sizes_to_offsets
from basketrec.llm.frames import document_key, store, materialize_result
from basketrec.llm.set_sketch import (
    NUM_REGISTERS,
    JointEstimate,
    band_width,
    build_sketches,
)
from basketrec.llm.texts import (
    LOWER_WHITESPACE_TABLE,
    iter_batch_chunks,
    hash_shingles,
    split_words,
    make_text_udf,
)
from basketrec.operators.graph import connected_components
from basketrec.operators.groups import skewed_join, top_k_per_group

MAX_CELL_NODES = 128
MAX_CELL_BYTES = 4 << 20
# Number of bins that divide the range of unique-shingle ratios a matching pair can have.
_LEVELS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words``
    consecutive words, or the whole text if it is shorter. Shingles are compared by 64-bit hash.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_miss: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1 and 0 < self.threshold < 1 and 0 < self.max_miss < 1
        ):
            raise ValueError(
                "shingle_words must be positive; threshold and max_miss in (0, 1)"
            )

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Return the distinct shingle hashes of each text."""
        return hash_shingles(
            split_words(texts, LOWER_WHITESPACE_TABLE).hashes(), self.shingle_words
        ).tally()[0]

    def bands(self) -> tuple[int, int]:
        """Return the number of LSH bands and the number of registers per band."""
        width = band_width(self.threshold, self.max_miss)
        return NUM_REGISTERS // width, width


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_nodes: int = MAX_CELL_NODES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the lowest id in the row's connected component, and ``kept`` is true if it
    equals the row's id. Null texts and texts without words have no shingles and no matches. Rows
    with null or duplicate ids are each matched on their own text; ``component_id`` is null only if
    every id in the group is null. Other columns are ignored. Empty input returns an empty result.
    """
    labels = materialize_result(lambda: _assign_groups(docs, similarity, cell_nodes))
    return labels.select(
        "document.doc_id",
        "n_shingles",
        col("survivor.doc_id").alias("component_id"),
        expr("document.doc_id <=> survivor.doc_id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_nodes: int = MAX_CELL_NODES,
) -> DataFrame:
    """Keep exactly one lowest-id row, unchanged, per group from :func:`find_near_duplicate_groups`.

    Rows with the same id and text count as one document, even if the text has no words.
    """
    labels = materialize_result(lambda: _assign_groups(docs, similarity, cell_nodes))
    duplicate_keys = store(
        labels.where("document != survivor").select("document").distinct()
    )
    rows = docs.select(struct("*").alias("row"), document_key().alias("document"))
    tiebreaker = col("row").withField("text", lit("")).cast("string")
    distinct_docs = top_k_per_group(rows, ["document"], [tiebreaker], 1)
    return distinct_docs.join(duplicate_keys, "document", "left_anti").select("row.*")


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, cell_nodes: int
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and group's lowest key (``survivor``)."""
    sketch_schema = "n_shingles long, digest binary, registers binary"
    sketch_columns = inline(
        array(make_text_udf(partial(_sketch_texts, similarity), sketch_schema)("text"))
    )
    load = greatest(lit(1 / cell_nodes), octet_length("text") / MAX_CELL_BYTES)
    sketches = store(
        docs.select(
            document_key().alias("document"), load.alias("load"), sketch_columns
        )
    )
    nodes = store(
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(struct("document", "load", "n_shingles", "registers")).alias("first")
        )
        .select(monotonically_increasing_id().alias("node"), "digest", "first.*")
    )

    members = store(
        _find_components(docs, nodes, similarity).join(nodes.drop("registers"), "node")
    )
    component_min_keys = members.groupBy("component").agg(
        F.min("document").alias("smallest")
    )
    digest_min_keys = skewed_join(members, component_min_keys, ["component"]).select(
        "digest", "smallest"
    )
    canonical_keys = nodes.join(digest_min_keys, "digest", "left").selectExpr(
        "digest", "coalesce(smallest, document) AS first"
    )
    return skewed_join(sketches, canonical_keys, ["digest"], "left").selectExpr(
        "document", "n_shingles", "coalesce(first, document) AS survivor"
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for nodes that share an LSH bucket with another node."""
    stars = _build_candidate_stars(nodes, similarity)
    candidate_nodes = store(
        nodes.join(stars.select("node"), "node", "left_semi").drop("digest")
    )
    texts = docs.select(document_key().alias("document"), "text")
    candidates = store(
        skewed_join(texts, candidate_nodes, ["document"]).dropDuplicates(["node"])
    )

    # Replicate the leader to every cell of its star to connect most of a large group in one pass.
    hashed_cell = array(pmod(xxhash64("node"), "n_cells"))
    all_cells = sequence(lit(0), col("n_cells") - 1)
    cell = explode(when(expr("node = leader"), all_cells).otherwise(hashed_cell)).alias(
        "cell"
    )
    cell_assignments = stars.select(
        "leader", cell, "node", expr("node AS component"), expr("0 AS tile")
    )
    roots = _connect(cell_assignments, candidates, similarity)
    components = _relabel_components(
        candidate_nodes.selectExpr("node", "node AS component"), roots
    )

    unresolved_stars = _find_unresolved_stars(stars, components)
    if unresolved_stars.isEmpty():
        return components
    cell_assignments = _assign_outlier_cells(unresolved_stars, candidates, similarity)
    return _relabel_components(
        components, _connect(cell_assignments, candidates, similarity)
    )


def _build_candidate_stars(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(leader, node, n_cells)``. Any two nodes that share an LSH bucket share a star."""
    n_bands, width = similarity.bands()
    buckets = [
        xxhash64(lit(band), substring("registers", 2 * width * band + 1, 2 * width))
        for band in range(n_bands)
    ]
    node_buckets = nodes.select("node", explode(array(*buckets)).alias("bucket"))
    bucket_sizes = store(node_buckets.groupBy("bucket").count().where("count > 1"))
    # The original of a set of copies has the most collisions, so it leads all of its buckets.
    n_collisions = F.sum("count").over(Window.partitionBy("node"))
    collisions = store(
        skewed_join(node_buckets, bucket_sizes, ["bucket"]).withColumn(
            "count", n_collisions
        )
    )
    leaders = collisions.groupBy("bucket").agg(
        expr("max(struct(count, node)).node AS leader")
    )
    members = (
        skewed_join(collisions, leaders, ["bucket"]).select("leader", "node").distinct()
    )
    members = store(members.join(nodes.select("node", "load"), "node"))
    cell_counts = members.groupBy("leader").agg(ceil(F.sum("load")).alias("n_cells"))
    return skewed_join(members, cell_counts, ["leader"])


def _find_unresolved_stars(stars: DataFrame, components: DataFrame) -> DataFrame:
    """Return the non-leader members of stars that span multiple cells and components.

    ``is_stray`` flags outliers: members outside the star's largest component.
    """
    multi_cell_members = store(
        stars.where("n_cells > 1 AND node != leader").join(components, "node")
    )
    if multi_cell_members.isEmpty():
        return multi_cell_members
    largest_components = (
        multi_cell_members.groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(
            expr("max(struct(count, component)).component AS core"),
            count("*").alias("parts"),
        )
        .where("parts > 1")
    )
    unresolved_members = skewed_join(multi_cell_members, largest_components, ["leader"])
    return store(unresolved_members.withColumn("is_stray", expr("component != core")))


def _assign_outlier_cells(
    unresolved_stars: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign cells so each outlier is compared with every member of its star that it could match.

    Let ``v`` be a node's ratio of unique to shared shingles among the nodes in
    ``unresolved_stars``. A match requires ``v + v' <= 1 / threshold - 1``. This bound prunes the
    many texts that share only a passage, without comparing them.
    """
    texts = candidates.join(
        unresolved_stars.select("node"), "node", "left_semi"
    ).select("node", "text")
    unique_shingle_counts = (
        texts.mapInArrow(
            partial(_count_shingle_frequencies, similarity),
            "shingle long, node long, n long",
        )
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"), F.min("node").alias("node"))
        .where("n = 1")
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    bin_width = (1 / similarity.threshold - 1) / _LEVELS * (1 + 1e-9)
    members = store(
        unresolved_stars.join(candidates.select("node", "n_shingles"), "node")
        .join(unique_shingle_counts, "node", "left")
        .fillna({"private": 0})
        .withColumn(
            "level",
            floor(expr("try_divide(private, n_shingles - private)") / bin_width),
        )
        .where(col("level") <= _LEVELS)
        .select(
            "leader",
            "node",
            "component",
            "load",
            struct("is_stray", "level").alias("kind"),
        )
    )

    tile_counts = (
        members.groupBy("leader", "kind")
        .agg(ceil(F.sum("load")).alias("n_tiles"))
        .groupBy("leader")
        .agg(map_from_entries(collect_list(struct("kind", "n_tiles"))).alias("tiles"))
    )
    return (
        skewed_join(members, tile_counts, ["leader"])
        .withColumn(
            "tile", expr("struct(kind, pmod(xxhash64(node), tiles[kind]) AS part)")
        )
        .select("*", explode("tiles").alias("other", "n_tiles"))
        .where(
            f"(kind.is_stray OR other.is_stray) AND kind.level + other.level <= {_LEVELS}"
        )
        .withColumn("part", explode(sequence(lit(0), col("n_tiles") - 1)))
        .withColumn(
            "cell", expr("sort_array(array(tile, struct(other AS kind, part)))")
        )
        .withColumns({"tile": expr("int(tile = cell[0])"), "cell": xxhash64("cell")})
        .select("leader", "cell", "node", "component", "tile")
    )


def _connect(
    seats: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(component, root)`` for components merged by matches within a cell.

    ``seats`` holds the node-to-cell assignments.
    """

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        return _spanning_forest(cell, similarity, bands)

    bands = similarity.bands()
    cells = seats.join(candidates.select("node", "registers", "text"), "node")
    # Cell sizes vary by 100x. Range partitioning balances this skew; hash partitioning would not.
    cells = cells.repartitionByRange("leader", "cell")
    edges = cells.groupBy("leader", "cell").applyInArrow(
        find_cell_edges, "item_id long, rec_id long"
    )
    return connected_components(store(edges.distinct())).toDF("component", "root")


def _relabel_components(components: DataFrame, roots: DataFrame) -> DataFrame:
    joined = skewed_join(components, roots, ["component"], "left")
    return joined.selectExpr("node", "coalesce(root, component) AS component")


def _sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> dict:
    sets = similarity.sets(texts)
    digests = np.stack(
        [sets.reduce(), RaggedArray(mix64(sets.values), sets.offsets).reduce()], axis=1
    )
    return {
        "n_shingles": sets.sizes,
        "digest": RaggedArray.from_matrix(digests).to_binary(),
        "registers": RaggedArray.from_matrix(build_sketches(sets)).to_binary(),
    }


def _count_shingle_frequencies(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle per chunk, with its node count and one node that contains it."""
    for chunk in iter_batch_chunks(batches, MAX_CELL_BYTES):
        sets = similarity.sets(chunk["text"])
        shingles, first_idx, counts = np.unique(
            sets.values, return_index=True, return_counts=True
        )
        node_ids = chunk["node"].take(sets.owners()[first_idx])
        yield pa.record_batch(
            {"shingle": shingles.view(np.int64), "node": node_ids, "n": counts}
        )


def _spanning_forest(
    cell: pa.Table, similarity: SimilarityConfig, bands: tuple[int, int]
) -> pa.Table:
    """Return edges linking each merged component in a cell to the lowest component id it reaches.

    If the cell has two tiles, only cross-tile pairs are compared.
    """
    initial_labels = cell["component"].to_numpy()
    tiles = cell["tile"].to_numpy()
    registers = RaggedArray.from_binary(cell["registers"], np.uint16).values.reshape(
        len(cell), -1
    )
    banded = registers[:, : bands[0] * bands[1]].reshape(len(cell), *bands)
    shingle_hashes = similarity.sets(cell["text"])
    sets = RaggedArray(
        pc.dictionary_encode(shingle_hashes.values).indices.to_numpy(),
        shingle_hashes.offsets,
    )
    sizes = sets.sizes
    labels = initial_labels.copy()
    is_single_tile = tiles.min() == tiles.max()

    for i in range(1, len(cell)):
        is_candidate = (labels[:i] != labels[i]) & (
            is_single_tile | (tiles[:i] != tiles[i])
        )
        candidates = np.flatnonzero(is_candidate)
        candidates = candidates[
            (banded[candidates] == banded[i]).all(axis=2).any(axis=1)
        ]
        if not len(candidates):
            continue
        estimate = JointEstimate(
            registers[i], sizes[i], registers[candidates], sizes[candidates]
        )
        candidates = candidates[
            estimate.may_reach(similarity.threshold, similarity.max_miss)
        ]
        matches = candidates[_jaccard(sets, i, candidates) >= similarity.threshold]
        labels_to_merge = labels[np.append(matches, i)]
        labels[(labels[:, None] == labels_to_merge).any(axis=1)] = labels_to_merge.min()

    is_relabelled = labels != initial_labels
    return pa.table(
        {"item_id": labels[is_relabelled], "rec_id": initial_labels[is_relabelled]}
    )


def _jaccard(
    sets: RaggedArray, query_index: int, candidate_indices: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity between the query set and each candidate set.

    Set elements must be small integers because they index a lookup table.
    """
    query_set = sets[query_index]
    sizes = sets.sizes[candidate_indices]
    candidate_values = np.concatenate(
        [query_set[:0], *(sets[i] for i in candidate_indices)]
    )
    in_query = np.zeros(query_set.max() + 2, bool)
    in_query[query_set] = True
    intersection_sizes = RaggedArray(
        in_query.take(candidate_values, mode="clip"), sizes_to_offsets(sizes)
    ).reduce()
    return intersection_sizes / (len(query_set) + sizes - intersection_sizes)

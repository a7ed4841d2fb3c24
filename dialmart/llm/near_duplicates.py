"""Near-duplicate document clustering with DartMinHash LSH banding and exact verification.

Identical texts are deduplicated into one node. Nodes whose signatures match on a whole band share
an LSH bucket and become candidates. To avoid enumerating all pairs in a bucket, there are two stages:

1. Each candidate is assigned an anchor: the most central node in its buckets. Candidates with the
   same anchor are split into bounded-size blocks, and each block is compared exactly, anchor included.
   This resolves a cluster of duplicates of any size with work linear in that size.
2. A bucket may still contain unconnected nodes from different blocks. Two of them can match only
   if they share one of their rarest shingles (see `prefix_filter`), which splits the bucket into
   small groups with no false negatives. Within a group, signatures are compared tile by tile,
   and likely matches are grouped for exact verification.

Each comparison emits a spanning forest. The duplicate classes are the connected components of their union.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from dialmart.llm.arrays import matrix_to_binary, binary_to_matrix
from dialmart.llm.corpus import pack_rows, text_digest, text_or_empty
from dialmart.llm.dart_minhash import (
    WeightedSets,
    compute_signatures,
    pairwise_weighted_jaccard,
    weighted_shingles,
)
from dialmart.llm.prefix_filter import explode_prefix_shingles
from dialmart.llm.workers import make_text_block_udf
from dialmart.operators.graphs import connected_components
from dialmart.operators.joins import skew_join
from dialmart.session import materialize, materialize_result

# Each signature coordinate is stored in two bytes. Hash collisions only add candidates.
_COORDINATE_DTYPE = np.dtype(np.uint16)

# Skip verifying a pair whose signature agreement is over this many standard deviations below the threshold.
_DOUBT = 5

# Bytes of text per block slot; a longer text counts as multiple slots.
_PLACE_BYTES = 4096

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two texts are near-duplicates.

    Attributes:
        threshold: minimum weighted Jaccard similarity of their shingles.
        shingle_words: words per shingle. Words are split on ASCII whitespace, and case is ignored.
        count_power: a shingle's weight is its count in the text raised to this power; 0 compares unweighted sets.
        bands, band_rows: number of LSH bands and rows per band. A pair with similarity s shares no bucket
            with probability (1 - s ** band_rows) ** bands: 2 in 100,000 at the default threshold.
        block_texts: approximate number of texts a task compares at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    count_power: float = 1.0
    bands: int = 36
    band_rows: int = 6
    block_texts: int = 256

    @property
    def coordinates(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    def shingles(self, texts: pa.Array) -> WeightedSets:
        """Return the weighted shingles of each text."""
        return weighted_shingles(texts, self.shingle_words, self.count_power)


def find_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `class_size` (the class's row count) for each row of `docs`.

    A class is a connected component of the similarity graph, identified by its minimum `doc_id`.

    Null text is treated as empty, and all texts with no words form one class. A text shorter than
    a shingle matches only texts with the same words; long texts are not truncated. Rows are keyed
    by text, so null and duplicate ids are safe; a class with only null ids has a null `class_id`.
    Other columns are ignored, and empty input produces empty output.
    """
    classes = _classes_by_digest(docs, likeness).drop("first_digest")
    return skew_join(docs.select("doc_id", text_digest()), classes, "digest").drop(
        "digest"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the lowest `doc_id` (nulls last) in each class from `find_duplicate_classes`."""
    is_canonical = col("digest") == col("first_digest")
    canonical = materialize_result(
        lambda: _classes_by_digest(docs, likeness).filter(is_canonical).select("digest")
    )
    return (
        _drop_exact_duplicates(docs).join(canonical, "digest", "semi").select("row.*")
    )


def _drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the first `row` per `digest`. Each task shuffles only its first copy, and a join can reuse that shuffle."""
    by_id = Window.partitionBy("digest").orderBy(
        asc_nulls_last("doc_id"), xxhash64(col("row").cast("string"))
    )
    ranked = pack_rows(docs, "doc_id", text_digest()).withColumn(
        "copy", row_number().over(by_id)
    )
    return ranked.filter(col("copy") == 1).select("digest", "row")


def _classes_by_digest(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Map each distinct `digest` to its `class_id`, `class_size` and canonical document's digest, `first_digest`."""
    nodes = materialize(_build_sketches(docs, likeness))
    components = connected_components(_find_similarity_edges(docs, nodes, likeness))
    labelled = nodes.select("node", "digest", "doc_id", "copies").join(
        components, "node", "left"
    )
    labelled = materialize(labelled.withColumn("root", coalesce("root", "node")))
    first_doc = F.min(struct(col("doc_id").isNull(), "doc_id", "digest"))
    classes = labelled.groupBy("root").agg(
        first_doc.doc_id.alias("class_id"),
        F.sum("copies").alias("class_size"),
        first_doc.digest.alias("first_digest"),
    )
    return skew_join(labelled.select("root", "digest"), classes, "root").drop("root")


def _build_sketches(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build one `node` per distinct text, with its `digest`, minimum `doc_id`, `copies`, `bytes` and `signature`."""
    sig_udf = make_text_block_udf(
        docs.sparkSession,
        partial(_compute_binary_signatures, likeness=likeness),
        "binary",
    )
    sketches = docs.select(
        "doc_id",
        text_digest(),
        octet_length(text_or_empty()).alias("bytes"),
        sig_udf(text_or_empty()).alias("signature"),
    )
    texts = sketches.groupBy("digest", "bytes", "signature")
    texts = texts.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    return texts.withColumn("node", monotonically_increasing_id())


def _find_similarity_edges(
    docs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return (`node`, `root`) edges with the same connected components as the verified matches."""
    members = materialize(_bucket_members(nodes, likeness))
    texts = _drop_exact_duplicates(
        docs.select("doc_id", text_or_empty().alias("text"))
    ).select("digest", "row.text")
    candidates = materialize(texts.join(_blocks(members, nodes, likeness), "digest"))
    to_compare = candidates.select("node", "block", "centrality", "text")

    anchor_blocks = candidates.groupBy(col("anchor").alias("node")).agg(
        collect_set("block").alias("meetings")
    )
    anchors = to_compare.join(anchor_blocks, "node").select(
        *to_compare.columns, explode("meetings").alias("meeting")
    )
    non_anchors = candidates.filter(col("node") != col("anchor")).select(
        *to_compare.columns, "block"
    )
    block_edges = materialize(_verify(anchors.union(non_anchors), likeness))

    unresolved = materialize(_unresolved_candidates(candidates, members, block_edges))
    tiles = _assign_tile_pairs(
        materialize(
            explode_prefix_shingles(unresolved, likeness.shingles, likeness.threshold)
        ),
        likeness,
    )
    tiles = tiles.join(candidates.select("node", "signature"), "node").groupBy(
        "shingle", "tiles"
    )
    groups = tiles.applyInArrow(
        lambda tile: _assign_comparison_groups(tile, likeness),
        "meeting bigint, node bigint",
    )
    with_groups = to_compare.join(
        groups.groupBy("node").agg(collect_set("meeting").alias("meetings")), "node"
    )
    cross_block_texts = with_groups.select(
        *to_compare.columns, explode("meetings").alias("meeting")
    )
    return block_edges.union(_verify(cross_block_texts, likeness)).select(
        "node", "root"
    )


def _bucket_members(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """List each `node` of each non-singleton `bucket`, with its `centrality`: the total size of its shared buckets."""
    band_bytes = likeness.band_rows * _COORDINATE_DTYPE.itemsize
    bands = nodes.select(
        "*", explode(sequence(lit(0), lit(likeness.bands - 1))).alias("band")
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    members = bands.select(bucket.alias("bucket"), "node")
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return skew_join(
        members, shared_buckets.hint("shuffle_hash"), "bucket", "inner"
    ).select("bucket", "node", centrality)


def _blocks(
    members: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the candidate `nodes`, each with its `centrality`, `anchor` and `block`."""
    leaders = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("leader")
    )
    anchored = skew_join(members, leaders, "bucket").groupBy("node")
    anchored = anchored.agg(
        F.max("centrality").alias("centrality"), F.max("leader").node.alias("anchor")
    )
    anchored = materialize(anchored.join(nodes, "node"))
    num_slots = F.sum(greatest(col("bytes") / _PLACE_BYTES, lit(1.0)))
    block_counts = anchored.groupBy("anchor").agg(
        ceil(num_slots / likeness.block_texts).alias("blocks")
    )
    block = xxhash64("anchor", pmod(xxhash64("node"), col("blocks"))).alias("block")
    return skew_join(anchored, block_counts, "anchor").select(
        "digest", "node", "signature", "centrality", "anchor", block
    )


def _unresolved_candidates(
    candidates: DataFrame, members: DataFrame, forests: DataFrame
) -> DataFrame:
    """Return candidates in buckets that span both multiple blocks and multiple known components (`part`)."""
    component = F.max(struct("root_centrality", "root")).root.alias("part")
    assignments = forests.groupBy("node").agg(F.max("block").alias("block"), component)
    buckets = members.join(assignments, "node").groupBy("bucket")
    is_unresolved = (F.min("block") != F.max("block")) & (
        F.min("part") != F.max("part")
    )
    unresolved = skew_join(
        members,
        buckets.agg(is_unresolved.alias("is_open")).filter("is_open"),
        "bucket",
        "semi",
    )
    return (
        candidates.select("node", "text")
        .join(assignments, "node")
        .join(unresolved, "node", "semi")
    )


def _assign_tile_pairs(postings: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Replicate the postings of each shingle that spans components, once per pair of `tiles` they belong to.

    A shingle's largest component gets the negative tile ids, which need not be compared with each other.
    """
    component_sizes = postings.groupBy("shingle", "part").count()
    tile_counts = component_sizes.groupBy("shingle").agg(
        F.max(struct("count", "part")).part.alias("largest"),
        ceil(F.max("count") / likeness.block_texts).alias("inner"),
        ceil((F.sum("count") - F.max("count")) / likeness.block_texts).alias("outer"),
    )
    in_largest = col("part") == col("largest")
    salt = xxhash64("node")
    tile_id = when(in_largest, -1 - pmod(salt, col("inner"))).otherwise(
        pmod(salt, col("outer"))
    )
    other_tile_ids = sequence(
        when(in_largest, 0).otherwise(-col("inner")), col("outer") - 1
    )
    unresolved = skew_join(
        postings, tile_counts.filter(col("outer") > 0), "shingle", "inner"
    )
    paired = unresolved.withColumn("other", explode(other_tile_ids)).filter(
        col("other") != tile_id
    )
    tile_pair = sort_array(array(tile_id, "other")).alias("tiles")
    return paired.select("shingle", tile_pair, "node", "block", "part", "size", "reach")


def _verify(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    schema = "node bigint, block bigint, root bigint, root_centrality bigint"
    return texts.groupBy("meeting").applyInArrow(
        lambda meeting: _spanning_forest(meeting, likeness), schema
    )


def _compute_binary_signatures(texts: pa.Array, likeness: SimilarityConfig) -> pa.Array:
    return matrix_to_binary(
        compute_signatures(likeness.shingles(texts), likeness.coordinates).astype(
            _COORDINATE_DTYPE
        )
    )


def _spanning_forest(meeting: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Compare a group's texts exactly and map each node to the most central node in its connected component."""
    nodes = meeting.sort_by([("centrality", "descending"), ("node", "descending")])
    sets = likeness.shingles(nodes["text"].combine_chunks())
    adjacency = (
        pairwise_weighted_jaccard(sets) >= likeness.threshold - _ROUNDING_TOLERANCE
    ) | np.eye(len(nodes), dtype=bool)
    roots = np.arange(len(nodes))
    while not np.array_equal(
        roots, min_roots := np.where(adjacency, roots, len(nodes)).min(axis=1)
    ):
        roots = min_roots[min_roots]
    columns = [
        *nodes.select(["node", "block"]),
        *nodes.select(["node", "centrality"]).take(roots),
    ]
    return pa.table(columns, ["node", "block", "root", "root_centrality"])


def _assign_comparison_groups(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Assign each node to one comparison group (`meeting`) for every other block that contains a likely match."""
    nodes, blocks, components, sizes, max_sizes = map(
        np.asarray, tile.select(["node", "block", "part", "size", "reach"])
    )
    signatures = binary_to_matrix(
        tile["signature"].combine_chunks(), _COORDINATE_DTYPE, likeness.coordinates
    )
    expected_matches = likeness.threshold * likeness.coordinates
    min_matches = expected_matches - _DOUBT * math.sqrt(
        expected_matches * (1 - likeness.threshold)
    )
    size_ok = sizes[:, None] <= max_sizes
    is_candidate = np.triu(
        (blocks[:, None] != blocks)
        & (components[:, None] != components)
        & size_ok
        & size_ok.T
    )
    for signature, row_mask in zip(signatures, is_candidate):
        row_mask[row_mask] = (
            np.count_nonzero(signatures[row_mask] == signature, axis=1) >= min_matches
        )
    left, right = np.nonzero(is_candidate | is_candidate.T)
    groups = pa.table({"meeting": blocks[left] ^ blocks[right], "node": nodes[left]})
    return groups.group_by(groups.column_names, use_threads=False).aggregate([])

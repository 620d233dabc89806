"""Near-duplicate detection using an exact Jaccard join on word shingles and connected components.

Signatures assign documents to candidate groups so that any two similar documents share a group;
most documents belong to none. Groups are split into blocks, each with an inverted index, and
T-occurrence search finds the similar pairs. Identical shingle sets are deduplicated first.

Connected components do not need every edge in a large cluster of near duplicates. A first pass
compares small blocks with their group's most typical member, and a second pass queries all blocks
using only the members outside the group's dominant component. Before the second pass, hot groups
are regrouped by their rarest shingles, which prunes most similar texts that miss the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    nullif,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadcube.llm.arrays import (
    changes,
    list_array,
    lengths_to_parent_indices,
    concat_ranges,
)
from loadcube.llm.census import (
    ROW_BYTES,
    ChunkKeys,
    group_by_modulo,
    estimate_num_partitions,
    aggregate_key_counts,
)
from loadcube.llm.divide_skip import InvertedIndex
from loadcube.llm.documents import (
    KEY,
    NULL_ID,
    distinct_texts,
    explode_copies,
    key_columns,
    exclude_documents,
)
from loadcube.llm.shingles import part_signatures, set_hashes, shingle_sets
from loadcube.operators.frames import sum_by
from loadcube.operators.graph import connected_components
from loadcube.operators.joins import join_salted
from loadcube.workspace import stage

CHUNK_BYTES = 3 << 20
HOT_GROUP_CHUNK_BYTES = SHARD_BYTES = 1 << 20
FIRST_BLOCK_SETS = 16
SET_KEY = ["id", "set_hash"]
SIGNATURE_SCHEMA = (
    "id long, text_hash long, doc_id long, copies long, n_shingles long, set_hash long, "
    "popularity double, groups array<long>, text string"
)
PREFIX_SCHEMA = "id long, set_hash long, group long, size long, reach long"
LINK_SCHEMA = pa.schema(
    {"high": pa.int64(), "low": pa.int64(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class Similarity:
    """Match criteria: the number of words per shingle and the minimum Jaccard similarity."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "need at least one word per shingle and a threshold in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


DEFAULT_SIMILARITY = Similarity()


class JaccardJoin:
    """A Jaccard similarity self-join of documents. The constructor counts signatures eagerly.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is
    treated as a single shingle. Null texts and texts without words match nothing, not even their
    exact duplicates. Rows with the same id are one graph node, so they share a component.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = DEFAULT_SIMILARITY,
        block_bytes: int = 1 << 20,
    ):
        self._docs = docs
        self._similarity = similarity
        self._block_bytes = block_bytes
        texts = distinct_texts(docs).withColumn("doc_id", col("doc_id").cast("long"))
        signatures = aggregate_key_counts(
            texts, partial(_signature_keys, similarity), SIGNATURE_SCHEMA, CHUNK_BYTES
        )
        self._rows = stage(signatures).withColumn("home", get("groups", 0))
        candidates = self._rows.where(F.size("groups") > 0)
        self._sets = stage(
            candidates.groupBy("home", "set_hash").agg(
                F.min("id").alias("id"),
                F.sum("copies").alias("copies"),
                F.max(octet_length("text") + ROW_BYTES).alias("bytes"),
                *[
                    F.first(name).alias(name)
                    for name in ("popularity", "groups", "text")
                ],
            )
        )
        representatives = self._sets.select("home", "set_hash", col("id").alias("low"))
        members = candidates.select("home", "set_hash", col("id").alias("high"))
        with_representative = join_salted(
            members, representatives, ["home", "set_hash"]
        )
        self._copies = stage(with_representative.select("high", "low"))

    def classes(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's min id)."""
        component_id = coalesce("least", "doc_id").alias("component_id")
        return explode_copies(self._classed()).select(
            "doc_id", "n_shingles", component_id
        )

    def survivors(self) -> DataFrame:
        """Drop near duplicates, keeping one row with the minimum id from each component."""
        matched = self._classed().where(
            "n_shingles > 0 and (least is not null or copies > 1)"
        )
        duplicates = stage(matched.select(*KEY, "least"))
        unique = exclude_documents(self._docs, duplicates)
        repeated = duplicates.where("least is null")
        if repeated.isEmpty():
            return unique
        keyed_rows = self._docs.select(*key_columns(), struct("*").alias("row"))
        deduped = join_salted(
            keyed_rows, repeated.select(*KEY), KEY, "semi"
        ).dropDuplicates(KEY)
        return unique.union(deduped.select("row.*"))

    def membership(self) -> DataFrame:
        """Map each duplicate `doc_id` to its `representative`, the min id with the same shingles."""
        duplicates = self._copies.where("high != low").distinct()
        doc_id = nullif("high", lit(NULL_ID)).alias("doc_id")
        return duplicates.select(doc_id, col("low").alias("representative"))

    def pairs(self) -> DataFrame:
        """Return similar representative pairs: `doc_id`, the smaller `other_id` and `similarity`.

        Unlike `classes`, the output grows quadratically with the size of a near-duplicate cluster.
        """
        doc_id = nullif("high", lit(NULL_ID)).alias("doc_id")
        return self._all_links().select(
            doc_id, col("low").alias("other_id"), "similarity"
        )

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id` and `n_links`, including duplicates. As costly as `pairs`."""
        pairs = stage(self._all_links())
        edges = (
            pairs.select("high", "low")
            .union(pairs.select("low", "high"))
            .toDF("low", "id")
        )
        with_self_loops = edges.union(self._sets.select("id", "id")).distinct()
        neighbors = join_salted(
            with_self_loops, self._sets.select("id", "copies"), ["id"]
        )
        totals = stage(sum_by(neighbors, ["low"], ["copies"]))
        by_id = join_salted(self._copies, totals, ["low"]).groupBy(
            col("high").alias("id")
        )
        max_counts = by_id.agg(F.max("copies").alias("reached"))
        joined = explode_copies(
            join_salted(self._rows.drop("text"), max_counts, ["id"], "left")
        )
        return joined.select("doc_id", zeroifnull(col("reached") - 1).alias("n_links"))

    def _classed(self) -> DataFrame:
        """Return distinct rows with their component's min id as `least` (null if it is their own)."""
        components = self._stars().toDF("id", "least")
        return join_salted(self._rows.drop("text"), components, ["id"], "left")

    def _all_links(self) -> DataFrame:
        members = self._sets.withColumns(
            {"class": col("id"), "group": explode("groups")}
        )
        return self._search(self._regroup_crowds(members), all_links=True).distinct()

    def _stars(self) -> DataFrame:
        """Map each non-root id to its root, the minimum id in its connected component."""
        home_members = self._sets.withColumns(
            {"class": col("id"), "group": col("home")}
        )
        initial_edges = self._search(home_members, scouting=True).drop("similarity")
        components = connected_components(initial_edges.union(self._copies))
        joined = self._sets.drop("text").join(
            components.toDF("id", "class"), "id", "left"
        )
        labelled = joined.withColumn("class", coalesce("class", "id"))
        members = stage(labelled.withColumn("group", explode("groups")).drop("groups"))
        remaining_edges = self._search(self._regroup_crowds(members)).drop("similarity")
        return connected_components(remaining_edges.union(components))

    def _regroup_crowds(self, members: DataFrame) -> DataFrame:
        """Regroup hot groups (those spanning several blocks) by prefix filtering on rare shingles.

        Two similar sets are grouped under their rarest shared shingle. Any further overlap must
        come later in each set's frequency order, which gives `reach`, an upper bound on the other
        set's size. Both sets must have a `reach` of at least the smaller set's size.
        """
        members = members.select("group", *SET_KEY, "class", "bytes", "popularity")
        hot_groups = stage(
            self._plan_groups(members, False).where("blocks > 1").select("group")
        )
        if hot_groups.isEmpty():
            return members
        hot_members = stage(
            join_salted(members, hot_groups, ["group"], "semi").drop("group").distinct()
        )
        texts = self._sets.select(*SET_KEY, "text").join(hot_members, SET_KEY, "semi")
        key_fn = partial(_shingle_keys, self._similarity)
        prefixes = stage(
            aggregate_key_counts(texts, key_fn, PREFIX_SCHEMA, HOT_GROUP_CHUNK_BYTES)
        )
        smaller_candidates = prefixes.where("reach >= size")
        min_sizes = smaller_candidates.groupBy("group").agg(
            F.min("size").alias("least")
        )
        candidates = join_salted(prefixes, min_sizes, ["group"]).where("reach >= least")
        regrouped = candidates.select(xxhash64("group").alias("group"), *SET_KEY).join(
            hot_members, SET_KEY
        )
        return stage(
            join_salted(members, hot_groups, ["group"], "anti").unionByName(regrouped)
        )

    def _search(
        self, members: DataFrame, scouting: bool = False, all_links: bool = False
    ) -> DataFrame:
        """Find edges between the components in each group.

        Every member is indexed in one block of its group. Query members are replicated to the
        other blocks in batches (`waves`) no larger than a block. The first pass (`scouting`)
        replicates the dominant component; otherwise all the other members are replicated.
        """
        groups = stage(self._plan_groups(members, scouting))
        shuffle_bytes = expr("bytes * waves + travelling * (blocks - 1)")
        num_shards = estimate_num_partitions(groups, shuffle_bytes, SHARD_BYTES)
        planned_members = join_salted(
            members.select("group", "class", *SET_KEY), groups, ["group"]
        )
        block_pairs = _assign_block_pairs(planned_members, scouting)
        with_text = join_salted(
            block_pairs, self._sets.select(*SET_KEY, "text"), SET_KEY
        ).drop(*SET_KEY)
        similarity = self._similarity

        def search_shard(rows: pa.Table) -> pa.Table:
            edges = list(_links_in_blocks(rows, similarity, all_links))
            return pa.table(list(zip(*edges)) or [[], [], []], LINK_SCHEMA)

        shards = group_by_modulo(with_text, "shard", col("meeting"), num_shards)
        return shards.applyInArrow(search_shard, from_arrow_schema(LINK_SCHEMA))

    def _plan_groups(self, members: DataFrame, scouting: bool) -> DataFrame:
        """Compute the dominant component and block and batch counts of multi-component groups."""
        size_aggs = [F.sum(name).alias(name) for name in ("sets", "bytes")]
        by_component = members.withColumn("sets", lit(1)).groupBy("group", "class")
        component_stats = by_component.agg(
            *size_aggs, F.sum("popularity").alias("weight")
        )
        dominant = F.max(struct("weight", "class", "bytes", "sets")).alias("lead")
        mixed_groups = (
            component_stats.groupBy("group")
            .agg(*size_aggs, dominant)
            .where("sets > lead.sets")
        )

        def count_blocks(num_bytes: Column, sets: Column) -> Column:
            return least(ceil(num_bytes / self._block_bytes), sets)

        num_blocks = count_blocks(col("bytes"), col("sets"))
        query_bytes = col("lead.bytes")
        query_sets = col("lead.sets")
        if scouting:
            num_blocks = greatest(num_blocks, ceil(col("sets") / FIRST_BLOCK_SETS))
        else:
            query_bytes = col("bytes") - query_bytes
            query_sets = col("sets") - query_sets
        return mixed_groups.select(
            "group",
            "bytes",
            col("lead.class").alias("leader"),
            num_blocks.alias("blocks"),
            query_bytes.alias("travelling"),
            count_blocks(query_bytes, query_sets).alias("waves"),
        )


def _assign_block_pairs(planned_members: DataFrame, scouting: bool) -> DataFrame:
    """Explode members into their (block, query batch) pairs, keyed by `meeting`.

    Members join their own block for every batch. `asks` flags queries; `visitor`, their replicas.
    """
    block, query_batch = (
        pmod(xxhash64(lit(name), "group", *SET_KEY), name)
        for name in ("blocks", "waves")
    )
    is_replicated = (col("class") == col("leader")) == scouting
    num_pairs = col("waves") + when(is_replicated, col("blocks") - 1).otherwise(0)
    pair_index = col("stop")
    is_replica = pair_index >= col("waves")
    target_block = pmod(block + 1 + pair_index - col("waves"), "blocks")
    pair_id = when(is_replica, xxhash64("group", target_block, query_batch))
    return planned_members.withColumn(
        "stop", explode(sequence(lit(0), num_pairs - 1))
    ).select(
        *SET_KEY,
        "class",
        pair_id.otherwise(xxhash64("group", block, pair_index)).alias("meeting"),
        is_replica.alias("visitor"),
        (
            is_replica | ((is_replicated | lit(scouting)) & (pair_index == query_batch))
        ).alias("asks"),
    )


def _signature_keys(similarity: Similarity, rows: pa.Table) -> ChunkKeys:
    """Emit a chunk's signatures for counting, then assign candidate groups keyed by minimum id."""
    shingles, offsets = shingle_sets(rows["text"], similarity.shingle_words)
    signatures = part_signatures(shingles, offsets, similarity.fraction)

    def assign_groups(counts: np.ndarray, min_ids: np.ndarray) -> pa.Table:
        selected = signatures.rarest(counts)
        selected = selected[counts[selected] > 1]
        selected = selected[np.lexsort([min_ids[selected], signatures.sets[selected]])]
        selected = selected[changes(signatures.sets[selected], min_ids[selected])]
        group_offsets = np.searchsorted(
            signatures.sets[selected], np.arange(len(offsets))
        )
        total_counts, num_signatures = (
            np.bincount(signatures.sets, weights, len(rows))
            for weights in (counts, None)
        )
        columns = {
            "n_shingles": np.diff(offsets),
            "set_hash": set_hashes(shingles, offsets),
            "popularity": total_counts / np.maximum(num_signatures, 1),
            "groups": list_array(min_ids[selected], group_offsets),
            "text": pc.if_else(np.diff(group_offsets) > 0, rows["text"], None),
        }
        return pa.table(
            {name: rows[name] for name in (*KEY, "doc_id", "copies")} | columns
        )

    ids, copies = (rows[name].to_numpy()[signatures.sets] for name in ("id", "copies"))
    return ChunkKeys(signatures.keys, copies, ids, assign_groups)


def _shingle_keys(similarity: Similarity, sets: pa.Table) -> ChunkKeys:
    """Emit shingles for counting, then compute each set's `reach` in its rarest shingles' groups."""
    shingles, offsets = shingle_sets(sets["text"], similarity.shingle_words)
    sizes = np.diff(offsets)
    set_idx = lengths_to_parent_indices(sizes)
    p, q = similarity.fraction.as_integer_ratio()

    def assign_groups(counts: np.ndarray, min_ids: np.ndarray) -> pa.Table:
        rarest_first = np.lexsort([shingles, counts, set_idx])
        size = sizes[set_idx]
        group = min_ids[rarest_first]
        max_match_size = (size - concat_ranges(0, sizes)) * (p + q) // p - size
        prefix = np.flatnonzero(
            (counts[rarest_first] > 1) & (max_match_size * q >= size * p)
        )
        prefix = prefix[np.lexsort([group[prefix], set_idx[prefix]])]
        first = prefix[changes(set_idx[prefix], group[prefix])]
        columns = {
            "group": group[first],
            "size": size[first],
            "reach": max_match_size[first],
        }
        return pa.table(
            {name: sets[name].take(set_idx[first]) for name in SET_KEY} | columns
        )

    ids = sets["id"].to_numpy()[set_idx]
    return ChunkKeys(shingles, np.ones(len(ids), np.int64), ids, assign_groups)


def _min_overlaps(
    sizes: np.ndarray, pair_ids: np.ndarray, is_indexed: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return each set's T: the overlap required with the smallest candidate in its block pair."""
    p, q = threshold.as_integer_ratio()
    is_pair_start = changes(pair_ids)
    min_sizes = np.minimum.reduceat(
        np.where(is_indexed, sizes, sizes.max()), np.flatnonzero(is_pair_start)
    )
    min_match_sizes = np.maximum(
        min_sizes[np.cumsum(is_pair_start) - 1], -(-sizes * p // q)
    )
    return -(-(sizes + min_match_sizes) * p // (p + q))


def _links_in_blocks(
    rows: pa.Table, similarity: Similarity, all_links: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield edges between components in each block pair, using separate posting lists per pair.

    Unless `all_links` is set, components that are already connected are skipped.
    """
    rows = rows.sort_by(
        [(name, "ascending") for name in ("meeting", "visitor", "asks", "class")]
    )
    shingles, offsets = shingle_sets(rows["text"], similarity.shingle_words)
    pair_ids = rows["meeting"].to_numpy().view(np.uint64)
    is_indexed = ~rows["visitor"].to_numpy()
    index = InvertedIndex(
        shingles + np.repeat(pair_ids, np.diff(offsets)), offsets, is_indexed
    )
    min_overlaps = _min_overlaps(
        np.diff(offsets), pair_ids, is_indexed, similarity.fraction
    ).tolist()
    sizes = np.diff(offsets).tolist()
    components = rows["class"].to_pylist()
    p, q = similarity.fraction.as_integer_ratio()
    parents: dict[int, int] = {}

    def find_root(row: int) -> int:
        node = components[row]
        while (parent := parents.get(node)) is not None:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    def is_candidate(query: int, other: int) -> bool:
        small, large = sorted((sizes[query], sizes[other]))
        return small * q >= large * p and find_root(query) != find_root(other)

    for query in np.flatnonzero(rows["asks"].to_numpy()).tolist():
        for other, overlap in index.search(
            query, min_overlaps[query], partial(is_candidate, query)
        ):
            union_size = sizes[query] + sizes[other] - overlap
            if overlap * q >= union_size * p:
                low, high = sorted((find_root(query), find_root(other)))
                yield high, low, overlap / union_size
                if not all_links:
                    parents[high] = low

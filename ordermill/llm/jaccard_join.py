"""Jaccard similarity self-join over word shingles, using blocked sparse matrix multiplication.

Given a matrix with one row per document and one column per shingle, multiplying it by its transpose
gives the intersection size of every pair. Only the blocks that can contain a link (a pair that
meets the threshold) are computed:

1. Shingles that occur in only one document are pruned, as are rows with too few remaining entries
   to meet the threshold. Rows with the same size and entries are deduplicated into one *pattern*.
2. Patterns are bucketed by one of their rarest shingles (the `home` column), so similar patterns
   usually share a block. A large bucket is partitioned into several blocks.
3. Prefix filtering: linked sets share one of their few rarest shingles (Chaudhuri, Ganti and
   Kaushik, 2006). Two buckets are multiplied only if they pass both this and a size filter.
4. The shingles found in most patterns of a large bucket form its *core*. Patterns that contain
   enough of the same core form a *clique*, whose internal links are counted without multiplication.
   If only components are needed, all patterns linked to the bucket's representative pattern are
   treated as a clique.
5. Each task multiplies one block by a bounded panel of candidate blocks. It returns link counts and
   local components with one row per pattern, so individual pairs are never shuffled.

Exact duplicates and cliques take linear time. Near duplicates outside a clique are compared with
their whole group, and that work is distributed evenly across tasks.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ordermill.llm.arrays import changes, hash_pairs, scramble, combine_sliding_windows
from ordermill.llm.documents import (
    DOCUMENT_KEY,
    left_join_results,
    document_key,
    keyed_texts,
)
from ordermill.llm.exchange import key_count_exchange, text_block_count, with_text_block
from ordermill.llm.sparse_product import overlap_counts
from ordermill.llm.tasks import apply_to_groups, make_scalar_udf
from ordermill.llm.workspace import Store, workspace
from ordermill.plans.graphs import connected_components
from ordermill.plans.joins import join_lookup
from ordermill.plans.reuse import materialize_as_table

# Each row counts as at least this many entries, which also caps the number of rows per block.
_MIN_ROW_WEIGHT = 512

_MATRIX_ROW_SCHEMA = pa.schema(
    {
        "doc": DOCUMENT_KEY,
        "size": pa.int64(),
        "pattern": pa.binary(),
        "home": pa.int64(),
        "rarest": pa.list_(pa.int64()),
        "entries": pa.binary(),
    }
)
_CORE_SCHEMA = pa.schema(
    {"clique": pa.int64(), "core": pa.binary(), "core_size": pa.int64()}
)
_LINK_SCHEMA = pa.schema(
    {"pattern": pa.binary(), "leader": pa.binary(), "n_links": pa.int64()}
)


@dataclass(frozen=True)
class JaccardJoin:
    """Links pairs of documents whose Jaccard similarity is at least `threshold`.

    Each document is represented by its distinct shingles of `shingle_words` words, with ASCII
    letters lowercased. A shorter text yields one shingle. A null or blank text yields none and is
    never linked. Shingles are compared by 64-bit hash; the result is otherwise exact. Each matrix
    block holds about `block_entries` entries, or a single very long document.

    Repeated rows count as ordinary duplicates, and null ids sort first. Empty input produces empty
    output, and other columns are preserved.
    """

    threshold: float | Fraction = 0.75
    shingle_words: int = 5
    block_entries: int = 1 << 19
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so that 4/5 meets a threshold of 0.8."""
        return Fraction(self.threshold).limit_denominator()

    def with_groups(self, docs: DataFrame) -> DataFrame:
        """Add `n_shingles`, `n_links` and `component_id` (the connected component's minimum id)."""
        groups = self._groups(docs, count_links=True).selectExpr(
            "doc", "size AS n_shingles", "first.id AS component_id", "n_links"
        )
        return left_join_results(
            docs, document_key(self.id_column, self.text_column), groups
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one row per connected component, choosing the one with the minimum id."""
        key = document_key(self.id_column, self.text_column)
        canonical_keys = (
            self._groups(docs, count_links=False).filter("doc = first").select("doc")
        )
        canonical_docs = docs.select(key.alias("doc"), struct("*").alias("row")).join(
            canonical_keys, "doc"
        )
        row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
        return (
            canonical_docs.withColumn("copy", row_number)
            .filter("copy = 1")
            .select("row.*")
        )

    def _groups(self, docs: DataFrame, count_links: bool) -> DataFrame:
        """Return each `doc` with its `size`, its group's `first` doc and optionally `n_links`."""
        with workspace(docs.sparkSession, "jaccard") as store:
            rows = store(
                self._matrix_rows(keyed_texts(docs, self.id_column, self.text_column))
            )
            patterns = store(_group_by_pattern(rows))
            links = store(self._links(patterns, count_links, store))
            linked = self._linked_patterns(patterns, links, store)

            doc_patterns = rows.select("doc", "size", "pattern").distinct()
            candidates = doc_patterns.filter("pattern IS NOT NULL")
            groups = join_lookup(
                candidates, linked, "pattern", ["doc"], "left"
            ).unionByName(
                doc_patterns.filter("pattern IS NULL"), allowMissingColumns=True
            )
            groups = groups.selectExpr(
                "doc",
                "size",
                "coalesce(first, doc) AS first",
                "zeroifnull(n_links) AS n_links",
            )
            groups = groups if count_links else groups.drop("n_links")
            return materialize_as_table(groups, "jaccard_groups")

    def _matrix_rows(self, texts: DataFrame) -> DataFrame:
        n_blocks = text_block_count(texts, length("text"))
        exchange = key_count_exchange(
            lambda rows: _ShingledBlock(rows, self),
            _ShingledBlock.matrix_rows,
            _MATRIX_ROW_SCHEMA,
        )
        return exchange.run(with_text_block(texts, n_blocks), n_blocks)

    def _links(self, patterns: DataFrame, count_links: bool, store: Store) -> DataFrame:
        """Return each pattern's link count and component `leader` within each task or clique."""
        bucketed = _split_clique_buckets(
            patterns.withColumn("clique", lit(None).cast("long"))
        )
        buckets = store(self._homes(bucketed))
        candidate_pairs = _candidate_bucket_pairs(patterns, buckets)
        if buckets.filter("blocks > 1").isEmpty():
            return self._multiply(bucketed, buckets, candidate_pairs, store)

        candidate_pairs = store(candidate_pairs)
        members = store(
            self._clique_members(bucketed, buckets, candidate_pairs, count_links)
        )
        bucketed = _split_clique_buckets(
            patterns.join(members.drop("copies"), "pattern", "left")
        )
        block_links = self._multiply(
            bucketed, store(self._homes(bucketed)), candidate_pairs, store
        )
        return block_links.unionByName(_clique_links(members))

    def _homes(self, patterns: DataFrame) -> DataFrame:
        weight = F.sum(greatest("n_entries", lit(_MIN_ROW_WEIGHT)))
        return patterns.groupBy("home").agg(
            weight.alias("weight"),
            least(ceil(weight / self.block_entries), count("*")).alias("blocks"),
            count("*").alias("n_patterns"),
            F.min("size").alias("least"),
            F.max("size").alias("most"),
        )

    def _clique_members(
        self,
        patterns: DataFrame,
        buckets: DataFrame,
        candidate_pairs: DataFrame,
        count_links: bool,
    ) -> DataFrame:
        """Return the patterns that contain enough of the core of their largest candidate bucket.

        The intersection of two sets is at least the sum of their overlaps with a core, minus the
        core's size. This bound is linear, so if each set meets the threshold when paired with
        itself, the two meet it together. It holds for any core, so sampling one block is enough.
        When links are not counted, the core is an actual pattern, which transitively connects all
        patterns linked to it.
        """
        samples = _with_bucket_partition(patterns, buckets).filter(
            "blocks > 1 AND part = 0"
        )
        samples = samples.selectExpr(
            "home.shingle AS clique", "pattern", "size", "entries"
        )
        choose_core = (
            _majority_shingle_core if count_links else _representative_pattern_core
        )
        cores = apply_to_groups(samples, ["clique"], choose_core, _CORE_SCHEMA)

        pairs_by_bucket = (
            self._home_pairs(candidate_pairs, buckets)
            .filter("a.blocks > 1")
            .groupBy("b.home")
        )
        largest_buckets = pairs_by_bucket.agg(
            F.max("a")["home"]["shingle"].alias("clique")
        )
        candidates = join_lookup(patterns, largest_buckets, "home", ["pattern"])
        candidates = join_lookup(candidates, cores, "clique", ["pattern"])

        def meets_threshold(core_overlap: Column) -> Column:
            if not count_links:
                return self._reaches(
                    core_overlap, col("size") + col("core_size") - core_overlap
                )
            min_overlap = 2 * core_overlap - col("core_size")
            return self._reaches(min_overlap, 2 * col("size") - min_overlap)

        core_overlap = make_scalar_udf(
            patterns.sparkSession, _intersection_size, "long"
        )("entries", "core")
        members = candidates.filter(meets_threshold(col("n_entries"))).filter(
            meets_threshold(core_overlap)
        )
        return members.select("pattern", "clique", "copies")

    def _multiply(
        self,
        patterns: DataFrame,
        buckets: DataFrame,
        candidate_pairs: DataFrame,
        store: Store,
    ) -> DataFrame:
        task_blocks = store(
            self._blocks_per_task(self._home_pairs(candidate_pairs, buckets))
        )
        rows = _with_bucket_partition(
            patterns.select("pattern", "home", "size", "copies", "entries"), buckets
        )
        task_rows = rows.join(task_blocks, ["home", "part"]).drop(
            "home", "part", "blocks"
        )
        return apply_to_groups(task_rows, ["task"], self._link_panel, _LINK_SCHEMA)

    def _home_pairs(self, candidate_pairs: DataFrame, buckets: DataFrame) -> DataFrame:
        """Return the bucket pairs (`a`, `b`) that must be multiplied, larger weight first."""
        bucket_stats = struct("weight", "home", "blocks", "least", "most")
        pairs = candidate_pairs
        stats_columns = ("one_home", "other_home")
        for join_key, name in zip(("one", "other"), stats_columns):
            pairs = pairs.join(
                buckets.select("home.shingle", bucket_stats).toDF(join_key, name),
                join_key,
            )
        pairs = pairs.filter("one_home.home <= other_home.home")
        return pairs.select(
            greatest(*stats_columns).alias("a"), least(*stats_columns).alias("b")
        ).filter(
            self._reaches(col("a.most"), col("b.least"))
            & self._reaches(col("b.most"), col("a.least"))
            & expr("(a.home.clique = b.home.clique) IS NOT TRUE")
        )

    def _blocks_per_task(self, bucket_pairs: DataFrame) -> DataFrame:
        """Return the `home` and `part` of the left block and the panel blocks of each `task`."""
        left_blocks = bucket_pairs.selectExpr(
            "a", "b", "explode(sequence(0, a.blocks - 1)) AS part"
        )
        left_blocks = left_blocks.selectExpr(
            "struct(a.home, part) AS left", "b"
        ).repartition("left")
        last_part = "if(left.home = b.home, left.part, b.blocks - 1)"
        tiles = left_blocks.selectExpr(
            "left", "b", f"explode(sequence(0, {last_part})) AS part"
        )
        tiles = tiles.selectExpr(
            "left", "struct(b.home, part) AS right", "b.weight DIV b.blocks AS weight"
        )

        preceding_weight = F.sum("weight").over(
            Window.partitionBy("left").orderBy("right")
        ) - col("weight")
        task = struct(
            "left", floor(preceding_weight / self.block_entries).alias("panel")
        )
        sides = tiles.withColumn("task", task).select(
            "task", posexplode(array("left", "right")).alias("side", "block")
        )
        return sides.groupBy("task", "block.home", "block.part").agg(
            (F.min("side") == 0).alias("is_left"),
            (F.max("side") == 1).alias("is_right"),
        )

    def _link_panel(self, rows: pa.Table) -> dict:
        rows = rows.sort_by("pattern")
        sets = [
            np.frombuffer(entries, np.int64) for entries in rows["entries"].to_pylist()
        ]
        sizes = rows["size"].to_numpy()
        doc_counts = rows["copies"].to_numpy()
        left, right = (
            np.flatnonzero(rows[side].to_numpy()) for side in ("is_left", "is_right")
        )

        overlaps = overlap_counts(
            [sets[row] for row in left], [sets[row] for row in right]
        )
        is_link = self._reaches(overlaps, sizes[left, None] + sizes[right] - overlaps)
        # Multiplying a block by itself yields each pair twice, so keep only the upper triangle.
        is_link &= ~np.isin(right, left) | (left[:, None] < right)

        n_links = np.zeros(len(sets), np.int64)
        n_links[left] += is_link @ doc_counts[right]
        n_links[right] += doc_counts[left] @ is_link
        left_indices, right_indices = np.nonzero(is_link)
        labels = _connected_components(
            len(sets), left[left_indices], right[right_indices]
        )
        linked = np.flatnonzero(n_links)
        return {
            "pattern": rows["pattern"].take(linked),
            "leader": rows["pattern"].take(labels[linked]),
            "n_links": n_links[linked],
        }

    def _linked_patterns(
        self, patterns: DataFrame, links: DataFrame, store: Store
    ) -> DataFrame:
        """Return linked patterns with `n_links` per document and their component's `first` doc."""
        edges = (
            links.filter("pattern != leader")
            .select("pattern", "leader")
            .toDF("src", "dst")
        )
        components = connected_components(edges.distinct()).toDF("pattern", "component")
        external_links = links.groupBy("pattern").agg(F.sum("n_links").alias("outward"))

        # Documents with the same pattern intersect in exactly that pattern's entries.
        links_internally = self._reaches(
            col("n_entries"), 2 * col("size") - col("n_entries")
        )
        n_links = zeroifnull("outward") + when(
            links_internally, col("copies") - 1
        ).otherwise(0)
        joined = patterns.join(external_links, "pattern", "left").join(
            components, "pattern", "left"
        )
        component = coalesce("component", "pattern").alias("component")
        linked = joined.select("pattern", "first", component, n_links.alias("n_links"))
        linked = store(linked.filter("n_links > 0"))

        canonical_keys = linked.groupBy("component").agg(F.min("first").alias("first"))
        return join_lookup(
            linked.drop("first"), canonical_keys, "component", ["pattern"]
        ).drop("component")

    def _reaches(self, numerator, denominator):
        """Check whether a ratio of integer columns or arrays meets the threshold."""
        return (
            numerator * self.exact_threshold.denominator
            >= denominator * self.exact_threshold.numerator
        )


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct shingles."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.sort(
        scramble(combine_sliding_windows(hashes, min(width, len(words)), hash_pairs))
    )
    return shingles[changes(shingles)]


class _ShingledBlock:
    """The shingle sets of a block's documents."""

    def __init__(self, rows: pa.Table, join: JaccardJoin):
        self.docs = rows["doc"]
        self.threshold = join.exact_threshold
        self.sets = [
            shingle_hashes(text, join.shingle_words)
            for text in rows["text"].to_pylist()
        ]
        self.keys = np.concatenate(self.sets)

    def matrix_rows(self, doc_freqs: np.ndarray) -> dict:
        """Build one matrix row per document, given each shingle's document frequency."""
        sizes = [len(shingles) for shingles in self.sets]
        rows = map(self._row, self.sets, np.split(doc_freqs, np.cumsum(sizes)[:-1]))
        return dict(
            zip(_MATRIX_ROW_SCHEMA.names, [self.docs, sizes, *map(list, zip(*rows))])
        )

    def _row(self, shingles: np.ndarray, doc_freqs: np.ndarray) -> tuple:
        """Return a document's pattern, bucket, prefix and entries, or nulls if it cannot link."""
        is_shared = doc_freqs > 1
        entries = shingles[is_shared].view(np.int64)
        doc_freqs = doc_freqs[is_shared]
        min_overlap = -(
            -len(shingles) * self.threshold.numerator // self.threshold.denominator
        )
        if len(entries) < max(min_overlap, 1):
            return None, None, None, None

        prefix = np.argsort(doc_freqs, kind="stable")[: len(entries) - min_overlap + 1]
        # Bucket on the more frequent prefix shingles, which most near duplicates in a group share.
        bucket = entries[prefix[doc_freqs[prefix] > doc_freqs[prefix[-1]] // 2]].min()
        packed = entries.tobytes()
        return (
            xxh3_128_digest(packed, seed=len(shingles)),
            bucket,
            entries[prefix],
            packed,
        )


def _group_by_pattern(rows: DataFrame) -> DataFrame:
    by_pattern = rows.filter("pattern IS NOT NULL").groupBy("pattern", "size", "home")
    return by_pattern.agg(
        F.min("doc").alias("first"),
        count("*").alias("copies"),
        any_value("rarest").alias("rarest"),
        any_value("entries").alias("entries"),
    ).withColumn("n_entries", expr("length(entries) DIV 8"))


def _split_clique_buckets(patterns: DataFrame) -> DataFrame:
    """Add the clique to the bucket key to separate its members from other patterns."""
    return patterns.withColumn("home", expr("struct(home AS shingle, clique)")).drop(
        "clique"
    )


def _with_bucket_partition(patterns: DataFrame, buckets: DataFrame) -> DataFrame:
    """Add each pattern's partition in its bucket (`part`), and `blocks` for multi-block buckets."""
    split_buckets = buckets.filter("blocks > 1").select("home", "blocks")
    return join_lookup(patterns, split_buckets, "home", ["pattern"], "left").withColumn(
        "part", pmod(xxhash64("pattern"), coalesce("blocks", lit(1)))
    )


def _candidate_bucket_pairs(patterns: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return bucket key pairs (`one` <= `other`) in which two patterns may share a prefix shingle."""
    prefix_index = patterns.select(
        explode("rarest").alias("shingle"), "home"
    ).distinct()
    pairs = prefix_index.toDF("shingle", "one").join(
        prefix_index.toDF("shingle", "other"), "shingle"
    )
    pairs = pairs.filter("one < other").select("one", "other").distinct()
    return pairs.union(
        buckets.filter("n_patterns > 1").select("home.shingle", "home.shingle")
    )


def _majority_shingle_core(block: pa.Table) -> dict:
    """Build a core from the shingles that occur in more than half of a block's patterns."""
    entries = np.frombuffer(b"".join(block["entries"].to_pylist()), np.int64)
    shingles, counts = np.unique(entries, return_counts=True)
    common = shingles[2 * counts > len(block)]
    return {
        "clique": block["clique"][:1],
        "core": [common.tobytes()],
        "core_size": [len(common)],
    }


def _representative_pattern_core(block: pa.Table) -> dict:
    """Select the pattern most similar to the block's majority shingles as the core."""
    block = block.sort_by("pattern")
    _, (common,), (n_common,) = _majority_shingle_core(block).values()
    overlaps = np.array(
        [
            _intersection_size(entries, common)
            for entries in block["entries"].to_pylist()
        ]
    )
    best = block.slice(
        np.argmax(overlaps / (block["size"].to_numpy() + n_common - overlaps)), 1
    )
    return {
        "clique": best["clique"],
        "core": best["entries"],
        "core_size": best["size"],
    }


def _intersection_size(entries: bytes, core: bytes) -> int:
    sets = (np.frombuffer(packed, np.int64) for packed in (entries, core))
    return len(np.intersect1d(*sets, assume_unique=True))


def _clique_links(members: DataFrame) -> DataFrame:
    """Count each member's links to its clique's other patterns; `leader` is the minimum pattern."""
    cliques = members.groupBy("clique").agg(
        F.min("pattern").alias("leader"), F.sum("copies").alias("n_documents")
    )
    linked = join_lookup(members, cliques, "clique", ["pattern"])
    return linked.selectExpr("pattern", "leader", "n_documents - copies AS n_links")


def _connected_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node index in its connected component."""
    labels = np.arange(n_nodes)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels

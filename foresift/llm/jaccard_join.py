"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Deduplicate documents with identical shingles into a single set.
2. Prune sets that overlap too little with the root of the matrix, which is the union of all other sets.
3. Partition the remaining sets into bounded groups of similar, connected sets, and store each group's token union.
4. Build the matrix, an inverted index from token to group. A match can lack only a limited number of a query's
   tokens, so probing a group's rarest tokens finds every candidate group (prefix filtering).
5. Use each query's overlap with a candidate group's token union as an upper bound on its similarity to every member.
   Compute exact similarities only for the groups that pass this bound.

There is no capping or sampling, so only a 63-bit hash collision could change a result. Frequent tokens are rarely
probed, and a large cluster of near-duplicates is joined through its largest group first, which avoids comparing its
members pairwise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.llm import token_groups
from foresift.llm.corpus import row_key, pack_row, text_or_empty
from foresift.operators.components import compose_labels, connected_components, relabel
from foresift.operators.joins import join_balanced
from foresift.operators.ordering import dedupe_first, with_running_sums
from foresift.runtime import materialize, materialize_columns

_CLAIMS_PER_TASK = 1_500_000
# The root filter checks this multiple of the fraction of tokens a match may lack, and assumes the rest are shared.
_ROOT_MARGIN = Fraction(5, 2)
_GROUP_TEXT_BYTES = 2 << 20
_PAIRS_PER_TASK = 1_000


@dataclass
class JaccardJoin:
    """Links the ``docs`` whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width`` words forms a
    single shingle. Null or blank texts never match. Matching depends only on the text, so rows with null or
    duplicate ids are treated like any other. ``group_size`` affects the execution plan, but not the result.
    """

    docs: DataFrame
    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    group_size: int = 256

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word at least, and the threshold must be above 0 and at most 1"
            )
        self.threshold = Fraction(str(self.threshold))
        self._cores = self.docs.sparkSession.sparkContext.defaultParallelism
        self._texts = self.docs.select(row_key(text_or_empty()), text_or_empty())

    def _reaches(self, overlap: Column, total: Column) -> Column:
        return (
            overlap.cast("bigint") * self.threshold.denominator
            >= total * self.threshold.numerator
        )

    @cached_property
    def _rows(self) -> DataFrame:
        shingled = self._texts.mapInArrow(
            partial(token_groups.describe_sets, self.width), token_groups.SETS_SCHEMA
        )
        return materialize_columns(shingled, "shingled")

    @cached_property
    def _sets(self) -> DataFrame:
        """One row per distinct non-empty set, with its row count (``copies``) and minimum id (``least_id``)."""
        sets = self._rows.filter("size > 0").groupBy(
            "set_id", "owner", "size", "first", "second"
        )
        summary = sets.agg(
            F.min(F.struct("bytes", "key")).alias("shortest"),
            F.min("key.doc_id").alias("least_id"),
            F.count("*").alias("copies"),
        )
        return materialize_columns(
            summary.select("*", "shortest.*").drop("shortest"), "sets"
        )

    def _sets_within_root_bound(self) -> DataFrame:
        """Filter out sets that cannot reach the threshold because too many of their tokens occur in no other set."""
        fraction = min(
            Fraction(1), max(_ROOT_MARGIN * (1 - self.threshold), Fraction(1, 8))
        )
        total_tokens = self._rows.agg(F.sum("size")).first()[0] or 0
        num_partitions = max(
            self._cores, math.ceil(fraction * total_tokens / _CLAIMS_PER_TASK)
        )
        claim = partial(
            token_groups.claim_tokens,
            self.width,
            int(fraction * token_groups.TOKEN_LIMIT),
            num_partitions,
        )
        private_counts = (
            self._texts.select("text")
            .mapInArrow(claim, token_groups.SHUFFLE_BLOCKS_SCHEMA)
            .repartitionById(num_partitions, "part")
            .mapInArrow(
                partial(token_groups.count_private, num_partitions),
                token_groups.SHUFFLE_BLOCKS_SCHEMA,
            )
            .repartitionById(num_partitions, "part")
            .mapInArrow(token_groups.sum_private, token_groups.PRIVATE_COUNTS_SCHEMA)
        )
        bound = F.col("size") - F.coalesce("n_private", F.lit(0))
        return materialize(
            self._sets.join(private_counts, "owner", "left").filter(
                self._reaches(bound, F.col("size"))
            )
        )

    @cached_property
    def groups(self) -> DataFrame:
        """One row per group: ``id``, number of ``members``, ``smallest`` and ``largest`` set size, and ``content``.

        Sets are assigned to size-bounded buckets by minimum token, and each bucket is split into connected components.
        """
        weight = F.greatest(
            F.col("bytes").cast("bigint"),
            F.lit(math.ceil(_GROUP_TEXT_BYTES / self.group_size)),
        )
        totals = with_running_sums(
            self._sets_within_root_bound(),
            ["first"],
            ["second", "owner"],
            {"filled": weight},
        )
        buckets = totals.select(
            "key",
            "first",
            F.expr(f"(filled - 1) DIV {_GROUP_TEXT_BYTES}").alias("bucket"),
        )
        bucketed = join_balanced(self._texts, materialize(buckets), ["key"])
        texts = bucketed.groupBy("first", "bucket").agg(
            F.collect_set("text").alias("texts")
        )
        sized = texts.selectExpr(
            "texts",
            "aggregate(texts, 0L, (total, text) -> total + octet_length(text)) AS bytes",
        )
        build_groups = partial(token_groups.form_groups, self.width, self.threshold)
        return materialize_columns(
            sized.mapInArrow(build_groups, token_groups.GROUPS_SCHEMA), "groups"
        )

    @cached_property
    def _overlapping_groups(self) -> DataFrame:
        """Groups that share enough tokens with other groups to match, with those ``shared`` tokens, rarest first."""
        matrix = self.groups.select("id", F.explode("content.tokens").alias("token"))
        token_counts = materialize(matrix.groupBy("token").count().filter("count > 1"))
        tokens_by_frequency = F.sort_array(F.collect_list(F.struct("count", "token")))[
            "token"
        ].alias("shared")
        shared_tokens = (
            join_balanced(matrix, token_counts, ["token"])
            .groupBy("id")
            .agg(tokens_by_frequency)
        )
        eligible = shared_tokens.join(
            self.groups.select("id", "smallest"), "id"
        ).filter(self._reaches(F.size("shared"), F.col("smallest")))
        stats = F.struct(
            "members", "id", "smallest", "largest", F.size("shared").alias("n_shared")
        ).alias("group")
        candidates = join_balanced(
            self.groups, materialize(eligible.drop("smallest")), ["id"]
        )
        return materialize_columns(
            candidates.select(stats, "shared", "content"), "overlapping-groups"
        )

    @cached_property
    def _matrix(self) -> DataFrame:
        """Inverted index from ``token`` to ``group`` for all probed tokens; ``is_probe`` flags the probing groups.

        A link is found by probing from its smaller set, which must share 2t / (1 + t) of its tokens at threshold t.
        """
        min_overlap = 2 * self.threshold / (1 + self.threshold)
        entries = self._overlapping_groups.select(
            "group", F.posexplode("shared").alias("place", "token")
        )
        remaining = (F.col("group.n_shared") - F.col("place")).cast("bigint")
        is_probe = (
            remaining * min_overlap.denominator
            >= F.col("group.smallest") * min_overlap.numerator
        )
        flagged = entries.select("token", "group", is_probe.alias("is_probe"))
        probe_tokens = materialize(
            flagged.filter("is_probe").select("token").distinct()
        )
        return materialize(join_balanced(flagged, probe_tokens, ["token"], "left_semi"))

    def _sizes_allow(self, left: str, right: str) -> Column:
        """Check that two groups, or per-label aggregates, are distinct and have sizes that allow a match."""
        overlap = F.least(
            *(
                F.col(f"{side}.{bound}")
                for side in (left, right)
                for bound in ("n_shared", "largest")
            )
        )
        total_size = F.col(f"{left}.smallest") + F.col(f"{right}.smallest")
        return (F.col(f"{left}.id") != F.col(f"{right}.id")) & self._reaches(
            overlap, total_size - overlap
        )

    def _pairs_with_hubs(self) -> DataFrame:
        """Pair each probing ``group`` with only the largest group that contains the token, as ``other``."""
        hubs = materialize(
            self._matrix.groupBy("token").agg(F.max("group").alias("other"))
        )
        return join_balanced(self._matrix.filter("is_probe"), hubs, ["token"])

    def _pairs_across(self, labels: DataFrame | None) -> DataFrame:
        """Pair each probing ``group`` with every ``other`` group that contains the token and has a different label.

        Groups are aggregated by label before the join, so a cluster has one row per token regardless of its size.
        Only aggregates that pass the size filter are expanded back into their groups.
        """
        entries = self._matrix.withColumn("label", F.col("group.id"))
        if labels is not None:
            entries = materialize(relabel(entries, "label", labels))
        bounds = "min(group.smallest) AS smallest, max(group.largest) AS largest, max(group.n_shared) AS n_shared"
        stats = F.expr(f"struct(label AS id, {bounds}) AS side")
        by_label = materialize(
            entries.groupBy("token", "label").agg(
                stats, F.max("is_probe").alias("is_probe")
            )
        )
        join = partial(join_balanced, hot_rows=_PAIRS_PER_TASK)

        label_pairs = join(
            by_label.filter("is_probe"),
            by_label.selectExpr("token", "side AS other_side"),
            ["token"],
        )
        candidates = materialize(
            label_pairs.filter(self._sizes_allow("side", "other_side")).drop(
                "side", "is_probe"
            )
        )
        probes = join(candidates, entries.filter("is_probe"), ["token", "label"])
        eligible = probes.filter(self._sizes_allow("group", "other_side")).withColumn(
            "label", F.col("other_side.id")
        )
        return join(
            eligible,
            entries.selectExpr("token", "label", "group AS other"),
            ["token", "label"],
        )

    def _open(self, candidates: DataFrame, *, every_link: bool = False) -> DataFrame:
        """Verify candidate group pairs and return their links. The smaller group of each pair is the query side."""
        eligible = candidates.filter(self._sizes_allow("group", "other"))
        pairs = eligible.selectExpr(
            "least(group, other).id AS a", "greatest(group, other).id AS b"
        ).distinct()
        pairs = materialize(pairs.repartitionById(2 * self._cores, F.hash("a", "b")))
        enriched = pairs
        for id_col, content_col in (("a", "queries"), ("b", "target")):
            contents = self._overlapping_groups.selectExpr(
                f"group.id AS {id_col}", f"content AS {content_col}"
            )
            referenced = materialize(
                contents.join(pairs.select(id_col).distinct(), id_col, "left_semi")
            )
            enriched = join_balanced(
                enriched, referenced, [id_col], hot_rows=_PAIRS_PER_TASK
            )
        return self._compare(enriched, every_link)

    def _compare(self, pairs: DataFrame, every_link: bool) -> DataFrame:
        compare = partial(token_groups.open_groups, self.threshold, every_link)
        return pairs.select("queries", "target").mapInArrow(
            compare, token_groups.LINKS_SCHEMA
        )

    @cached_property
    def _component_ids(self) -> DataFrame:
        """Mapping from ``set_id`` to ``component_id`` for sets that have duplicates or belong to a group."""
        initial = connected_components(self._open(self._pairs_with_hubs()))
        links = materialize(self._open(self._pairs_across(initial)))
        labels = compose_labels(
            initial,
            connected_components(relabel(relabel(links, "a", initial), "b", initial)),
        )

        width = token_groups.SET_ID_BYTES
        set_ids = f"transform(sequence(0, members - 1), i -> substring(content.set_ids, i * {width} + 1, {width}))"
        members = relabel(
            self.groups.selectExpr("id AS label", f"explode({set_ids}) AS set_id"),
            "label",
            labels,
        )
        sets = self._sets.join(members, "set_id", "left").filter(
            "label IS NOT NULL OR copies > 1"
        )
        labelled = materialize(
            sets.select(
                "set_id", "least_id", F.coalesce("label", "set_id").alias("label")
            )
        )
        min_ids = materialize(
            labelled.groupBy("label").agg(F.min("least_id").alias("component_id"))
        )
        return materialize(join_balanced(labelled, min_ids, ["label"]).drop("least_id"))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

        ``component_id`` is the minimum id in the row's connected component, and is null only if all its ids are null.
        """
        rows = join_balanced(self._rows, self._component_ids, ["set_id"], "left")
        return rows.selectExpr(
            "key.doc_id",
            "size AS n_shingles",
            "coalesce(component_id, key.doc_id) AS component_id",
        )

    def apply(self) -> DataFrame:
        """Deduplicate to exactly one row per component: the one with the minimum id, even if that id is repeated.

        Rows with null or blank text are always kept.
        """
        key_counts = (
            join_balanced(self._rows, self._component_ids, ["set_id"])
            .groupBy("label", "key")
            .count()
        )
        with_sort_key = materialize(
            key_counts.withColumn("order", F.struct(F.isnull("key.doc_id"), "key"))
        )
        minima = materialize(
            with_sort_key.groupBy("label").agg(F.min("order").alias("first"))
        )
        flags = join_balanced(with_sort_key, minima, ["label"]).select(
            "key", "count", F.expr("order = first AS stays")
        )
        duplicate_keys = materialize(flags.filter("NOT stays OR count > 1"))

        packed = self.docs.select(pack_row(), row_key(text_or_empty()))
        deduped = join_balanced(
            packed, duplicate_keys.select("key"), ["key"], "left_anti"
        )
        if not (tied_keys := duplicate_keys.filter("stays").select("key")).isEmpty():
            tied_rows = join_balanced(packed, tied_keys, ["key"], "left_semi")
            deduped = deduped.unionByName(dedupe_first(tied_rows, ["key"], ["key"]))
        return deduped.select("row.*")

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id``, the minimum id among rows with identical shingles."""
        duplicate_sets = materialize(
            self._sets.filter("copies > 1").select("set_id", "least_id")
        )
        rows = join_balanced(self._rows, duplicate_sets, ["set_id"], "left")
        return rows.select(
            "key.doc_id", F.coalesce("least_id", "key.doc_id").alias("class_id")
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of :meth:`classes`, with their ``n_shared`` and ``n_union`` shingle counts.

        Each pair has ``class_a <= class_b``. Unlike :meth:`components`, the output is quadratic in the size of a
        near-duplicate cluster.
        """
        self_pairs = self.groups.filter("members > 1").selectExpr(
            "content AS queries", "content AS target"
        )
        intra_group_links = self._compare(self_pairs, every_link=True).filter(
            "set_a < set_b"
        )
        links = materialize(
            intra_group_links.unionByName(
                self._open(self._pairs_across(None), every_link=True)
            )
        )
        for side in "ab":
            class_ids = self._sets.selectExpr(
                f"set_id AS set_{side}", f"least_id AS id_{side}"
            )
            links = join_balanced(links, class_ids, [f"set_{side}"])
        sorted_ids = F.array_sort(F.array("id_a", "id_b"))
        return links.select(
            sorted_ids[0].alias("class_a"),
            sorted_ids[1].alias("class_b"),
            "n_shared",
            "n_union",
        )

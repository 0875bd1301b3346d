"""Approximate nearest neighbours by inner product: inverted lists with an adaptive dimension scan.

Every vector is filed in the list of its nearest centre. A list is stored as *segments* of bounded
size, each holding its rotated vectors in column blocks, so a hot vector only makes more segments.
A query travels once to each *shelf* of segments on which it probes a list. There ``dimension_scan``
abandons the candidates that cannot reach its k-th best score so far. The nearest lists are scanned
first, which makes that score a high one for all the others.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    flatten,
    floor,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    xxhash64,
)

from ordermill.llm import segments
from ordermill.llm.arrays import lengths_to_offsets, list_array
from ordermill.llm.frames import store, materialize_with_cleanup
from ordermill.llm.vector_space import VectorSpace
from ordermill.operators.joins import lookup

_VECTORS_PER_BATCH = 256
_FIRST_PASS_SHARE = 1 / 8
_SHARDS_PER_CORE = 2


class SearchResult(NamedTuple):
    """The ``neighbours``, the lists probed per query, and the recall measured on a sample."""

    neighbours: DataFrame
    probes: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """All usable rows of a table of ``vec_id`` and ``embedding``, filed in ``segments``.

    A row takes no part, as candidate or as query, if its id is null or its vector is null, empty or
    zero or holds a null or non-finite value. Shorter vectors count as filled up with zeros.
    Repeated rows are separate candidates, and other columns are ignored.
    """

    space: VectorSpace
    segments: DataFrame
    list_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        max_lists: int = 4096,
        max_sample: int = 32_768,
        seed: int = 0,
    ) -> VectorIndex:
        """Index every usable row. The centres are fitted on at most ``max_sample`` of them."""
        rows = _filter_valid_embeddings(embeddings)
        values = col("vector").cast("array<double>")
        square = aggregate(values, lit(0.0), lambda total, value: total + value * value)
        count, dimensions, longest = rows.agg(
            F.count("*"), F.max(F.size("vector")), sqrt(F.max(square))
        ).first()
        lists = min(math.ceil(math.sqrt(count) / 2), max_lists)
        sample = _sample_by_id_hash(rows, max_sample)["vector"]
        space = VectorSpace.fit(sample, dimensions or 1, longest or 1.0, lists, seed)

        stored = materialize_with_cleanup(
            rows.sparkSession, partial(_build_segments, rows, space)
        )
        numbers, sizes = (
            stored.groupBy("list").agg(F.sum(F.size("ids"))).toArrow().columns
        )
        list_sizes = np.zeros(len(space.centres), np.int64)
        list_sizes[numbers.to_numpy()] = sizes.to_numpy()
        return cls(space, stored, list_sizes)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        target_recall: float = 0.97,
        max_sample: int = 400,
    ) -> SearchResult:
        """Find the ``k`` nearest other ids of each query, or all of them if there are fewer.

        At most ``max_sample`` queries are also answered by brute force. Half of them decide how
        many lists must be probed for ``target_recall``, and the other half measure the recall.
        Of queries that share an id, the one with the greatest vector is answered.

        The neighbours have ``query_id``, ``rank`` from 1 with ties to the smaller id, ``vec_id``,
        and as ``score`` the exact inner product of the original vectors in double precision.
        """
        queries = store(
            _filter_valid_embeddings(queries)
            .groupBy("id")
            .agg(F.max("vector").alias("vector"))
        )
        sample = _sample_by_id_hash(queries, max_sample)
        truth = _rank_top_k(self._brute_force(sample, k), k).toArrow()
        half = math.ceil(len(sample) / 2)
        # A sample that holds every query has nothing to generalise to.
        tuning = sample if len(sample) < max_sample else sample[:half]
        probes = self._probes_needed(tuning, truth, target_recall)
        found = materialize_with_cleanup(
            queries.sparkSession, partial(self._search, queries, k, probes)
        )
        return SearchResult(
            found,
            probes,
            _compute_recall(found, truth, sample[half:]["id"].to_pylist()),
        )

    def _search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        route = partial(_route_queries, self.space, self.list_sizes, k, probes)
        routes = _apply_vector_udf(route, "struct<near: array<long>, far: array<long>>")
        queries = store(queries.withColumn("routes", routes))
        unbounded = queries.withColumn("floor", lit(-math.inf))
        near = store(_rank_top_k(self._scan(unbounded, col("routes.near"), k), k))
        floors = (
            near.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("id", "floor")
        )
        bounded = queries.join(floors, "id", "left").fillna({"floor": -math.inf})
        found = near.drop("rank").unionByName(self._scan(bounded, col("routes.far"), k))
        return _rank_top_k(found, k).select("query_id", "rank", "vec_id", "score")

    def _scan(self, queries: DataFrame, lists: Column, k: int) -> DataFrame:
        """The best ``k`` candidates of each shelf that are in the ``lists`` and reach the floor.

        A shelf is copied for every bundle of its visitors, and a bundle is as large as a full
        shelf. So neither a hot list nor many queries make a large task.
        """
        space, (visits, shelved) = self.space, self._by_shelf(
            queries.withColumn("lists", lists)
        )

        def scan(bundle: pa.Table, shelf: pa.Table) -> pa.Table:
            return segments.scan(space, k, bundle, shelf)

        bundle_size = segments.SEGMENTS_PER_SHELF * segments.capacity(space)
        crowds = visits.groupBy("shelf").agg(
            ceil(F.count("*") / bundle_size).alias("bundles")
        )
        visits = lookup(visits, crowds, ["shelf"], spread_by=["id"], how="inner")
        shelved = lookup(
            shelved, crowds, ["shelf"], spread_by=["list", "part"], how="inner"
        )
        visits = visits.withColumn("bundle", pmod(xxhash64("id"), "bundles"))
        copies = shelved.withColumn(
            "bundle", explode(sequence(lit(0), col("bundles") - 1))
        )
        meetings = visits.groupBy("shelf", "bundle").cogroup(
            copies.groupBy("shelf", "bundle")
        )
        return meetings.applyInArrow(scan, segments.MATCH_SCHEMA)

    def _by_shelf(self, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Each query with every ``shelf`` that holds some of its ``lists``, and each segment's.

        The shelves of a small index are only partly filled, so that every core gets some.
        """
        bounds = lengths_to_offsets(
            -(-self.list_sizes // segments.capacity(self.space))
        )
        tasks = _SHARDS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
        per_shelf = int(np.clip(bounds[-1] // tasks, 1, segments.SEGMENTS_PER_SHELF))

        def shelf(number: Column, part: Column | int) -> Column:
            return floor((get(lit(bounds), number.cast("int")) + part) / per_shelf)

        def ends(number: Column) -> tuple[Column, Column]:
            return shelf(number, 0), shelf(number + 1, -1)

        visited = flatten(transform("lists", lambda number: sequence(*ends(number))))
        here = F.filter("lists", lambda number: col("shelf").between(*ends(number)))
        visits = queries.withColumn("shelf", explode(array_distinct(visited)))
        return (
            visits.select("shelf", "id", "vector", "floor", here.alias("lists")),
            self.segments.withColumn("shelf", shelf(col("list"), col("part"))),
        )

    def _brute_force(self, sample: pa.Table, k: int) -> DataFrame:
        queries = segments.Vectors.of(self.space, sample)
        compare = partial(segments.compare_all, self.space, queries, k)
        return self.segments.select("list", "ids", "vectors").mapInArrow(
            compare, segments.MATCH_SCHEMA
        )

    def _probes_needed(self, sample: pa.Table, truth: pa.Table, recall: float) -> int:
        """How many of its nearest lists hold the wanted share of a query's true neighbours."""
        nearness = self.space.lists_by_nearness(self.space.matrix(sample["vector"]))
        places = dict(zip(sample["id"].to_pylist(), np.argsort(nearness, axis=1)))
        rows = zip(truth["query_id"].to_pylist(), truth["list"].to_pylist())
        needed = [places[query][home] + 1 for query, home in rows if query in places]
        return int(np.quantile(needed or [1], recall, method="higher"))


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Vectors in single precision stay so, which halves what is stored and shuffled."""
    single = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if single else "array<double>")
    rows = embeddings.select(col("vec_id").cast("long"), vector)
    finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    non_zero = exists("vector", lambda value: value != 0)
    return rows.toDF("id", "vector").filter(col("id").isNotNull() & finite & non_zero)


def _sample_by_id_hash(rows: DataFrame, size: int) -> pa.Table:
    """The rows whose ids hash lowest, in that order. Only the ids take part in the sort."""
    ids = rows.select("id").orderBy(xxhash64("id")).limit(size)
    chosen = rows.join(broadcast(ids), "id", "left_semi").withColumn(
        "draw", xxhash64("id")
    )
    return chosen.limit(size).toArrow().sort_by("draw")


def _rank_top_k(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return found.withColumn("rank", row_number().over(order)).filter(col("rank") <= k)


def _compute_recall(found: DataFrame, truth: pa.Table, query_ids: list[int]) -> float:
    pairs = zip(truth["query_id"].to_pylist(), truth["vec_id"].to_pylist())
    wanted = {pair for pair in pairs if pair[0] in query_ids}
    got = (
        found.filter(col("query_id").isin(query_ids))
        .select("query_id", "vec_id")
        .collect()
    )
    return len(wanted.intersection(map(tuple, got))) / len(wanted) if wanted else 1.0


def _apply_vector_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    def over_slices(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _VECTORS_PER_BATCH)
        return pa.concat_arrays(
            [compute(vectors.slice(at, _VECTORS_PER_BATCH)) for at in starts]
        )

    return arrow_udf(over_slices, result_type)("vector")


def _build_segments(rows: DataFrame, space: VectorSpace) -> DataFrame:
    def home(vectors: pa.Array) -> pa.Array:
        return pa.array(
            space.nearest_list(space.rotate_candidates(space.matrix(vectors)))
        )

    def pack(members: pa.Table) -> pa.Table:
        return segments.pack_segment(space, members)

    filed = store(rows.withColumn("list", _apply_vector_udf(home, "long")))
    parts = ceil(F.count("*") / segments.capacity(space)).alias("parts")
    dealt = filed.join(broadcast(filed.groupBy("list").agg(parts)), "list")
    dealt = dealt.withColumn("part", pmod(xxhash64("id"), "parts")).groupBy(
        "list", "part"
    )
    return dealt.applyInArrow(pack, segments.SEGMENT_SCHEMA)


def _route_queries(
    space: VectorSpace, list_sizes: np.ndarray, k: int, probes: int, vectors: pa.Array
) -> pa.Array:
    """The lists of each query's first pass, enough to hold ``k`` other rows, and of its second."""
    lists = space.lists_by_nearness(space.matrix(vectors))
    sizes = list_sizes[lists]
    place = np.arange(lists.shape[1])
    near = (place < probes * _FIRST_PASS_SHARE) | (
        np.cumsum(sizes, axis=1) - sizes <= k
    )
    passes = [chosen & (sizes > 0) for chosen in (near, ~near & (place < probes))]
    routes = [list_array(chosen.sum(axis=1), lists[chosen]) for chosen in passes]
    return pa.StructArray.from_arrays(routes, ["near", "far"])

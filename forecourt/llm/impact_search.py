"""Exact top-k inner product search using score-at-a-time evaluation of an impact-ordered index (Anh
and Moffat, "Pruned query evaluation using pre-computed impacts", SIGIR 2006).

A vector's *impact* in a dimension is that component quantized toward zero to one of 127 levels.
Vectors with the same impact in the same dimension form a *segment*. Scores are accumulated over
segments in descending order of absolute impact. A vector's unprocessed residual can change its
score by at most the residual norm times the query norm. A query terminates early once these bounds
exclude all but a few candidates from its top k, and those candidates are rescored exactly.

The index is sharded in shared storage, and is neither shuffled nor broadcast. Each task holds one
block of queries and scans a stripe of shards, one shard at a time. The current k-th best score is
carried across shards as a pruning threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.arrays import pack_arrays, concat_ranges, run_starts, unpack_arrays
from forecourt.llm.sharing import open_shared
from forecourt.sources.storage import qualify_path
from forecourt.sources.workspace import new_scratch_folder

QUANTIZATION_LEVELS = 127
SHARD_ROWS = 8192
BLOCK_ROWS = 1024

# Maximum shards per task, which limits recomputation after an executor is lost.
STRIPE_SHARDS = 4096
TASKS_PER_CORE = 2

# Number of queries scored together in one pass over a shard's segments.
QUERY_BATCH_SIZE = 256

# A query terminates early once at most RESCORED_PER_RESULT * k candidates remain.
RESCORED_PER_RESULT = 4

# Pruning is not worthwhile while residual norms exceed this fraction of the vector norms.
MAX_RESIDUAL_RATIO = 0.25


@dataclass(frozen=True)
class ImpactIndex:
    """A Parquet table in PyArrow-readable storage, partitioned by shard with one row per shard."""

    location: str
    shard_count: int


def quantize_vector(vector: Column | str, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null or not finite."""

    def quantize(x: Column) -> Column:
        return when(F.abs(x) < math.inf, floor(x.cast("double") * scale))

    return transform(vector, quantize)


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> ImpactIndex:
    """Index every valid row of ``vec_id`` and integer ``vector``, including duplicates.

    A row is invalid if its id, its vector or a component is null, or if its squared norm reaches
    2 ** 62, beyond which scores could overflow. Shorter vectors are padded with zeros.
    """
    vectors = _filter_valid_vectors(vectors)
    shard_count = max(1, math.ceil(vectors.count() / shard_rows))

    def build_shard(rows: pa.Table) -> pa.Table:
        shard = _Shard.of(
            rows["vec_id"].to_numpy(), _to_matrix(rows["vector"].combine_chunks())
        )
        return pa.table(
            {"shard": rows["shard"][:1], "content": [pack_arrays(vars(shard))]}
        )

    # Salt duplicate rows with a sequence number to spread them across shards and avoid skew.
    counts_df = vectors.groupBy("vec_id", "vector").count()
    salted_df = counts_df.select("vec_id", "vector", explode(sequence(lit(1), "count")))
    salted_df = salted_df.withColumn(
        "shard", pmod(xxhash64(*salted_df.columns), lit(shard_count))
    )
    shards = salted_df.groupBy("shard").applyInArrow(
        build_shard, "shard long, content binary"
    )
    location = new_scratch_folder(vectors.sparkSession)
    shards.write.partitionBy("shard").parquet(location)
    return ImpactIndex(qualify_path(vectors.sparkSession, location), shard_count)


def search_top_k(
    index: ImpactIndex, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the top k inner products per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries also have ``vec_id`` and ``vector`` columns, and never match rows with the same id. Ties
    are broken by ascending id. Invalid queries are dropped and the rest are deduplicated. Other
    columns are ignored. An empty index or empty query set returns no rows.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("variant", xxhash64("vec_id", "vector"))
    )
    block_count = max(1, math.ceil(queries.count() / block_rows))
    blocks = queries.groupBy(pmod("variant", lit(block_count)).alias("block")).agg(
        collect_list(struct("vec_id", "variant", "vector")).alias("queries")
    )

    # Use more stripes when there are few query blocks, to keep all cores busy.
    cores = queries.sparkSession.sparkContext.defaultParallelism
    stripe_count = min(
        index.shard_count, math.ceil(TASKS_PER_CORE * cores / block_count)
    )
    stripe_count = max(stripe_count, math.ceil(index.shard_count / STRIPE_SHARDS))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stripe, block in zip(batch["stripe"].to_pylist(), batch["queries"]):
                shards = _read_shards(
                    index.location, range(stripe, index.shard_count, stripe_count)
                )
                yield _search_shards(shards, block.values, k)

    candidates_df = (
        blocks.withColumn("stripe", explode(sequence(lit(0), lit(stripe_count - 1))))
        .withColumn("task", (col("block") * stripe_count + col("stripe")).cast("int"))
        .repartitionById(block_count * stripe_count, "task")
        .mapInArrow(
            search_partition, "query_id long, variant long, vec_id long, score long"
        )
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        desc("score"), "vec_id"
    )
    ranked_df = candidates_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.where(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class _Shard:
    """An impact-ordered index over a subset of the vectors.

    Attributes:
        vec_ids, vectors: the original rows, for exact rescoring.
        postings: row indices, concatenated in segment order.
        segments: each segment's dimension, impact and postings range, in descending order of
            absolute impact.
        tier_ends: segment offsets at each halving of the impact, where pruning is attempted.
        rests: each vector's residual norm after each tier.
    """

    vec_ids: np.ndarray
    vectors: np.ndarray
    postings: np.ndarray
    segments: np.ndarray
    tier_ends: np.ndarray
    rests: np.ndarray

    @classmethod
    def of(cls, vec_ids: np.ndarray, vectors: np.ndarray) -> "_Shard":
        max_abs = int(np.abs(vectors).max(initial=1))
        step = math.ceil(max_abs / QUANTIZATION_LEVELS)
        levels = np.abs(vectors) // step
        impacts = np.sign(vectors) * levels * step
        rows, dimensions = np.nonzero(impacts)
        values = impacts[rows, dimensions]
        order = np.lexsort((values, dimensions, -np.abs(values)))
        rows, dimensions, values = rows[order], dimensions[order], values[order]
        starts = np.flatnonzero(run_starts(dimensions, values))
        ends = starts + np.diff(starts, append=len(rows))
        tier_cutoffs = 2 ** np.arange(QUANTIZATION_LEVELS.bit_length())[::-1]
        return cls(
            vec_ids,
            vectors.astype(np.min_scalar_type(-max_abs - 1)),
            rows.astype(np.min_scalar_type(len(vectors))),
            np.column_stack([dimensions[starts], values[starts], starts, ends]),
            np.array(
                [
                    (np.abs(values[starts]) >= cutoff * step).sum()
                    for cutoff in tier_cutoffs
                ]
            ),
            np.array(
                [
                    _row_norms(vectors - impacts * (levels >= cutoff))
                    for cutoff in tier_cutoffs
                ]
            ),
        )

    def possible_members(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and the candidate rows that could still be in its top k.

        ``min_scores`` are per-query scores already reached by k vectors in other shards.
        """
        min_scores = (
            np.full(len(queries), -np.inf) if min_scores is None else min_scores
        )
        norms = _row_norms(self.vectors)
        query_norms = _row_norms(queries)
        score_bound = max(norms.max(), 1) * max(query_norms.max(), 1)
        weights = queries.T.astype(
            np.min_scalar_type(-int(1.01 * score_bound) - 2), order="C"
        )
        scores = np.zeros((len(norms), len(queries)), dtype=weights.dtype)
        active = np.arange(len(queries))
        tiers = np.split(self.segments, self.tier_ends[:-1])
        for tier_number, (tier, residual_norms) in enumerate(
            zip(tiers, self.rests), start=1
        ):
            for dimension, impact, start, end in tier.tolist():
                scores[self.postings[start:end]] += impact * weights[dimension]
            is_last = tier_number == len(tiers)
            if residual_norms.sum() > MAX_RESIDUAL_RATIO * norms.sum() and not is_last:
                continue
            # The second term covers floating-point rounding error in the bounds.
            error_bounds = (
                np.outer(query_norms[active], residual_norms) + 1e-9 * score_bound
            )
            partial_scores = scores.T.astype(float, order="C")
            partial_scores[query_ids[active, None] == self.vec_ids] = -np.inf
            kth = max(len(norms) - k, 0)
            thresholds = np.maximum(
                np.partition(partial_scores - error_bounds, kth)[:, kth],
                min_scores[active],
            )
            is_candidate = partial_scores + error_bounds > thresholds[:, None]
            is_done = is_last | (is_candidate.sum(axis=1) <= RESCORED_PER_RESULT * k)
            yield from zip(active[is_done], map(np.flatnonzero, is_candidate[is_done]))
            if is_done.all():
                return
            active, scores, weights = (
                a.compress(~is_done, -1) for a in (active, scores, weights)
            )


def _read_shards(location: str, shard_ids: range) -> Iterator[_Shard]:
    """Read the given shards, skipping empty ones (no directory). Raise if the index is missing."""
    file_system, folder = open_shared(location)
    if file_system.get_file_info(folder).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"this executor does not see the index at {location}")
    for shard_id in shard_ids:
        selector = fs.FileSelector(f"{folder}/shard={shard_id}", allow_not_found=True)
        for file in file_system.get_file_info(selector):
            if file.base_name.startswith("part-"):
                for content in pq.ParquetFile(file.path, filesystem=file_system).read()[
                    "content"
                ]:
                    yield _Shard(**unpack_arrays(content.as_py()))


def _search_shards(
    shards: Iterator[_Shard], block: pa.StructArray, k: int
) -> pa.RecordBatch:
    """Return each query's exact top k across the given shards."""
    ids, variants, vectors = block.flatten()
    # Running top k per query: row 0 holds the ids and row 1 holds their scores.
    top_k = [np.zeros((2, 0), np.int64)] * len(block)
    for shard in shards:
        queries = _to_matrix(vectors, shard.vectors.shape[1])
        min_scores = np.array(
            [hits[1, -1] if hits.shape[1] == k else -np.inf for hits in top_k]
        )
        for start in range(0, len(block), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            candidates = shard.possible_members(
                ids[batch].to_numpy(), queries[batch], k, min_scores[batch]
            )
            for query_index, rows in (
                (start + offset, rows) for offset, rows in candidates
            ):
                rescored = [
                    shard.vec_ids[rows],
                    shard.vectors[rows] @ queries[query_index],
                ]
                merged = np.hstack([top_k[query_index], rescored])
                top_k[query_index] = merged[:, np.lexsort((merged[0], -merged[1]))[:k]]
    query_indices = np.arange(len(block)).repeat([hits.shape[1] for hits in top_k])
    columns = [ids.take(query_indices), variants.take(query_indices), *np.hstack(top_k)]
    return pa.record_batch(columns, ["query_id", "variant", "vec_id", "score"])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.where(col("vec_id").isNotNull() & (squared_norm < 2.0**62))


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.norm(matrix.astype(float), axis=1)


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), dtype=np.int64)
    matrix[np.arange(len(vectors)).repeat(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten()
    )
    return matrix[:, :width]

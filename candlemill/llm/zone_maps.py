"""Zone maps of Hilbert-ordered vector blocks, and nearest-centroid search pruned by their bounding boxes.

The Hilbert curve preserves locality, so each block has a small bounding box and few candidate centroids. Pruning is
effective when the vectors are clustered or have low intrinsic dimensionality. When they are spread uniformly over
many dimensions, most centroids remain candidates; the result is exact either way.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import from_bytes
from candlemill.llm.hilbert import hilbert_keys
from candlemill.runtime import materialize_as_table

# Approximate size of a Hilbert key in bits, divided among the dimensions.
_KEY_BITS = 512
_BLOCK_SCHEMA = "ids array<long>, low array<long>, high array<long>, components binary"


def build_zone_map(
    vectors: DataFrame, dimensions: int, rows_per_block: int
) -> DataFrame:
    """Write ``vec_id`` and ``vector`` in Hilbert order, as blocks of ``ids``, ``low``, ``high`` and ``components``.

    Rows are range-partitioned by Hilbert key and id, so even duplicate vectors are spread across tasks. Components
    are packed as bytes because Spark reads thousands of blocks at once and an array takes ten times the memory.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix, offsets = _to_matrix(batch["vector"], dimensions), np.arange(
                0, len(batch), rows_per_block
            )
            ids = pa.ListArray.from_arrays(
                np.append(offsets, len(batch)), batch["vec_id"]
            )
            bounds = (
                pa.array(list(ufunc.reduceat(matrix, offsets)))
                for ufunc in (np.minimum, np.maximum)
            )
            components = pa.array(
                map(_pack_integers, np.split(matrix, offsets[1:])), pa.binary()
            )
            yield pa.record_batch(
                [ids, *bounds, components], names=["ids", "low", "high", "components"]
            )

    keyed_df = vectors.withColumn("position", _curve_position(vectors, dimensions))
    sorted_df = keyed_df.repartitionByRange("position", "vec_id").sortWithinPartitions(
        "position", "vec_id"
    )
    return materialize_as_table(
        sorted_df.select("vec_id", "vector").mapInArrow(pack_blocks, _BLOCK_SCHEMA)
    )


@dataclass(frozen=True)
class VectorBlock:
    """A matrix of row vectors with their ids and per-dimension minimum and maximum."""

    ids: pa.Array
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def candidates(self, centroids: np.ndarray) -> np.ndarray:
        """Return the indices of centroids that may be nearest to a point in the bounding box, including ties."""
        low, high, centroids = self._exact(centroids, self.low, self.high, centroids)
        min_distances = (
            np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2
        ).sum(axis=1)
        max_distances = (np.maximum(centroids - low, high - centroids) ** 2).sum(axis=1)
        indices = np.flatnonzero(min_distances <= max_distances.min())
        best = centroids[max_distances.argmin()]
        # Also prune a candidate if the minimax centroid is closer even at the candidate's most favourable corner.
        corners = np.where(centroids[indices] > best, high, low)
        return indices[
            ((corners - centroids[indices]) ** 2).sum(axis=1)
            <= ((corners - best) ** 2).sum(axis=1)
        ]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index and squared distance. Ties go to the lowest index."""
        indices = self.candidates(centroids)
        vectors, candidates = self._exact(
            centroids[indices], self.vectors, centroids[indices]
        )
        distances = (candidates**2).sum(axis=1) - 2 * np.einsum(
            "ij,kj->ik", vectors, candidates
        )
        return indices[distances.argmin(axis=1)], distances.min(axis=1) + (
            vectors**2
        ).sum(axis=1)

    def sums(
        self, assignments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids, sizes and vector sums of the clusters present in ``assignments``."""
        cluster_ids, sizes = np.unique(assignments, return_counts=True)
        (grouped,) = self._exact(self.low, self.vectors[np.argsort(assignments)])
        return cluster_ids, sizes, np.add.reduceat(grouped, np.cumsum(sizes) - sizes)

    def _exact(self, points: np.ndarray, *arrays: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return ``arrays``, cast to Python integers if distances from the box to ``points`` could overflow int64."""
        max_abs = max(
            int(self.high.max()),
            int(points.max()),
            -int(self.low.min()),
            -int(points.min()),
        )
        return (
            arrays
            if len(self.low) * (2 * max_abs) ** 2 < 2**63
            else tuple(array.astype(object) for array in arrays)
        )


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[VectorBlock]:
    """Deserialize zone map rows into vector blocks within a Spark task."""
    for batch in batches:
        for row in range(len(batch)):
            ids, low, high = (
                batch[name][row].values for name in ("ids", "low", "high")
            )
            packed = batch["components"][row].as_buffer()
            components = np.frombuffer(
                packed, f"<i{packed.size // len(ids) // len(low)}"
            ).astype(np.int64)
            yield VectorBlock(
                ids, components.reshape(len(ids), -1), low.to_numpy(), high.to_numpy()
            )


def _pack_integers(values: np.ndarray) -> bytes:
    byte_width = np.min_scalar_type(min(values.min(), ~values.max(), -1)).itemsize
    return values.astype(f"<i{byte_width}").tobytes()


def _curve_position(vectors: DataFrame, dimensions: int) -> Column:
    """Return the Hilbert key of ``vector`` within the minimum bounding cube of ``vectors``."""
    components = vectors.select(F.posexplode("vector").alias("axis", "value"))
    ranges = (
        components.groupBy("axis")
        .agg(F.min("value"), F.max("value"))
        .toArrow()
        .sort_by("axis")
    )
    low, high = (bounds.to_numpy().astype(np.float64) for bounds in ranges.columns[1:])
    bits = min(max(_KEY_BITS // dimensions, 2), 16)
    extent = (high - low).max(initial=0) + 1

    @F.arrow_udf("binary")
    def compute_hilbert_key(vector: pa.Array) -> pa.Array:
        keys = hilbert_keys(
            np.minimum(
                (_to_matrix(vector, dimensions) - low) / extent * 2**bits, 2**bits - 1
            ),
            bits,
        )
        return from_bytes(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]).cast(
            pa.binary()
        )

    return compute_hilbert_key("vector")


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimensions)

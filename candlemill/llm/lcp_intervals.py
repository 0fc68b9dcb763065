"""Compute each suffix's longest earlier match (longest previous factor) from LCP intervals.

Suffixes that share their first n symbols form an interval of the suffix array. The length of a suffix's longest
earlier match is the depth of the narrowest interval that also contains an earlier suffix. It can be found from the
nearest earlier suffix on either side (Crochemore and Ilie, 2008).

The array is processed in blocks. When an interval reaches a block boundary, only its earliest suffix remains
unresolved (``open``). Unresolved suffixes from multiple blocks are merged into one block at the next level.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.frames import union_by_name
from candlemill.llm.suffix_array import lcp_array, sort_suffixes
from candlemill.runtime import materialize_as_table

_UNKNOWN_DEPTH = 2**62


def find_earlier_matches(
    symbols_df: DataFrame, block_size: int = 16_384, fan_in: int = 1024
) -> DataFrame:
    """Return ``sequence``, ``position``, ``length`` and ``source`` for each suffix with an earlier match.

    Occurrences are ordered by sequence, then by position. ``length`` is the length of the longest earlier match, and
    ``source`` is the sequence and position of one such match.
    """
    suffixes_df = sort_suffixes(symbols_df)
    n_suffixes = suffixes_df.count()
    entries_df = lcp_array(suffixes_df)
    span = block_size
    resolved_dfs = []
    while True:
        level_df = materialize_as_table(
            _search_blocks(entries_df, span, is_last=span >= n_suffixes)
        )
        resolved_dfs.append(
            level_df.filter("NOT open").select("rank", "first", "depth", "source")
        )
        if span >= n_suffixes:
            break
        entries_df = level_df.filter("open").select("rank", "first", "lcp")
        span = span * fan_in
    is_first = "first = struct(sequence, position)"
    matches_df = suffixes_df.join(union_by_name(resolved_dfs), "rank").selectExpr(
        "sequence",
        "position",
        f"if({is_first}, depth, length) AS length",
        f"if({is_first}, source, first) AS source",
    )
    return matches_df.filter("length > 0")


def _search_blocks(entries_df: DataFrame, span: int, is_last: bool) -> DataFrame:
    def search(block: pa.Table) -> pa.Table:
        return _find_block_matches(
            block.sort_by("rank"), 0 if is_last else _UNKNOWN_DEPTH
        )

    row_number = F.row_number().over(Window.partitionBy("block").orderBy("first"))
    blocks = (
        entries_df.withColumn("block", F.expr(f"rank div {span}"))
        .withColumn("age", row_number)
        .groupBy("block")
    )
    dtype = entries_df.schema["first"].dataType.simpleString()
    return blocks.applyInArrow(
        search,
        f"rank long, first {dtype}, lcp long, depth long, source {dtype}, open boolean",
    )


def _find_block_matches(block: pa.Table, lcp_after: int) -> pa.Table:
    """Find each entry's longest match in the block, and mark it ``open`` if another block may hold a longer one."""
    order = block["age"].to_numpy().tolist()
    lcp = block["lcp"].to_numpy().copy()
    last_index = len(block) - 1
    left, left_depth = _find_previous_smaller(order, lcp.tolist())
    right, right_depth = (
        arr[::-1]
        for arr in _find_previous_smaller(
            order[::-1], [lcp_after, *lcp[:0:-1].tolist()]
        )
    )
    left_match_len = left_depth * (left >= 0)
    right_match_len = right_depth * (right >= 0)
    depth = np.maximum(left_match_len, right_match_len)
    source_indices = np.where(
        left_match_len >= right_match_len, left, last_index - right
    ).clip(0)
    is_open = np.maximum(left_depth, right_depth) > depth
    if (open_indices := np.flatnonzero(is_open)).size:
        lcp[open_indices] = np.minimum.reduceat(
            lcp[: open_indices[-1] + 1], [0, *(open_indices[:-1] + 1)]
        )
    columns = {
        "lcp": lcp,
        "depth": depth,
        "source": block["first"].take(source_indices),
        "open": is_open,
    }
    return pa.table({"rank": block["rank"], "first": block["first"]} | columns)


def _find_previous_smaller(
    values: list[int], lcp: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each entry's previous smaller value (or -1) and the minimum LCP over that range."""
    prev_indices, depths = [], []
    for index, (value, depth) in enumerate(zip(values, lcp, strict=True)):
        prev_index = index - 1
        while prev_index >= 0 and values[prev_index] > value:
            depth = min(depth, depths[prev_index])
            prev_index = prev_indices[prev_index]
        prev_indices.append(prev_index)
        depths.append(depth)
    return np.array(prev_indices, np.int64), np.array(depths, np.int64)

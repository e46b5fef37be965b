"""Filter a large table by key without shuffling the whole table.

Small key sets are broadcast. For large ones Spark would shuffle both sides, so a Bloom filter of the
keys is built at run time and applied before the join. Only the rows that pass it are shuffled, and
the exact join then removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    col,
    expr,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from duebook.operators.merging import among, difference, without
from duebook.operators.skew import skew_join
from duebook.sources.files import input_bytes
from duebook.sources.scratch import materialize

# A block is one 64-bit integer. Sixteen bits per key give a false positive rate of about 0.5%.
_KEYS_PER_BLOCK = 4
_BITS_SET_PER_KEY = 5
# 64 MB. Beyond 33 million keys the false positive rate rises, which costs time but not correctness.
_MAX_BLOCKS = 2**23
_BLOCKS_PER_PAGE = 2**10
# Minimum in-memory row size of a key. In a Parquet file a key can compress to less than a byte.
_ROW_BYTES = 16
# Count the keys only when their file size exceeds this fraction of the broadcast threshold.
_COUNT_SAMPLE_FRACTION = 1 / 64


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _block_and_mask(key: Sequence[str], num_blocks: int) -> tuple[Column, Column]:
    key_hash = xxhash64(*key)
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_SET_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    block_index = (shiftrightunsigned(key_hash, 32) % num_blocks).cast("int")
    return block_index, reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


class BloomFilter:
    """A blocked Bloom filter, stored as one row and passed to tasks as a scalar subquery."""

    def __init__(self, keys_df: DataFrame):
        self._key = keys_df.columns
        self.key_count = keys_df.count()
        self._blocks = min(self.key_count // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
        empty_blocks_df = keys_df.sparkSession.range(self._blocks).selectExpr(
            "int(id) AS block", "0L AS bits"
        )
        self._stored = materialize(
            empty_blocks_df.union(
                keys_df.select(*_block_and_mask(self._key, self._blocks))
            )
            .groupBy("block")
            .agg(expr("bit_or(bits) AS bits"))
            .groupBy(expr(f"block div {_BLOCKS_PER_PAGE} AS page"))
            .agg(expr("sort_array(collect_list(struct(block, bits))).bits AS bits"))
            .agg(
                expr(
                    "flatten(sort_array(collect_list(struct(page, bits))).bits) AS bits"
                )
            ),
            "bloom_filter",
        )

    def may_hold(self) -> Column:
        """Return a non-null predicate that is true for all matching keys and a few false positives."""
        block_index, mask = _block_and_mask(self._key, self._blocks)
        return (
            bitwise_not(get(self._stored.scalar(), block_index))
            .bitwiseAND(mask)
            .eqNullSafe(0)
        )


class HashBloomFilter:
    """A Bloom filter of the 64-bit hashes in the single-column DataFrame ``hashes_df``."""

    def __init__(self, hashes_df: DataFrame):
        self._filter = BloomFilter(materialize(hashes_df.toDF("_digest"), "digests"))

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches on ``hash_col``."""
        # A deterministic column would be inlined into the filter and recomputed for every bit tested.
        # Referencing the partition ID prevents that, and later filters see only the rows that pass.
        hashed_df = df.withColumn("_digest", when(spark_partition_id() >= 0, hash_col))
        might_contain = self._filter.may_hold()
        return hashed_df.filter(might_contain).drop("_digest"), hashed_df.filter(
            ~might_contain
        ).drop("_digest")


def exceeds_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the total size of the input files of ``df`` exceeds the broadcast threshold."""
    return input_bytes(df) > max(_get_broadcast_threshold(df), 0)


def sparse_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute ``difference`` for inputs that are cheap to rescan and have most rows in common.

    Large inputs are first compared by a 64-bit hash of each row. Only the rows whose hashes do not
    cancel out are shuffled in full.
    """
    if not (
        exceeds_broadcast_threshold(old_df) and exceeds_broadcast_threshold(new_df)
    ):
        return difference(old_df, new_df)
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in old_df.columns)})"
    )
    unmatched_df = difference(
        *(df.select(row_hash.alias("digest")) for df in (old_df, new_df))
    )
    changed_filter = HashBloomFilter(unmatched_df.select("digest"))
    return difference(
        *(changed_filter.split(df, row_hash)[0] for df in (old_df, new_df))
    )


class KeySet:
    """Join keys that are cheap to rescan, such as columns of a stored table. Duplicates are allowed."""

    def __init__(self, keys_df: DataFrame):
        self._given = keys_df
        self._limit = _get_broadcast_threshold(keys_df)

    @classmethod
    def of(cls, keys_df: DataFrame) -> KeySet:
        """Create a key set from keys that are expensive to compute, materializing them first."""
        return cls(materialize(keys_df, "keys"))

    @cached_property
    def _is_large(self) -> bool:
        size_bytes = input_bytes(self._given)
        if size_bytes <= self._limit * _COUNT_SAMPLE_FRACTION:
            return False
        return (
            size_bytes > self._limit or self._given.count() * _ROW_BYTES > self._limit
        )

    @cached_property
    def keys(self) -> DataFrame:
        """The keys, deduplicated to avoid skew if they are large enough to be shuffled."""
        return (
            materialize(self._given.distinct(), "keys")
            if self._is_large
            else self._given
        )

    @cached_property
    def _filter(self) -> BloomFilter | None:
        return BloomFilter(self.keys) if self._is_large else None

    @cached_property
    def _are_many(self) -> bool:
        return (
            self._filter is not None
            and self._filter.key_count * _ROW_BYTES > self._limit
        )

    @cached_property
    def _joined(self) -> DataFrame:
        """The keys, with a sort-merge join hint if there are too many to broadcast.

        Spark estimates size from the files, so it would broadcast a large key set that compresses well.
        """
        return self.keys.hint("merge") if self._are_many else self.keys

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, matching key columns by name (semi join)."""
        return among(
            df.filter(self._filter.may_hold()) if self._filter else df, self._joined
        )

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set. Rows the Bloom filter rejects skip the anti join."""
        if self._filter is None:
            return without(df, self.keys)
        might_contain = self._filter.may_hold()
        return df.filter(~might_contain).union(
            without(df.filter(might_contain), self._joined)
        )

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is in the set.

        Intended for inputs that have repeated keys and are cheap to rescan. For large key sets, a
        first pass over the distinct keys of ``df`` finds the Bloom filter's false positives. The
        filter and that short list then give an exact result without shuffling ``df``.
        """
        key = self.keys.columns
        if not self._are_many:
            members_df = self.keys.distinct().withColumn(flag_column, lit(True))
            return skew_join(df, members_df, key, "left").withColumn(
                flag_column, col(flag_column).isNotNull()
            )
        key_not_null = expr(" AND ".join(f"{column} IS NOT NULL" for column in key))
        might_contain = key_not_null & self._filter.may_hold()
        candidate_keys_df = df.select(*key).filter(might_contain).distinct()
        false_positives_df = materialize(
            without(candidate_keys_df, self._joined), "stray_keys"
        )
        if false_positives_df.isEmpty():
            return df.withColumn(flag_column, might_contain)
        flagged_df = skew_join(
            df, false_positives_df.withColumn(flag_column, lit(False)), key, "left"
        )
        return flagged_df.withColumn(
            flag_column, might_contain & col(flag_column).isNull()
        )

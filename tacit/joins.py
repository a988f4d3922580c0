"""Join helpers: salting for skewed keys, bitmap prefiltering, and bucketed tables that join without a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacit.frames import CountedFrame, materialize_with_metrics
from tacit.session import new_scratch_path
from tacit.settings import TaskLimits

# A key is hot if it exceeds both this row count and 1 / MAX_HOT_KEYS of the rows, which caps the number of hot keys.
HOT_KEY_MIN_ROWS = 100
MAX_HOT_KEYS = 100_000

# Target number of keys per 64-bit bitmap slot, until the bitmap reaches its maximum size.
KEYS_PER_SLOT = 4


def skew_join(
    facts: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    salt_by: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a dimension table with few rows per key, salting hot keys to spread them across tasks.

    A first pass counts fact rows per value of the first join key. If ``facts`` is expensive to scan twice, pass
    ``like``, a DataFrame with the same key values, to count instead. Fact rows with a hot key are salted by partition
    id and the ``salt_by`` column, and matching ``dim`` rows are replicated once per salt. The join is null-safe.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hash_col, num_salts_col, salt_col = (
        unique_column_name(name, facts, dim) for name in ("slot", "salts", "salt")
    )
    # Cast to a common type: equal numbers of different widths match in a join but hash differently.
    key_hash = F.xxhash64(
        F.col(keys[0]).try_cast(dim.select(keys[0]).schema[0].dataType)
    )
    counts = (facts if like is None else like).groupBy(key_hash.alias(hash_col)).count()
    counts, metrics = materialize_with_metrics(
        counts.filter(F.col("count") > HOT_KEY_MIN_ROWS), rows=F.sum("count")
    )
    if metrics["rows"]:
        threshold = max(HOT_KEY_MIN_ROWS, metrics["rows"] / MAX_HOT_KEYS)
        hot_keys = counts.filter(F.col("count") > threshold).select(
            hash_col, F.ceil(F.col("count") / threshold).alias(num_salts_col)
        )
        facts, dim = (
            df.withColumn(hash_col, key_hash).join(
                F.broadcast(hot_keys), hash_col, "left"
            )
            for df in (facts, dim)
        )
        num_salts = F.coalesce(num_salts_col, F.lit(1))
        facts = facts.withColumn(
            salt_col, F.pmod(F.xxhash64(salt_by, F.spark_partition_id()), num_salts)
        ).drop(hash_col, num_salts_col)
        dim = dim.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).drop(hash_col, num_salts_col)
        keys.append(salt_col)
    key_aliases = {key: unique_column_name(f"their_{key}", facts, dim) for key in keys}
    join_conditions = [
        F.col(left_key).eqNullSafe(F.col(right_key))
        for left_key, right_key in key_aliases.items()
    ]
    return facts.join(dim.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        salt_col, *key_aliases.values()
    )


def broadcast_or_skew_join(
    facts: DataFrame,
    dim: DataFrame,
    dim_size: int,
    on: str | Sequence[str],
    salt_by: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if ``dim`` is small, and ``skew_join`` otherwise. ``dim`` must not have null keys.

    ``dim_size`` is an upper bound on the row count for a narrow table, or on the total number of values for a wide one.
    """
    if dim_size > TaskLimits.of(facts.sparkSession).broadcast_rows:
        return skew_join(facts, dim, on, salt_by, how, like)
    return facts.join(F.broadcast(dim), on if isinstance(on, str) else list(on), how)


def bitmap_prefilter(
    facts: DataFrame, keys: CountedFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``facts`` to rows that may match ``keys``, without shuffling them. Follow this with an exact join.

    The keys are hashed into a broadcast bitmap of bounded size. As with a Bloom filter, the false positive rate
    rises as the bitmap fills. The join keys must have the same types on both sides.
    """
    bitmap_df, might_match = _attach_key_bitmap(facts, keys, on)
    return bitmap_df.filter(might_match).select(*facts.columns)


def prefiltered_anti_join(
    facts: DataFrame, excluded: CountedFrame, on: Sequence[str]
) -> DataFrame:
    """Anti-join, shuffling only rows that pass the bitmap prefilter. Scans ``facts`` twice and puts the keys first."""
    if excluded.total <= TaskLimits.of(facts.sparkSession).broadcast_rows:
        return facts.join(F.broadcast(excluded.rows), list(on), "left_anti")
    bitmap_df, might_match = _attach_key_bitmap(facts, excluded, on)
    false_positives = (
        bitmap_df.filter(might_match)
        .select(*facts.columns)
        .join(excluded.rows, list(on), "left_anti")
    )
    return false_positives.unionByName(
        bitmap_df.filter(~might_match).select(*facts.columns)
    )


def _attach_key_bitmap(
    facts: DataFrame, keys: CountedFrame, on: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Join each fact row to its slot of the key bitmap. Also return a predicate that tests the row's bit."""
    num_slots = max(
        1,
        min(
            keys.total // KEYS_PER_SLOT,
            TaskLimits.of(facts.sparkSession).broadcast_rows,
        ),
    )
    slot_col, bits_col = (unique_column_name(name, facts) for name in ("slot", "bits"))
    slot_index = F.pmod(F.shiftright(F.xxhash64(*on), 6), F.lit(num_slots))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.xxhash64(*on).bitwiseAND(63).cast("int")
    )
    bitmap = keys.rows.groupBy(slot_index.alias(slot_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    joined_df = facts.withColumn(slot_col, slot_index).join(
        F.broadcast(bitmap), slot_col, "left"
    )
    return joined_df, F.coalesce(bits_col, F.lit(0)).bitwiseAND(bit_mask) != 0


def write_bucketed(
    frame: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Write ``frame`` to bucketed scratch Parquet so that later joins and aggregations on ``keys`` never shuffle it."""
    spark = frame.sparkSession
    table_name = f"tacit_{uuid.uuid4().hex}"
    writer = frame.write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=new_scratch_path(spark, "buckets"),
        compression="zstd",
    )
    bucketed_df = spark.table(table_name)
    # Bucketing requires a catalog table. The entry is not needed once resolved, and dropping it keeps the data files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def unique_column_name(base_name: str, *frames: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``frames``."""
    existing_names = {name.lower() for frame in frames for name in frame.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name

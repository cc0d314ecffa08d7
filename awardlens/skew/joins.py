"""Skew-resistant joins between a large DataFrame and a lookup table whose size is only known at run time."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from awardlens.session import parse_byte_size
from awardlens.sources.scratch import observe_metrics, stash, materialize_with_metrics

# Maximum number of rows from one group that a single task processes.
GROUP_LIMIT = 100_000

# Fraction of rows sampled to detect hot keys.
_PROBE_FRACTION = 0.01
# A key is salted until no part exceeds the average shuffle partition size divided by this factor.
_PARTS_PER_PARTITION = 4
# Number of words in the bitmap (a blocked Bloom filter) for a large lookup. Caps the (index, bits) pairs broadcast.
_SIEVE_WORDS = 1 << 20
# Number of bits that a key sets in its word. With three, ten million keys give about 6% false positives.
_SIEVE_BITS = 3
_NESTED = (ArrayType, MapType, StructType)


@dataclass(frozen=True)
class Lookup:
    """A materialized table and its estimated in-memory size in bytes, which is 0 only if it is empty."""

    table: DataFrame
    size: int

    @property
    def fits(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.size <= max(broadcast_limit(self.table.sparkSession), 0)


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size: a fixed cost per column plus the length of string and nested values."""
    size = F.lit(16 * len(rows.columns)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, *_NESTED)):
            text = (
                F.to_json(field.name)
                if isinstance(field.dataType, _NESTED)
                else F.col(field.name)
            )
            size += F.coalesce(F.octet_length(text), F.lit(0))
    return size


def as_lookup(rows: DataFrame) -> Lookup:
    """Materialize ``rows`` as a lookup and estimate its size."""
    table, metrics = materialize_with_metrics(
        rows, size=F.sum(estimate_row_bytes(rows))
    )
    return Lookup(table, metrics["size"] or 0)


def lookup_from_materialized(table: DataFrame) -> Lookup:
    """Wrap an already materialized table as a lookup and estimate its size."""
    (size,) = table.agg(F.sum(estimate_row_bytes(table))).first()
    return Lookup(table, size or 0)


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def join_lookup(
    rows: DataFrame,
    lookup: Lookup,
    on: Sequence[str],
    how: str = "inner",
    keys: DataFrame | None = None,
    condition: Column | None = None,
    shares: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that avoids skew from hot keys in ``rows``.

    Rows match if they are equal in the ``on`` columns and meet the ``condition``, if any.

    A lookup within the session's broadcast threshold is broadcast. A larger one uses a shuffle
    join in which each hot key is salted in proportion to its row count. ``keys`` may supply the join
    columns of ``rows`` from a cheaper plan; it is only used to detect hot keys. That scan is
    skipped if ``shares`` lists the frequent keys with their ``share`` of the rows.
    """
    on = list(on)
    if lookup.fits:
        return _join(rows, F.broadcast(lookup.table), on, how, condition)
    if shares is None:
        # In a small sample even two rows are a large share, so cap a key's salts at its sampled row count.
        hot_keys = _find_hot_keys(
            _sample_key_frequencies(rows if keys is None else keys, on), F.col("count")
        )
    else:
        hot_keys = _find_hot_keys(
            shares.groupBy(F.xxhash64(*on).alias("_key_hash")).agg(
                F.sum("share").alias("share")
            )
        )
    # Salting by input partition also spreads exact duplicates, reads no column, and is stable across task retries.
    salted = _with_salt(rows, hot_keys, on, F.pmod(F.spark_partition_id(), "_salts"))
    replicated = _with_salt(
        lookup.table, hot_keys, on, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return _join(salted, replicated.hint("merge"), [*on, "_salt"], how, condition).drop(
        "_salt"
    )


def join_selective(
    rows: DataFrame, lookup: Lookup, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or semi :func:`join_lookup` where few rows are expected to match.

    If the lookup is too large to broadcast, the rows are prefiltered with a bitmap of its key hashes,
    so the shuffle is closer in size to the result than to the full table.
    """
    return join_lookup(
        rows if lookup.fits else bitmap_prefilter(rows, lookup.table, on),
        lookup,
        on,
        how,
    )


def anti_join_selective(
    rows: DataFrame, lookup: Lookup, on: Sequence[str], condition: Column | None = None
) -> DataFrame:
    """Perform an anti :func:`join_lookup` that is expected to remove few rows from a materialized table.

    If the lookup is too large to broadcast, rows ruled out by a bitmap of its key hashes bypass
    the join, so only rows with a key in the lookup and some false positives are shuffled.
    """
    if not lookup.size:
        return rows
    candidates = rows if lookup.fits else bitmap_prefilter(rows, lookup.table, on)
    unmatched = join_lookup(candidates, lookup, on, "left_anti", condition=condition)
    return (
        unmatched
        if lookup.fits
        else unmatched.unionByName(
            bitmap_prefilter(rows, lookup.table, on, "left_anti")
        )
    )


def bitmap_prefilter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Join ``rows`` to a broadcast Bloom filter of ``keys`` without shuffling the rows. False positives can occur."""
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _SIEVE_BITS), F.lit(_SIEVE_WORDS))
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (_bit_mask(F.shiftright(key_hash, 6 * i)) for i in range(_SIEVE_BITS)),
    )
    keys = keys.select(
        *(F.col(name).try_cast(rows.schema[name].dataType).alias(name) for name in on)
    )
    bitmap = keys.groupBy(word_index.alias("_sieve_word")).agg(
        F.bit_or(mask).alias("_sieve_bits")
    )
    might_match = (word_index == F.col("_sieve_word")) & (
        mask.bitwiseAND(F.bitwise_not("_sieve_bits")) == 0
    )
    return rows.join(F.broadcast(bitmap), might_match, how)


def with_bitmap_match_flag(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` that is true for rows that pass :func:`bitmap_prefilter`."""
    flagged = bitmap_prefilter(rows, keys, on, "left").withColumn(
        name, F.col("_sieve_word").isNotNull()
    )
    return flagged.drop("_sieve_word", "_sieve_bits")


def bitmap_anti_join(
    rows: DataFrame, excluded_ids: DataFrame, id_column: str
) -> DataFrame:
    """Perform an exact anti join on a sequential ID. At one bit per ID, 64 million IDs can be broadcast."""
    word_index = F.shiftright(id_column, 6)
    mask = _bit_mask(F.col(id_column))
    bitmap = excluded_ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    bitmap, metrics = materialize_with_metrics(bitmap, words=F.count("*"))
    bitmap = bitmap.hint("broadcast" if metrics["words"] <= _SIEVE_WORDS else "merge")
    return rows.join(
        bitmap,
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0),
        "left_anti",
    )


def _bit_mask(value: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def _join(
    rows: DataFrame, table: DataFrame, on: list[str], how: str, condition: Column | None
) -> DataFrame:
    if condition is None:
        return rows.join(table, on, how)
    right_keys = {name: f"_their_{name}" for name in on}
    key_conditions = [F.col(name) == F.col(right_keys[name]) for name in on]
    return rows.join(
        table.withColumnsRenamed(right_keys), [*key_conditions, condition], how
    ).drop(*right_keys.values())


def _sample_key_frequencies(rows: DataFrame, on: list[str]) -> DataFrame:
    """Return each repeated key's ``count`` and ``share`` in a sample. This affects partitioning, never results."""
    hashes = rows.select(F.xxhash64(*on).alias("_key_hash")).sample(
        _PROBE_FRACTION, seed=0
    )
    counts, observation = observe_metrics(
        hashes.groupBy("_key_hash").count(), rows=F.sum("count")
    )
    repeated = stash(counts.filter(F.col("count") > 1))
    return repeated.select(
        "_key_hash",
        "count",
        (F.col("count") / (observation.get["rows"] or 1)).alias("share"),
    )


def _find_hot_keys(shares: DataFrame, max_salts: Column | None = None) -> DataFrame:
    """Return the hashes of the keys that need more than one salt, with their salt count in ``_salts``.

    Each holds more than ``1 / num_parts`` of the rows, so there are fewer than ``num_parts`` of them and
    they can be broadcast.
    """
    num_parts = _PARTS_PER_PARTITION * int(
        shares.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = F.least(F.ceil(F.col("share") * num_parts), F.lit(max_salts)).cast(
        "int"
    )
    return shares.select("_key_hash", num_salts.alias("_salts")).filter(
        F.col("_salts") > 1
    )


def _with_salt(
    rows: DataFrame, hot_keys: DataFrame, on: list[str], salt: Column
) -> DataFrame:
    joined = rows.withColumn("_key_hash", F.xxhash64(*on)).join(
        F.broadcast(hot_keys), "_key_hash", "left"
    )
    return (
        joined.fillna({"_salts": 1})
        .withColumn("_salt", salt)
        .drop("_key_hash", "_salts")
    )


def split_large_groups(
    rows: DataFrame, keys: Sequence[str], limit: int = GROUP_LIMIT
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups with at most ``limit`` rows, and those of larger groups (``None`` if there are none).

    The keys must not be null.
    """
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    large_groups = as_lookup(group_sizes.filter(F.col("_rows") > limit).select(*keys))
    if not large_groups.size:
        return rows, None
    return join_lookup(rows, large_groups, keys, "left_anti"), join_lookup(
        rows, large_groups, keys, "left_semi"
    )

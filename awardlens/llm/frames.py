"""DataFrame and Spark configuration helpers shared by the LLM operators."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but the six ASCII whitespace characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
BITMAP_WORDS = 1 << 20
_BLOOM_BITS_PER_KEY = 4

# The JVM keeps several off-heap copies of each Arrow batch and rarely releases that memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "512k"}
_LOW_FOOTPRINT_CONF = SMALL_BATCH_CONF | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_saved_confs: WeakKeyDictionary[SparkSession, list[dict[str, str | None]]] = (
    WeakKeyDictionary()
)
_conf_lock = Lock()


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def ascii_lower(column: str) -> Column:
    """Lowercase A-Z only. Checks for uppercase first because matching is cheaper than ``translate``."""
    text = F.col(column)
    return F.when(
        text.rlike("[A-Z]"), F.translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(text)


def nest_row(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Select the keys and nest all input columns in a ``row`` struct to avoid name collisions."""
    return rows.select(*keys, F.struct("*").alias("row"))


def unnest_row(rows: DataFrame, /, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct. Each new column replaces the column of the same name, or is appended."""
    names = rows.schema["row"].dataType.names
    row_columns = [
        new_columns.pop(name.lower(), F.col("row").getField(name)).alias(name)
        for name in names
    ]
    return rows.select(
        *row_columns, *(value.alias(name) for name, value in new_columns.items())
    )


def prefilter_by_bitmap(
    rows: DataFrame, ids: DataFrame, column: str = "doc_id", how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose id is in ``ids``, plus possible false positives, without shuffling ``rows``.

    The ids are aggregated into a broadcast bitmap of at most :data:`BITMAP_WORDS` words.
    ``how="left_anti"`` returns the remaining rows, whose ids are guaranteed not to be in ``ids``.
    """
    word_index = F.pmod(F.shiftright(column, 6), F.lit(BITMAP_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(column, F.lit(64)).cast("int")
    )
    bitmap = ids.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0),
        how,
    )


def prefilter_by_bloom(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Like :func:`prefilter_by_bitmap`, but use a Bloom filter, for scattered keys that match very few rows.

    Each key sets several bits of one word, which greatly lowers the false positive rate.
    """
    digest = F.xxhash64(column)
    one = F.lit(1).cast("long")
    word_index = F.pmod(
        F.shiftright(digest, 6 * _BLOOM_BITS_PER_KEY), F.lit(BITMAP_WORDS)
    )
    bit_positions = (
        F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    mask = reduce(
        lambda acc, x: acc.bitwiseOR(x),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(F.broadcast(bitmap), might_contain, "left_semi")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each action finishes instead of waiting for garbage collection.

    Intended for steps that materialize their result: their shuffle files are never read again and may
    be larger than the corpus. Also reduces the Arrow batch size, since their rows can be wide.
    """
    with _conf_lock:
        _saved_confs.setdefault(spark, []).append(
            {name: spark.conf.get(name, None) for name in _LOW_FOOTPRINT_CONF}
        )
        _apply_conf(spark, _LOW_FOOTPRINT_CONF)
    try:
        yield
    finally:
        with _conf_lock:
            _apply_conf(spark, _saved_confs[spark].pop())


@contextmanager
def restoring(spark: SparkSession, names: Iterable[str]) -> Iterator[None]:
    """Restore the named Spark settings to their current values when the block exits."""
    previous_conf = {name: spark.conf.get(name, None) for name in names}
    try:
        yield
    finally:
        _apply_conf(spark, previous_conf)


def _apply_conf(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

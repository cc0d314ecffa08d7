"""Finding benchmark items in training documents, with built-in functions alone.

Each item is indexed by SimHash in the largest windows that fit it, and the documents are fingerprinted
once, in windows of the sizes in use. A multi-index search gives every pair within the Hamming radius,
and the stretches around each such place are compared with the item on their exact shingles.

Edits can move a fingerprint beyond the radius, so the same scan also looks up each item's anchors by
their hashes. They are so many of its heaviest shingles that the others cannot reach the threshold:
every copy that does reach it holds one unchanged, wherever it was edited.

Words are runs of letters and digits in lower case, so case, spacing and punctuation do not count.
In scripts that are written without spaces, each character is a word.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlens.functions.binding import let
from awardlens.llm import simhash
from awardlens.llm.frames import (
    prefilter_by_bloom,
    nest_row,
    prefilter_by_bitmap,
    short_lived_shuffles,
    unnest_row,
    text_or_empty,
)
from awardlens.skew.joins import Lookup, as_lookup, join_lookup
from awardlens.sources.scratch import stash

# Halves of a fingerprint are keys of 32 bits, which a window seldom meets by chance even in a large index.
_FINGERPRINT_PARTS = 2
# Sums of weights differ by rounding with their order, which must not cost an anchor.
_EPSILON = 1e-9
# Rows are matched by their text, so ids may be null or repeat.
_TEXT_KEY_COLUMNS = ["text_hash", "text_crc"]

_UNSPACED_SCRIPTS = "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese Balinese"
# The kana's length and voicing marks belong to no script.
_UNSPACED_CHARS = (
    "".join(rf"\p{{Is{name}}}" for name in _UNSPACED_SCRIPTS.split())
    + r"\u3099\u309A\u30FC\uFF70\uFF9E\uFF9F"
)
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
# Cheap tests come first and spare most letters the look-up of their script: none of those lies below U+0E00.
_WORD_PATTERN = rf"[[a-z][{_WORD_CHAR_PATTERN}&&[[\x00-\u0DFF][^{_UNSPACED_CHARS}]]]]+|{_WORD_CHAR_PATTERN}"


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 3,
) -> DataFrame:
    """The documents with ``contaminated``, the ``item_ids`` found in them and the best ``similarity``.

    ``benchmark`` has an ``item_id`` and a ``text``. Similarity is the weight of the item's shingles
    that a stretch has, as a share of their whole weight. A shingle weighs less the more items
    have it, so the wording that many questions share counts for little. A stretch is two shingles
    longer than the item, for added words, and an item is found if any stretch meets the threshold.

    A null or empty text is clean, with similarity 0, and texts of any length are searched whole.
    Equal texts get equal results, whatever their ids. An item with fewer words than a shingle is
    one shingle, found wherever all its words stand in a row, be it a single common word. A null
    item, or one without words, matches nothing. Either table may be empty.
    """
    with short_lived_shuffles(docs.sparkSession):
        matches = as_lookup(
            find_item_matches(docs, benchmark, threshold, shingle_words, radius)
            .groupBy(*_TEXT_KEY_COLUMNS)
            .agg(
                F.array_sort(F.collect_list("item_id")).alias("item_ids"),
                F.max("similarity").alias("similarity"),
            )
        )
    # Nearly all documents are clean, and those pass by the join without being shuffled.
    keyed = nest_row(docs, *_text_key())
    suspects, clean = (
        prefilter_by_bitmap(keyed, matches.table, "text_hash", how)
        for how in ("left_semi", "left_anti")
    )
    return unnest_row(
        join_lookup(suspects, matches, _TEXT_KEY_COLUMNS, "left").unionByName(
            clean, allowMissingColumns=True
        ),
        contaminated=F.col("similarity").isNotNull(),
        item_ids=F.coalesce("item_ids", F.array()),
        similarity=F.coalesce("similarity", F.lit(0.0)),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows in which :func:`benchmark_matches` finds no item, unchanged."""
    marked = flag_contaminated(nest_row(docs, "text"), benchmark, **options)
    return unnest_row(marked.filter(~F.col("contaminated")))


def find_item_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 3,
) -> DataFrame:
    """The matches behind :func:`benchmark_matches`: a row per distinct text, given by two hashes, and ``item_id``.

    ``by_window`` says whether the Hamming search found the copy. If not, only an anchor did.
    """
    items = _prepare_benchmark_items(benchmark)
    shingles = _weighted_shingles(items, shingle_words)
    candidates = as_lookup(
        _find_candidates(
            docs, items, _select_anchors(shingles, threshold), radius
        ).distinct()
    )
    scored = _score_candidates(
        docs, candidates, _group_shingles_by_weight(shingles), shingle_words
    )
    by_window = F.bool_or(
        F.col("by_window") & (F.col("similarity") >= threshold)
    ).alias("by_window")
    best = (
        stash(scored)
        .groupBy(*_TEXT_KEY_COLUMNS, "item_id")
        .agg(F.max("similarity").alias("similarity"), by_window)
    )
    return best.filter(F.col("similarity") >= threshold)


def _text_key() -> tuple[Column, Column]:
    return F.xxhash64("text").alias("text_hash"), F.crc32(
        text_or_empty().cast("binary")
    ).alias("text_crc")


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _bigram_hashes(words: Column) -> Column:
    """A hash of each pair of adjacent words. Single words would let the commonest few decide the vote."""
    return F.transform(
        _window_starts(words, 2),
        lambda at: F.xxhash64(F.get(words, at), F.get(words, at + 1)),
    )


def _shingles(words: Column, shingle_words: int) -> Column:
    """The shingles by which to compare with an item of ``n_words``, which are never longer than it."""
    size = F.least("n_words", F.lit(shingle_words))
    return F.transform(
        _window_starts(words, size),
        lambda at: F.array_join(F.slice(words, at + 1, size), " "),
    )


def _window_starts(words: Column, size: Column | int) -> Column:
    return F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Each distinct item's number ``item``, its ``words`` and their count ``n_words``."""
    items = benchmark.select("item_id", _words().alias("words")).distinct()
    return stash(
        items.withColumns(
            {"item": F.monotonically_increasing_id(), "n_words": F.size("words")}
        )
    )


def _select_anchors(shingles: DataFrame, threshold: float) -> DataFrame:
    """The ``words`` of each anchor of each ``item``."""
    item = Window.partitionBy("item")
    # Among equal weights the longest become anchors, as documents seldom hold them by chance.
    so_far = F.sum("weight").over(
        item.orderBy("weight", F.length("shingle"), "shingle")
    )
    shares = shingles.withColumn("share", so_far / F.sum("weight").over(item))
    anchors = shares.filter(F.col("share") >= threshold - _EPSILON).withColumn(
        "words", F.split("shingle", " ")
    )
    return stash(anchors.select("item", "words"))


def _ngram_hashes(length: int) -> Column:
    """A hash of each run of so many ``words``, made of the fewest ``features`` that cover it."""
    if length == 1:
        return F.transform("words", lambda word: F.xxhash64(word))
    steps = sorted({*range(0, length - 1, 2), length - 2})
    starts = _window_starts(F.col("features"), length - 1)
    return F.transform(
        starts,
        lambda at: F.xxhash64(
            *(F.get("features", at + step if step else at) for step in steps)
        ),
    )


def _find_candidates(
    docs: DataFrame, items: DataFrame, anchors: DataFrame, radius: int
) -> DataFrame:
    """Each ``start`` at which a text has an anchor of an ``item`` or, ``by_window``, a window near one of its own.

    The corpus is scanned once, whatever the size of the benchmark. A Bloom filter of fixed size
    leaves few of its keys to be joined to the index.
    """
    fitting = (
        F.when(F.col("n_words") > shape.reach, shape.size)
        for shape in reversed(simhash.WINDOW_SHAPES)
    )
    items = items.withColumn("window", F.coalesce(*fitting))
    (sizes,) = items.agg(F.collect_set("window")).first()
    (lengths,) = anchors.agg(F.collect_set(F.size("words"))).first()
    shapes = [
        shape for shape in simhash.WINDOW_SHAPES if shape.size in sizes
    ] or simhash.WINDOW_SHAPES[-1:]
    index = as_lookup(
        _build_window_index(items, shapes, radius)
        .unionByName(_build_anchor_index(anchors, lengths))
        .withColumnRenamed("fingerprint", "item_fingerprint")
    )
    hashed = docs.select(*_text_key(), _words().alias("words")).withColumn(
        "features", _bigram_hashes(F.col("words"))
    )
    windows = simhash.window_fingerprints(
        hashed, shapes, list(map(_ngram_hashes, lengths))
    ).drop("words")
    probes = stash(prefilter_by_bloom(_explode_join_keys(windows), index.table, "key"))
    by_window = F.col("size") > 0
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    near = join_lookup(
        probes,
        index,
        ["key"],
        condition=distance <= F.when(by_window, radius).otherwise(0),
    )
    return near.select(
        *_TEXT_KEY_COLUMNS, "item", "start", by_window.alias("by_window")
    )


def _build_window_index(
    items: DataFrame, shapes: list[simhash.WindowShape], radius: int
) -> DataFrame:
    """The widened keys of each item's windows at every offset, since a copy may start anywhere within a stride.

    Wording that several items share does not tell which of them was copied, so it is left to their anchors.
    """
    phases = F.sequence(F.lit(0), F.lit(max(shape.stride for shape in shapes) - 1))
    features = F.slice(
        _bigram_hashes(F.col("words")), F.col("phase") + 1, F.size("words")
    ).alias("features")
    shifted = (
        items.repartition("item")
        .withColumn("phase", F.explode(phases))
        .select("item", "window", features)
    )
    windows = simhash.window_fingerprints(shifted, shapes).filter(
        F.col("size") == F.col("window")
    )
    owners = windows.groupBy("size", "fingerprint").agg(
        F.min("item").alias("item"), F.max("item").alias("last")
    )
    keys = _explode_join_keys(owners.filter(F.col("item") == F.col("last")))
    widened = keys.withColumn(
        "flip", F.explode(F.lit(simhash.multiprobe_masks(radius, _FINGERPRINT_PARTS)))
    )
    return widened.select(
        F.col("key").bitwiseXOR(F.col("flip")).alias("key"), "item", "fingerprint"
    )


def _build_anchor_index(anchors: DataFrame, lengths: list[int]) -> DataFrame:
    hashes = (
        F.when(F.size("words") == length, F.get(_ngram_hashes(length), 0))
        for length in lengths
    )
    exact = {
        "size": F.lit(0),
        "fingerprint": F.coalesce(*hashes, F.lit(None).cast("long")),
    }
    hashed = anchors.withColumn("features", _bigram_hashes(F.col("words"))).withColumns(
        exact
    )
    return _explode_join_keys(hashed).select("key", "item", "fingerprint")


def _explode_join_keys(windows: DataFrame) -> DataFrame:
    """A row per ``key``. An exact hash, of size 0, must agree in all parts, so its first is enough."""
    first, *others = simhash.block_keys(
        F.col("fingerprint"), F.col("size"), _FINGERPRINT_PARTS
    )
    keys = F.stack(
        F.lit(_FINGERPRINT_PARTS),
        first,
        *(F.when(F.col("size") > 0, key) for key in others),
    )
    return windows.select("*", keys.alias("key")).filter(F.col("key").isNotNull())


def _weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Each item's distinct shingles, weighted by the inverse of the number of items that have them."""
    listed = items.withColumn(
        "shingle", F.explode(F.array_distinct(_shingles(F.col("words"), shingle_words)))
    )
    weights = as_lookup(
        listed.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    )
    return stash(join_lookup(listed.drop("words"), weights, ["shingle"]))


def _group_shingles_by_weight(shingles: DataFrame) -> Lookup:
    """Each item's shingles in ``classes`` of equal weight, so that one intersection serves a whole class."""
    item = ("item", "item_id", "n_words")
    by_weight = shingles.groupBy(*item, "weight").agg(
        F.collect_list("shingle").alias("shingles")
    )
    return as_lookup(
        by_weight.groupBy(*item).agg(
            F.collect_list(F.struct("weight", "shingles")).alias("classes")
        )
    )


def _score_candidates(
    docs: DataFrame, candidates: Lookup, items: Lookup, shingle_words: int
) -> DataFrame:
    """Compare each candidate's item with the best stretch around it.

    A text is divided into tiles as long as a stretch. Every stretch that holds a candidate's start lies
    within that tile and its two neighbours, so the candidates of one tile share that region.
    """
    length = F.col("n_words") + 2 * shingle_words
    lengths = Lookup(items.table.select("item", "n_words"), items.size)
    tile = F.floor(F.col("start") / length).cast("int").alias("tile")
    tiled = join_lookup(candidates.table, lengths, ["item"]).groupBy(
        *_TEXT_KEY_COLUMNS, "item", tile, "n_words"
    )
    places = F.collect_list(F.struct("item", "tile", "n_words", "by_window")).alias(
        "places"
    )
    wanted = as_lookup(
        tiled.agg(F.bool_or("by_window").alias("by_window"))
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(places)
    )
    texts = prefilter_by_bitmap(
        docs.select(*_text_key(), "text"), wanted.table, "text_hash"
    )
    suspects = join_lookup(texts, wanted, _TEXT_KEY_COLUMNS).withColumn(
        "words", _words()
    )
    first = F.greatest(F.col("tile") - 1, F.lit(0)) * length
    regions = suspects.select(*_TEXT_KEY_COLUMNS, "words", F.inline("places")).select(
        *_TEXT_KEY_COLUMNS,
        "item",
        "by_window",
        F.slice("words", first + 1, 3 * length).alias("region"),
    )
    in_region = _shingles(F.col("region"), shingle_words)
    similarity = let(
        in_region,
        lambda found: _max_weighted_overlap(found, length - shingle_words + 1),
    )
    paired = join_lookup(stash(regions.distinct()), items, ["item"])
    return paired.select(
        *_TEXT_KEY_COLUMNS, "item_id", "by_window", similarity.alias("similarity")
    )


def _max_weighted_overlap(found: Column, width: Column) -> Column:
    """The largest share of the weight in ``classes`` that ``width`` shingles in a row have; null if none has any."""

    def weight(of_shingles) -> Column:
        return F.aggregate(
            "classes",
            F.lit(0.0),
            lambda total, one: total
            + one["weight"] * F.size(of_shingles(one["shingles"])),
        )

    def shared(start: Column) -> Column:
        return let(
            F.slice(found, start + 1, width),
            lambda some: weight(lambda own: F.array_intersect(own, some)),
        )

    def best(hits: Column) -> Column:
        # A best stretch starts at a shared shingle, or else ends at the last one.
        latest = F.greatest(F.get(hits, F.size(hits) - 1) - width + 1, F.lit(0))
        return F.array_max(
            F.transform(
                F.array_distinct(F.transform(hits, lambda at: F.least(at, latest))),
                shared,
            )
        )

    def places(common: Column) -> Column:
        return F.array_compact(
            F.transform(
                found, lambda one, at: F.when(F.array_contains(common, one), at)
            )
        )

    in_both = F.array_intersect(F.flatten("classes.shingles"), found)
    return let(let(in_both, places), best) / weight(lambda own: own)

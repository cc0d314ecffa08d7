"""Group rare spellings under a much more frequent word at edit distance 1.

Every prefix of a word is a node in the forward trie, and every suffix is a node in the reversed
trie. Splitting a word at a *skipped* character, or at a *gap* between two characters, therefore
gives a (prefix, suffix) pair of node ids. Two words differ by one substitution if and only if they
share a skip pair, and by one insertion if and only if a skip pair of one is a gap pair of the other.
Node ids are not hashes, so matches need no verification. A pair has at most one word per character
of the alphabet, and neighbours are counted per pair rather than enumerated.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from awardlens.functions.numbers import count_sum
from awardlens.llm import tasks, trie_nodes
from awardlens.llm.frames import ascii_lower, short_lived_shuffles
from awardlens.llm.tasks import Batches, map_batches
from awardlens.llm.words import expand_counts
from awardlens.skew.joins import Lookup, as_lookup, join_lookup, estimate_row_bytes
from awardlens.sources.scratch import stash, materialize_with_metrics

# Body of the regex character class for word characters: A-Z, a-z and Latin-1 from U+00C0 onwards.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10

_REVERSED_WORD_SCHEMA = (
    "key string, word_id long, n long, forward binary, shared_prefix int"
)
_NODE_PAIR_SCHEMA = "prefix long, suffix long, word_id long, n long, kind byte"
# A skipped character is a repeat if it equals the previous one: deleting either gives the same word.
_GAP, _SKIP, _REPEAT = range(3)


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing A-Z.

    Texts are not truncated. Null or empty texts produce no rows, and input rows are not deduplicated.
    """
    matches = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}+"), 0)
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", ascii_lower("word")
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's frequency and ``n_near`` is its number of neighbours, the words one code
    point insertion, deletion or substitution away. ``form`` is the most frequent neighbour, with
    ties broken by ascending code-point order, and ``form_n`` is that neighbour's frequency. Both
    are null unless the neighbour is at least ``dominance`` times as frequent as the word. ``root``
    is the end of the chain of forms, or the word itself if it has no form.

    Null and empty words and all other columns are ignored. There is no maximum word length, and
    an empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be commoner than its variants, so dominance must be above 1"
        )
    totals = occurrences.groupBy(F.make_valid_utf8("word").alias("key")).agg(
        F.count("*").alias("n")
    )
    # Tying the length check to the count prevents pushdown, so it runs per distinct word, not per occurrence.
    is_eligible = F.when(F.col("n") >= min_count, F.length("key")) >= max(min_length, 1)
    with short_lived_shuffles(occurrences.sparkSession):
        counts = stash(totals.filter(is_eligible))
        forward = trie_nodes.build_trie(counts)
        backward = trie_nodes.build_trie(
            stash(
                map_batches(
                    forward.rows,
                    _reverse_words,
                    _REVERSED_WORD_SCHEMA,
                    forward.inherited,
                )
            )
        )
        pairs = map_batches(
            backward.rows, _generate_node_pairs, _NODE_PAIR_SCHEMA, backward.inherited
        )
        words = forward.rows.select(
            F.col("terminal").alias("word_id"), F.col("key").alias("word"), "n"
        )
        words = stash(
            words.join(_summarize_neighbours(pairs, dominance), "word_id", "left")
        )
        forms = _resolve_root_forms(words)
    return join_lookup(words, forms, ["form_id"], "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        "form_n",
    )


def _reverse_words(batches: Batches, inherited: Broadcast) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {
                "key": pc.utf8_reverse(batch["key"]),
                "word_id": batch["terminal"],
                "n": batch["n"],
                "forward": tasks.to_binary(*trie_nodes.paths(batch, inherited)),
                "shared_prefix": batch["shared"],
            }
        )


def _generate_node_pairs(batches: Batches, inherited: Broadcast) -> Batches:
    """Yield each word's node pairs, omitting those with a node unique to that word. Trie roots have id -1."""
    for chunk in tasks.chunk_text_batches(batches, "key", trie_nodes.WORD_BYTES):
        backward, offsets = trie_nodes.paths(chunk, inherited)
        forward, _ = tasks.from_binary(chunk["forward"], np.int64)
        reversed_chars = trie_nodes.to_code_points(chunk["key"])
        lengths = np.diff(offsets)
        for skipped in (0, 1):
            min_prefix_len = np.maximum(
                lengths - skipped - chunk["shared"].to_numpy(), 0
            )
            max_prefix_len = np.minimum(
                lengths - skipped, chunk["shared_prefix"].to_numpy()
            )
            word_indices, steps = expand_counts(
                np.maximum(max_prefix_len - min_prefix_len + 1, 0)
            )
            starts = offsets[word_indices]
            prefix_len = min_prefix_len[word_indices] + steps
            suffix_len = lengths[word_indices] - skipped - prefix_len
            kinds = np.full(len(word_indices), _SKIP if skipped else _GAP, np.int8)
            if skipped:
                kinds[
                    (prefix_len > 0)
                    & (
                        reversed_chars[starts + suffix_len]
                        == reversed_chars[starts + suffix_len + (prefix_len > 0)]
                    )
                ] = _REPEAT
            yield pa.record_batch(
                {
                    "prefix": np.where(
                        prefix_len > 0, forward[starts + prefix_len - 1], -1
                    ),
                    "suffix": np.where(
                        suffix_len > 0, backward[starts + suffix_len - 1], -1
                    ),
                    "word_id": chunk["word_id"].take(word_indices),
                    "n": chunk["n"].take(word_indices),
                    "kind": kinds,
                }
            )


def _summarize_neighbours(pairs: DataFrame, dominance: float) -> DataFrame:
    """Compute ``n_near`` and ``form_id`` for each word that has a neighbour.

    All words that share a node pair are neighbours. The most frequent one may be the word itself,
    but in that case no other word in the pair is frequent enough to be its form.
    """
    pair_window = Window.partitionBy("prefix", "suffix")
    kind = F.col("kind")
    gaps, skips, repeats = (
        F.count_if(kind == value).over(pair_window) for value in (_GAP, _SKIP, _REPEAT)
    )
    substitutions = skips + repeats - 1
    n_near = (
        F.when(kind == _GAP, skips)
        .when(kind == _SKIP, substitutions + gaps)
        .otherwise(substitutions)
    )
    top_word = F.min(F.struct((-F.col("n")).alias("rank"), "word_id")).over(pair_window)
    matched = pairs.select(
        "word_id", "n", n_near.alias("near"), top_word.alias("best")
    ).filter(F.col("near") > 0)
    dominant = F.when(-F.col("best.rank") >= F.col("n") * dominance, F.col("best"))
    return matched.groupBy("word_id").agg(
        F.sum("near").alias("n_near"), F.min(dominant)["word_id"].alias("form_id")
    )


def _resolve_root_forms(words: DataFrame) -> Lookup:
    """Return ``form_id``, ``form``, ``form_n`` and ``root`` for each word that is the form of another word.

    Uses pointer jumping: each iteration doubles the distance followed along a chain of forms.
    Chains are short because frequencies grow geometrically along them.
    """
    form_ids = words.select(F.col("form_id").alias("word_id")).distinct()
    forms = as_lookup(
        words.join(form_ids, "word_id", "left_semi").select(
            F.col("word_id").alias("form_id"),
            F.col("word").alias("form"),
            F.col("n").alias("form_n"),
            F.col("word").alias("root"),
            F.col("form_id").alias("next_id"),
        )
    )
    while True:
        parents = forms.table.select("form_id", "root", "next_id").toDF(
            "next_id", "next_root", "after_next"
        )
        joined = join_lookup(
            forms.table, Lookup(parents, forms.size), ["next_id"], "left"
        )
        updated = joined.withColumns(
            {"root": F.coalesce("next_root", "root"), "next_id": F.col("after_next")}
        )
        updated = updated.select(*forms.table.columns)
        table, metrics = materialize_with_metrics(
            updated,
            size=count_sum(estimate_row_bytes(updated)),
            open=F.count("next_id"),
        )
        if not metrics["open"]:
            return Lookup(table.drop("next_id"), metrics["size"])
        forms = Lookup(table, metrics["size"])

"""Simple figures of a text that tell prose from junk, from built-in functions alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.functions.binding import let
from awardlens.llm.frames import WORD_PATTERN, nest_row, unnest_row, text_or_empty

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def add_text_stats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add figures of each whole text, and ``base_failed`` if it is too short or too repetitive.

    They are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words`` (words in runs of three
    that occur more than once). A null or empty text has all zeros and fails. Each row is measured
    on its own, so repeated rows stay and an empty table stays empty.
    """
    words = F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    figures = let(
        words,
        lambda found: F.struct(
            F.size(found).alias("n_words"),
            F.length(F.array_join(found, "")).alias("word_chars"),
            F.regexp_count(text_or_empty(), F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
            let(
                lines, lambda filled: F.size(filled) - F.size(F.array_distinct(filled))
            ).alias("n_dup_lines"),
            _find_repeated_ngram_words(found).alias("n_repeat_words"),
        ),
    )
    measured = nest_row(docs, figures.alias("figures"))
    results = {
        name: F.col("figures")[name].cast("long")
        for name in measured.schema["figures"].dataType.names
    }
    repetitive = (
        100 * results["n_repeat_words"] > max_repeat_percent * results["n_words"]
    )
    return unnest_row(
        measured, **results, base_failed=(results["n_words"] < min_words) | repetitive
    )


def _find_repeated_ngram_words(words: Column, run: int = 3) -> Column:
    """The words that lie in a run which occurs twice or more. Sorting keeps this fast for long texts."""

    def keyed(start: Column) -> Column:
        """A run's hash and start in one number, since plain numbers sort many times faster than structs."""
        return (
            F.shiftleft(F.xxhash64(*(words[start + step] for step in range(run))), 32)
            + start
        )

    def spelled(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, run), " ").alias("words"),
            start.alias("start"),
        )

    keys = F.transform(F.sequence(F.lit(0), F.size(words) - run), keyed)
    suspects = _filter_duplicates(keys, lambda key: F.shiftright(key, 32))
    repeats = _filter_duplicates(
        F.transform(suspects, spelled), lambda found: found["words"]
    )
    covered = F.transform(
        repeats, lambda found: F.sequence(found["start"], found["start"] + run - 1)
    )
    return F.when(
        F.size(words) > run, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def _filter_duplicates(items: Column, key) -> Column:
    """The items whose key another one has too. Sorting the items must bring equal keys together."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: (key(item) == key(F.get(ordered, at - 1)))
            | (key(item) == key(F.get(ordered, at + 1))),
        )

    return let(F.sort_array(items), with_equal_neighbour)

"""An inverted n-gram index for substring search over names without a full scan.

Each name is indexed by the n-gram starting at each character; trailing n-grams are shorter.
A substring of at least n characters is looked up by its rarest n-gram, and the candidate names are
then verified. A shorter substring is a prefix of an n-gram wherever it occurs, and n-grams sharing
a prefix are contiguous in the sorted files. Results are therefore exact for any substring length.
"""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from awardlens.parallel import run_concurrently
from awardlens.schema import LONG, TEXT, struct_of
from awardlens.skew.joins import Lookup, as_lookup, join_lookup, join_selective
from awardlens.sources.catalog import Catalog
from awardlens.sources.scratch import scope, stash
from awardlens.sources.sorted_files import FILE_ROWS, SortedFiles
from awardlens.sources.versioned import UNPARTITIONED, VersionedTable

# Match keys have only 36^3 trigrams, so posting lists would grow with the dataset, and candidates
# would grow quadratically if the query batch grew with it. Longer n-grams add no index entries.
NGRAM_LENGTH = 8


class NameIndex:
    """An index of rows with a string ``name`` and any other ``schema`` columns, stored in a catalog under ``title``.

    The n-gram length is fixed when the first rows are added.
    """

    def __init__(
        self,
        catalog: Catalog,
        title: str,
        schema: StructType,
        ngram_length: int = NGRAM_LENGTH,
        rows_per_file: int = FILE_ROWS,
    ):
        def open_sorted_table(
            table_name: str, table_schema: StructType, sort_key: str
        ) -> SortedFiles:
            return SortedFiles(
                VersionedTable(
                    catalog, f"{title}/{table_name}", table_schema, UNPARTITIONED
                ),
                sort_key,
                rows_per_file,
            )

        self._catalog = catalog
        self._schema = schema
        self._length_key = f"gram_length/{title}"
        self._length = catalog.get(self._length_key, ngram_length)
        self._names = open_sorted_table(
            "names", struct_of(schema, name_id=LONG), "name_id"
        )
        self._postings = open_sorted_table(
            "postings", struct_of(gram=TEXT, name_id=LONG), "gram"
        )
        self._grams = open_sorted_table(
            "grams", struct_of(gram=TEXT, names=LONG), "gram"
        )

    def rows(self) -> DataFrame:
        """Return all indexed rows."""
        return self._names.table.read().drop("name_id")

    @scope()
    def add(self, df: DataFrame) -> None:
        """Add rows to the index. Name IDs are hashes; collisions are harmless because candidates are verified."""
        names_df = stash(
            df.select(*self._schema.names, F.xxhash64("name").alias("name_id"))
        )

        def add_ngrams() -> None:
            entries_df = names_df.select(
                F.explode(self._grams_of("name", shortest=1)).alias("gram"), "name_id"
            )
            postings_df = self._postings.append(entries_df, "name_id")
            self._grams.append(
                postings_df.groupBy("gram").agg(F.count("*").alias("names"))
            )

        with self._catalog.transaction():
            self._catalog.put(self._length_key, self._length)
            run_concurrently(
                self._catalog.spark, add_ngrams, lambda: self._names.append(names_df)
            )

    def find(self, substrings_df: DataFrame) -> DataFrame:
        """Match each distinct ``piece`` to the rows whose name contains it. Null and empty substrings are ignored."""
        candidates_df = stash(self.candidates(substrings_df))
        names_df = self._names.around(
            candidates_df.select("name_id", F.col("name_id").alias("last"))
        )
        matches_df = candidates_df.join(names_df, "name_id").filter(
            F.col("name").contains(F.col("piece"))
        )
        return matches_df.select("piece", *self._schema.names)

    def candidates(self, substrings: DataFrame) -> DataFrame:
        """Return the candidate (``piece``, ``name_id``) pairs for :meth:`find` to verify."""
        substrings = as_lookup(
            substrings.select("piece").filter(F.col("piece") != "").distinct()
        )
        is_short = F.length("piece") < self._length
        short_substrings = Lookup(substrings.table.filter(is_short), substrings.size)
        rarest_df, prefix_matches_df = run_concurrently(
            self._catalog.spark,
            lambda: self._rarest_grams(substrings.table.filter(~is_short)),
            lambda: self._grams_begun_by(short_substrings),
        )
        ngram_lookup = as_lookup(rarest_df.unionByName(prefix_matches_df))
        prefixes_df = ngram_lookup.table.select(
            F.when(is_short, F.col("piece")).otherwise(F.col("gram")).alias("start")
        )
        postings_df = self._postings.around(self._beginning_with(prefixes_df, "start"))
        return (
            join_selective(postings_df, ngram_lookup, ["gram"])
            .select("piece", "name_id")
            .distinct()
        )

    def _rarest_grams(self, substrings_df: DataFrame) -> DataFrame:
        """Return each substring's least frequent n-gram, omitting substrings with an n-gram not in the index."""
        probes_df = substrings_df.select(
            "piece",
            F.explode(self._grams_of("piece", shortest=self._length)).alias("gram"),
        )
        ngrams_df = self._grams.around(self._beginning_with(probes_df, "gram"))
        matched_df = join_selective(
            ngrams_df,
            as_lookup(probes_df.select("gram").distinct()),
            ["gram"],
            "left_semi",
        )
        frequency_lookup = as_lookup(
            matched_df.groupBy("gram").agg(F.sum("names").alias("names"))
        )
        frequencies_df = join_lookup(probes_df, frequency_lookup, ["gram"], "left")
        rarest_df = frequencies_df.groupBy("piece").agg(
            F.min(F.struct("names", "gram")).alias("rarest")
        )
        return rarest_df.filter(F.col("rarest.names").isNotNull()).select(
            "piece", "rarest.gram"
        )

    def _grams_begun_by(self, substrings: Lookup) -> DataFrame:
        ngrams_df = self._grams.around(self._beginning_with(substrings.table, "piece"))
        prefixes = F.transform(
            F.sequence(F.lit(1), F.length("gram")),
            lambda length: F.left("gram", length),
        )
        return join_selective(
            ngrams_df.select(F.explode(prefixes).alias("piece"), "gram"),
            substrings,
            ["piece"],
            "left_semi",
        )

    def _grams_of(self, column: str, shortest: int) -> Column:
        """Extract distinct n-grams with a regex lookahead, which takes linear time, unlike repeated substring calls."""
        return F.array_distinct(
            F.regexp_extract_all(
                column, F.lit(f"(?s)(?=(.{{{shortest},{self._length}}}))."), 1
            )
        )

    def _beginning_with(self, df: DataFrame, prefix_column: str) -> DataFrame:
        """Return the key range covering the n-grams that start with each prefix."""
        return df.select(
            prefix_column,
            F.rpad(prefix_column, self._length, chr(sys.maxunicode)).alias("last"),
        )

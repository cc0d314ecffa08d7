"""Index-backed search of the contract register and screening of contractor names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.functions.keys import lower_case
from awardlens.functions.numbers import money_sum
from awardlens.operators.search import search
from awardlens.operators.spellings import get_match_key
from awardlens.plans.layout import ROW_GROUP_BYTES, by_day, build_data_skipping_options
from awardlens.plans.name_index import NameIndex
from awardlens.schema import LONG, MONEY_SUM, TEXT, struct_of
from awardlens.skew.joins import as_lookup, join_lookup
from awardlens.sources.bookmarks import Bookmark
from awardlens.sources.catalog import Catalog
from awardlens.sources.scratch import stash
from awardlens.sources.versioned import VersionedTable

_CONTRACTOR_SUMMARY_SCHEMA = struct_of(
    name=TEXT, row_count=LONG, amount=MONEY_SUM, contracts=LONG
)


class SearchableTable:
    """A contracts table, such as a store's fixed table, with an index on contractor labels."""

    def __init__(self, contracts: VersionedTable, **index_options: int):
        index_name = f"{contracts.name}_labels"
        self.contracts = contracts
        self.labels = NameIndex(
            contracts.catalog,
            index_name,
            struct_of(name=TEXT, contractors=TEXT),
            **index_options,
        )
        self._bookmark = Bookmark(contracts, index_name)

    @classmethod
    def create(
        cls,
        df: DataFrame,
        root: str,
        row_group_bytes: int = ROW_GROUP_BYTES,
        **index_options: int,
    ) -> "SearchableTable":
        """Write contracts clustered by day with Bloom filters, overwriting their year partitions, and index them."""
        contracts_df = df.withColumn("grant_date", F.col("dateofgrant").cast("date"))
        contracts = VersionedTable(
            Catalog(df.sparkSession, root), "contracts", struct_of(contracts_df.schema)
        )
        searchable = cls(contracts, **index_options)
        with contracts.catalog.transaction():
            contracts.replace(
                by_day(contracts_df, "grant_date"),
                options=build_data_skipping_options(row_group_bytes),
            )
            searchable.update_index()
        return searchable

    def update_index(self) -> None:
        """Index the labels of newly added rows. Labels whose rows were deleted stay indexed but match nothing."""
        with self.contracts.catalog.transaction():
            if years := self._bookmark.changed():
                labels = (
                    self._bookmark.changes(years)
                    .added.select("contractors")
                    .dropna()
                    .distinct()
                )
                new_labels = labels.join(self.labels.rows(), "contractors", "left_anti")
                self.labels.add(
                    new_labels.withColumn("name", lower_case("contractors"))
                )
                self._bookmark.advance(years)

    def search(self, requests: DataFrame) -> DataFrame:
        """Run :func:`~awardlens.operators.search.search`, using the index to avoid per-row substring matching on names.

        A substring request is expanded into one request per matching label, which allows scan filtering
        and an equi-join. Falls back to per-row matching while the index is stale.
        """
        if self._bookmark.changed():
            return search(self.contracts.read(), requests)
        requests = requests.withColumn(
            "piece", F.nullif(lower_case("contractorname"), F.lit(""))
        )
        matches = stash(self.labels.find(requests).drop("name"))
        label_requests = join_lookup(
            matches, as_lookup(requests.drop("contractorname")), ["piece"]
        )
        resolved = requests.filter(F.col("piece").isNull()).unionByName(
            label_requests, allowMissingColumns=True
        )
        return search(self.contracts.read(), stash(resolved.drop("piece")))


class ContractorIndex:
    """A substring index on contractor match keys, with each contractor's row count, total amount and contract count."""

    def __init__(self, spark: SparkSession, root: str, **index_options: int):
        self.names = NameIndex(
            Catalog(spark, root),
            "contractors",
            _CONTRACTOR_SUMMARY_SCHEMA,
            **index_options,
        )

    @classmethod
    def create(
        cls, df: DataFrame, root: str, **index_options: int
    ) -> "ContractorIndex":
        """Aggregate by contractor and write the index to a folder with no tables. A joint label counts as one name."""
        if Catalog(df.sparkSession, root).version:
            raise FileExistsError(f"{root} holds tables already")
        contracts = df.groupBy(
            get_match_key(df, "contractors").alias("name"), "contractid"
        )
        totals = (
            contracts.agg(
                F.count("*").alias("rows"), F.sum("amounttopay").alias("amount")
            )
            .groupBy("name")
            .agg(F.sum("rows"), money_sum("amount"), F.count("contractid"))
        )
        index = cls(df.sparkSession, root, **index_options)
        index.names.add(totals.toDF(*_CONTRACTOR_SUMMARY_SCHEMA.names))
        return index

    def screen(self, watchlist: DataFrame) -> DataFrame:
        """Return each distinct ``watched_name`` with the totals of every contractor whose match key contains it."""
        matches = self.names.find(
            watchlist.select(F.col("watched_name").alias("piece"))
        )
        name_exprs = (
            "piece AS watched_name",
            "name AS contractor",
            "piece = name AS whole_name",
        )
        return matches.selectExpr(*name_exprs, "row_count", "amount", "contracts")

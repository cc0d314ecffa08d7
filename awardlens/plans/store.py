"""Storage for the tables of the cleaning and refresh jobs."""

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from awardlens.operators import further
from awardlens.operators.refresh import get_coverage_day
from awardlens.plans.fields import EvolvingSchemaTable
from awardlens.schema import (
    BOOLEAN,
    CONTRACTS,
    DATE,
    INT,
    KEYED_CONTRACTS,
    LONG,
    PROVENANCE,
    RAW_CONTRACTS,
    TEXT,
    TIMESTAMP,
    require_columns,
    struct_of,
)
from awardlens.sources.catalog import Catalog
from awardlens.sources.versioned import UNPARTITIONED, VersionedTable

# The register has no primary key, so each raw row gets a surrogate key that is stable across stages.
ROW_ID = struct_of(_batch_no=INT, _row_no=LONG)
AUDITED_PAGES = struct_of(fetch_id=LONG, page_no=INT, announced=LONG, items=INT)

_FETCHES = struct_of(
    fetch_id=LONG,
    entityid=LONG,
    grant_year=INT,
    started_at=TIMESTAMP,
    window_from=DATE,
    window_to=DATE,
)
_AUDIT_METRICS = (
    "expected_rows",
    "expected_pages",
    "received_pages",
    "bad_pages",
    "received_rows",
)
_SKIPPED_FETCHES = struct_of(
    _FETCHES, valid=BOOLEAN, complete=BOOLEAN, **dict.fromkeys(_AUDIT_METRICS, LONG)
)
_NAME_KEY = struct_of(column_name=TEXT, grant_year=INT, norm_value=TEXT)
_VOTE_CHANGES = struct_of(
    _NAME_KEY,
    canonical_before=TEXT,
    canonical_after=TEXT,
    rows_before=LONG,
    rows_after=LONG,
    respelled_rows=LONG,
)


class Store:
    """The stages of the contracts table, each partitioned by grant year, and their derived tables.

    All tables share one catalog, so a job's multi-table changes commit atomically. Pass ``version``
    to read a historical snapshot. Every extra field introduced by an import or a download
    becomes a column in all stages, null for rows that lack it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int | None = None,
        max_fields: int = further.MAX_FIELDS,
    ):
        self.spark, self.root = spark, root
        self.catalog = catalog = Catalog(spark, root, version)
        self.outliers = f"{root}/outliers"
        self.reports = f"{root}/reports"
        base_schema = struct_of(RAW_CONTRACTS, PROVENANCE)
        internal_schema = struct_of(ROW_ID, _day=DATE)
        self.intake = EvolvingSchemaTable(
            catalog,
            "raw",
            base_schema,
            internal_schema,
            further.KNOWN_FIELDS,
            max_fields,
        )

        file_key = struct_of(file=TEXT, version=INT)
        self.landed_files = VersionedTable(
            catalog, "landed_files", struct_of(file_key, size=LONG), UNPARTITIONED
        )
        self.landed_pages = VersionedTable(
            catalog, "landed_pages", struct_of(AUDITED_PAGES, file_key), UNPARTITIONED
        )
        self.audited_pages = VersionedTable(
            catalog, "audited_pages", AUDITED_PAGES, UNPARTITIONED
        )
        self.applied_pages = VersionedTable(
            catalog, "applied_pages", struct_of(_FETCHES, page_no=INT)
        )
        self.skipped_fetches = VersionedTable(
            catalog, "skipped_fetches", _SKIPPED_FETCHES, UNPARTITIONED
        )
        self.votes = VersionedTable(
            catalog, "votes", struct_of(_NAME_KEY, raw_value=TEXT, freq=LONG)
        )
        self.vote_changes = VersionedTable(
            catalog, "vote_changes", _VOTE_CHANGES, UNPARTITIONED
        )
        feed_schema = struct_of(struct_of(run_no=INT), KEYED_CONTRACTS, delta=LONG)
        self.feed = VersionedTable(catalog, "feed", feed_schema, "run_no")

    @property
    def raw(self) -> VersionedTable:
        return self.intake.table

    @property
    def normalized(self) -> VersionedTable:
        return self._stage("normalized", CONTRACTS)

    @property
    def merged(self) -> VersionedTable:
        return self._stage("merged", KEYED_CONTRACTS)

    @property
    def fixed(self) -> VersionedTable:
        return self._stage("fixed", struct_of(KEYED_CONTRACTS, grant_date=DATE))

    def transaction(self) -> AbstractContextManager[None]:
        """Commit all changes made in the block as a single store version."""
        return self.catalog.transaction()

    def cleaned(self, *extra_columns: str) -> DataFrame:
        """Read the fixed table's base columns plus ``extra_columns``."""
        return self.fixed.read().select(*KEYED_CONTRACTS.names, *extra_columns)

    def load_raw(self, df: DataFrame) -> None:
        """Load raw contracts as the baseline for their years. The next refresh reapplies all downloads."""
        require_columns(df, RAW_CONTRACTS.names)
        self.load_with_extra(
            *further.pack_extra_columns(df, RAW_CONTRACTS.names, self.intake.fields)
        )

    def load_with_extra(self, df: DataFrame, field_types: Mapping[str, str]) -> None:
        """Like :meth:`load_raw`, for rows whose ``extra`` map holds the fields described by ``field_types``."""
        with self.transaction():
            self.intake.admit(field_types)
            previous_state = self.raw.state()
            self.raw.replace(
                self.numbered(
                    self.intake.with_columns(df).withColumn(
                        "_day", get_coverage_day(df)
                    )
                )
            )
            loaded_years = [
                year
                for year, partition in self.raw.state().items()
                if partition != previous_state.get(year)
            ]
            self.applied_pages.clear(self.applied_pages.state(loaded_years))

    def numbered(self, df: DataFrame) -> DataFrame:
        """Assign each row a unique :data:`ROW_ID`. The result must be written to the raw table only once."""
        self.catalog.put("batches", batch_no := self.catalog.get("batches", 0) + 1)
        return df.withColumns(
            {"_batch_no": F.lit(batch_no), "_row_no": F.monotonically_increasing_id()}
        )

    def _stage(self, name: str, base_schema: StructType) -> VersionedTable:
        schema = struct_of(base_schema, further.build_fields_schema(self.intake.fields))
        return VersionedTable(self.catalog, name, schema, internal=ROW_ID)

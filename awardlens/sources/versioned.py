"""Parquet tables with atomic updates whose cost is proportional to the number of changed rows.

Committed files are never modified, moved or deleted. New rows go into new files. Rows are deleted
through *masks*: deletion vectors with one bit per row position in a file, which are joined at read
time to the affected files only. The changes since an earlier state can therefore be computed from
the new files and masks alone.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import lru_cache, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from awardlens.functions.numbers import count_sum
from awardlens.parallel import run_concurrently
from awardlens.schema import BOOLEAN, INT, LONG, TEXT, YEAR, quoted, struct_of
from awardlens.skew.joins import (
    Lookup,
    join_selective,
    estimate_row_bytes,
    bitmap_prefilter,
)
from awardlens.sources import files
from awardlens.sources.catalog import (
    DATA_FOLDER,
    NO_PARTITION,
    SEEN,
    TABLE,
    TYPES,
    Catalog,
    Mask,
    Partition,
    State,
)
from awardlens.sources.partitioned import empty_frame, read_parquet
from awardlens.sources.scratch import (
    ENCODING,
    observe_metrics,
    stash,
    materialize_with_metrics,
)

# Placeholder partition column for unpartitioned tables, which are stored as a single partition 0.
UNPARTITIONED = "whole-table"

_WRITE_ID = "write-id"
_PENDING = "is-pending"
_MASKS = struct_of(_file=TEXT, _word=LONG, _bits=LONG)
_WORD = "shiftright(_position, 6)"
_BIT = "shiftleft(1L, int(_position & 63))"
# Number of 64-bit words packed into one row, sharing one copy of the file name, when broadcasting large masks.
_BLOCK_WORDS = 128
# Directory name suffix for an empty write, which only records that its partition exists.
_EMPTY_SUFFIX = "-blank"

Options = Mapping[str, str]


class Changes(NamedTuple):
    """The rows removed from and added to a table. A row that only moved to another file appears in both."""

    removed: DataFrame
    added: DataFrame

    def net(self, *columns: str, by_digest: bool = False) -> DataFrame:
        """Return the distinct values of ``columns`` whose row count changed, with the net change as ``delta``.

        Use ``by_digest`` for wide rows that are mostly re-added unchanged. Their digests cancel
        out first, so only the remaining rows are shuffled in full.
        """
        signed_dfs = (
            rows.select(*columns, F.lit(sign).alias("delta"))
            for rows, sign in zip(self, (-1, 1))
        )
        deltas = DataFrame.union(*signed_dfs)
        if by_digest:
            hashed_df = deltas.withColumn("_hash", F.xxhash64(*columns))
            changed_df = sum_deltas(
                hashed_df.withColumn("_digest", _digest(columns)),
                ["_hash", "_digest"],
                "delta",
            )
            # A semi join would be pushed into each side of the union and become a nested loop join on one with no files.
            deltas = bitmap_prefilter(
                hashed_df, stash(changed_df.select("_hash")), ["_hash"], "inner"
            )
        return sum_deltas(deltas, columns, "delta")


def _digest(columns: Sequence[str]) -> Column:
    """Return the first 128 bits of the values' SHA-256. Length prefixes disambiguate nulls and column boundaries."""
    values = (F.col(name).cast(TEXT) for name in columns)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(text).cast(TEXT), F.lit(":"), text), F.lit("-")
        )
        for text in values
    )
    return F.unhex(F.left(F.sha2(F.concat(*encoded), 256), F.lit(32)))


def sum_deltas(rows: DataFrame, keys: Sequence[str], delta_col: str) -> DataFrame:
    """Sum signed counts per key and drop the keys that net to zero."""
    return (
        rows.groupBy(*keys)
        .agg(F.sum(delta_col).alias(delta_col))
        .filter(F.col(delta_col) != 0)
    )


@dataclass(frozen=True)
class VersionedTable:
    """A catalog table partitioned by one integer column. Its ``internal`` columns are returned only on request.

    Supports schema evolution (adding columns and widening types) without rewriting any files.
    """

    catalog: Catalog
    name: str
    schema: StructType
    column: str = YEAR
    internal: StructType = field(default_factory=StructType)

    @property
    def spark(self) -> SparkSession:
        return self.catalog.spark

    @property
    def path(self) -> str:
        return f"{self.catalog.root}/{self.name}"

    def state(self, partitions: Iterable[int] | None = None) -> State:
        """Return the files and masks of the given partitions (all by default), skipping any that do not exist."""
        state = self.catalog.state(TABLE + self.name)
        return (
            state
            if partitions is None
            else {part_id: state[part_id] for part_id in partitions if part_id in state}
        )

    def partitions(self) -> list[int]:
        """List the existing partitions, including empty ones."""
        return sorted(self.state())

    def read(
        self, partitions: Iterable[int] | None = None, internal: bool = False
    ) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later changes to the table do not affect it."""
        return self.read_state(self.state(partitions), internal)

    def read_state(self, state: State, internal: bool = False) -> DataFrame:
        """Read the table at ``state``. ``internal`` also includes the file and row position that :meth:`edit` needs."""
        rows = self._live_rows(_get_data_paths(state), _get_masks(state))
        # limit(0) lets the optimizer eliminate joins against a table that has no files yet.
        rows = rows if state else rows.limit(0)
        return rows if internal else rows.selectExpr(*map(quoted, self.schema.names))

    def find(
        self,
        lookup_df: DataFrame,
        join_keys: Sequence[str],
        partitions: Iterable[int] | None = None,
    ) -> DataFrame:
        """Join the table, including its internal columns, to ``lookup_df``.

        The scan is pruned by the range of the last join key and the values of the others, which must be low-cardinality.
        """
        *leading_keys, range_key = join_keys
        materialized_df, metrics = materialize_with_metrics(
            lookup_df,
            size=count_sum(estimate_row_bytes(lookup_df)),
            ends=F.struct(F.min(range_key), F.max(range_key)),
            **{key: F.collect_set(key) for key in leading_keys},
        )
        filters = [
            F.col(range_key).between(*metrics["ends"]),
            *(F.col(key).isin(metrics[key]) for key in leading_keys),
        ]
        rows = reduce(DataFrame.where, filters, self.read(partitions, internal=True))
        return join_selective(rows, Lookup(materialized_df, metrics["size"]), join_keys)

    def differing_from(self, previous: State) -> list[int]:
        """List the partitions whose files or masks differ from ``previous``, including those in only one state."""
        current = self.state()
        return sorted(
            part_id
            for part_id in current | previous
            if current.get(part_id) != previous.get(part_id)
        )

    def changes_since(self, previous: State, partitions: Iterable[int]) -> Changes:
        """Return the rows removed and added since ``previous``, with internal columns. Also handles rollbacks."""
        current = self.state(partitions := list(partitions))
        previous = {
            part_id: previous[part_id] for part_id in partitions if part_id in previous
        }
        removed = _get_data_paths(previous) - _get_data_paths(current)
        added = _get_data_paths(current) - _get_data_paths(previous)
        if removed:
            removed, added = self._files(removed) - self._files(added), self._files(
                added
            ) - self._files(removed)
        return Changes(
            self._rows_only_in(previous, removed, current),
            self._rows_only_in(current, added, previous),
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[int] = (),
        options: Options | None = None,
    ) -> None:
        """Overwrite the partitions in ``rows``, which may read from this table, and truncate the other ``partitions``."""
        with self.catalog.transaction():
            written = self._write_rows(rows, options)
            self._start_anew(
                written
                | self._blanks(
                    {*([0] if self.column == UNPARTITIONED else partitions)}
                    - written.keys()
                )
            )

    def replace_in_two_steps(
        self,
        rows: DataFrame,
        is_pending: Column,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Iterable[int] = (),
    ) -> None:
        """Like :meth:`replace`, but first apply ``transform`` to the rows matching ``is_pending``.

        ``rows`` is computed once. A single write stages the pending rows, which ``transform`` may
        read repeatedly, and produces the final files for all other rows.
        """
        flagged_df = rows.withColumns(
            {_PENDING: is_pending.eqNullSafe(True), UNPARTITIONED: F.lit(0)}
        )
        flagged_df = flagged_df.to(struct_of(self._stored, **{_PENDING: BOOLEAN}))
        staging = files.ManagedFolder(self.spark, f"{self.path}/_staging", "replace")
        with self.catalog.transaction():
            ready, transformed = {}, {}
            try:
                flagged_df.write.options(**ENCODING).partitionBy(
                    _PENDING, self.column
                ).parquet(staging.path)
                if files.exists(
                    self.spark, pending_dir := f"{staging.path}/{_PENDING}=true"
                ):
                    transformed = self._write_rows(
                        transform(read_parquet(self.spark, pending_dir, self._stored))
                    )
                if files.exists(
                    self.spark, ready_dir := f"{staging.path}/{_PENDING}=false"
                ):
                    write_folder = _new_write_folder_name(self._types_tag())
                    files.move(self.spark, ready_dir, f"{self._folder}/{write_folder}")
                    ready = self._paths_in(write_folder)
                    self.catalog.put(TYPES + self._types_tag(), self._types())
            finally:
                staging.remove()
            empty_ids = (
                {*([0] if self.column == UNPARTITIONED else partitions)}
                - ready.keys()
                - transformed.keys()
            )
            self._start_anew(transformed | ready | self._blanks(empty_ids))
            self._extend(
                {
                    part_id: path
                    for part_id, path in transformed.items()
                    if part_id in ready
                },
                {},
            )

    def clear(self, partitions: Iterable[int]) -> None:
        """Truncate the given partitions without dropping them."""
        with self.catalog.transaction():
            self._start_anew(self._blanks(partitions))

    def append(self, rows: DataFrame, options: Options | None = None) -> DataFrame:
        """Append rows to their partitions and read them back with internal columns."""
        with self.catalog.transaction():
            written = self._write_rows(rows, options)
            self._extend(written, {})
        return self._scan(written.values())

    def edit(self, removed: DataFrame, added: DataFrame) -> None:
        """Mask ``removed`` and append ``added``. ``removed`` must be read from the current state with internal columns."""
        with self.catalog.transaction():
            write_tasks = partial(self._write_rows, added), partial(
                self._write_masks, removed
            )
            written, masks = run_concurrently(self.spark, *write_tasks)
            self._extend(written, masks)
            self._release_emptied(masks.keys() - written.keys())

    def fold_large_masks(self) -> None:
        """Rewrite the masked files if their masks are too large to broadcast, so that reads avoid a shuffle."""
        masked = {part_id: part for part_id, part in self.state().items() if part.masks}
        if masked and not self._mask_lookup(_get_masks(masked)).fits:
            rows = self._live_rows(
                _masked_files(_get_data_paths(masked), _get_masks(masked)),
                _get_masks(masked),
            )
            self._move_rows(
                rows,
                {
                    part_id: self._split(part.paths, part.masks)[0]
                    for part_id, part in masked.items()
                },
            )

    def rearrange(
        self,
        apply_layout: Callable[[DataFrame], DataFrame],
        partitions: Iterable[int] | None = None,
        options: Options | None = None,
    ) -> None:
        """Rewrite the partitions, purging masked rows. ``apply_layout`` must not change the data itself."""
        if state := self.state(partitions):
            self._move_rows(
                apply_layout(self.read_state(state, internal=True)),
                dict.fromkeys(state, ()),
                options,
            )

    def read_files(self, paths: Iterable[str]) -> DataFrame:
        """Read the live rows of the given files, identified by their internal ``_file`` values."""
        return self._live_rows(paths, _get_masks(self.state())).selectExpr(
            *map(quoted, self.schema.names)
        )

    @property
    def _folder(self) -> str:
        return f"{self.path}/{DATA_FOLDER}"

    @property
    def _stored(self) -> StructType:
        return struct_of(
            self.schema,
            self.internal,
            **({UNPARTITIONED: INT} if self.column == UNPARTITIONED else {}),
        )

    def _update(self, updates: State) -> None:
        self.catalog.update_state(TABLE + self.name, updates)

    def _start_anew(self, paths: dict[int, str]) -> None:
        revision = uuid.uuid4().hex
        self._update(
            {
                part_id: Partition(revision, revision, [path], [])
                for part_id, path in paths.items()
            }
        )

    def _extend(self, paths: dict[int, str], masks: dict[int, Mask]) -> None:
        state, revision = self.state(), uuid.uuid4().hex
        updates = {
            part_id: replace(state.get(part_id, NO_PARTITION), revision=revision)
            for part_id in paths | masks
        }
        for part_id, path in paths.items():
            non_empty = [
                old
                for old in updates[part_id].paths
                if not _get_write_folder_name(old).endswith(_EMPTY_SUFFIX)
            ]
            updates[part_id] = replace(updates[part_id], paths=[*non_empty, path])
        for part_id, mask in masks.items():
            updates[part_id] = replace(
                updates[part_id], masks=[*updates[part_id].masks, mask]
            )
        self._update(updates)

    def _release_emptied(self, partitions: Iterable[int]) -> None:
        """Drop the file references of any given partition whose rows are all masked."""
        state = self.state(partitions)
        if candidates := {
            part_id: part
            for part_id, part in state.items()
            if not self._split(part.paths, part.masks)[0]
        }:
            non_empty = (
                self.read_state(candidates, internal=True)
                .select(self.column)
                .distinct()
                .collect()
            )
            empty_paths = self._blanks(
                candidates.keys() - {part_id for (part_id,) in non_empty}
            )
            self._update(
                {
                    part_id: replace(state[part_id], paths=[path], masks=[])
                    for part_id, path in empty_paths.items()
                }
            )

    def _move_rows(
        self,
        rows: DataFrame,
        retained: Mapping[int, Iterable[str]],
        options: Options | None = None,
    ) -> None:
        """Rebuild the partitions from the ``retained`` paths plus ``rows``, without making derived tables stale."""
        with self.catalog.transaction():
            state, written = self.state(retained), self._write_rows(rows, options)
            written |= self._blanks(
                part_id
                for part_id in state
                if not retained[part_id] and part_id not in written
            )
            paths = {
                part_id: sorted(
                    filter(None, [*retained[part_id], written.get(part_id)])
                )
                for part_id in state
            }
            for key in [TABLE + self.name, *self.catalog.keys(SEEN)]:
                up_to_date = [
                    part_id
                    for part_id, part in self.catalog.state(key).items()
                    if part == state.get(part_id)
                ]
                updates = {
                    part_id: replace(state[part_id], paths=paths[part_id], masks=[])
                    for part_id in up_to_date
                }
                self.catalog.update_state(key, updates)

    def _types(self) -> dict[str, str]:
        return {column.name: column.dataType.simpleString() for column in self._stored}

    def _types_tag(self) -> str:
        return files.fingerprint(self._types())[:12]

    def _write(
        self, rows: DataFrame, tag: str, options: Options | None = None
    ) -> dict[int, str]:
        """Write to a new directory and return the path of each non-empty partition."""
        write_folder = _new_write_folder_name(tag)
        options = {**ENCODING, **(options or {})}
        if self.column == UNPARTITIONED:
            rows, observation = observe_metrics(
                rows.drop(UNPARTITIONED), rows=F.count("*")
            )
            rows.write.options(**options).parquet(
                f"{self._folder}/{write_folder}/{UNPARTITIONED}=0"
            )
            return (
                {0: f"{write_folder}/{UNPARTITIONED}=0"}
                if observation.get["rows"]
                else {}
            )
        rows.write.options(**options).partitionBy(self.column).parquet(
            f"{self._folder}/{write_folder}"
        )
        return self._paths_in(write_folder)

    def _paths_in(self, write_folder: str) -> dict[int, str]:
        names = files.list_relative_paths(self.spark, f"{self._folder}/{write_folder}")
        return {int(name.partition("=")[2]): f"{write_folder}/{name}" for name in names}

    def _write_rows(
        self, rows: DataFrame, options: Options | None = None
    ) -> dict[int, str]:
        if written := self._write(
            rows.to(struct_of(self.schema, self.internal)), self._types_tag(), options
        ):
            self.catalog.put(TYPES + self._types_tag(), self._types())
        return written

    def _write_masks(self, removed: DataFrame) -> dict[int, Mask]:
        words = removed.groupBy(self.column, "_file", F.expr(_WORD).alias("_word"))
        words = words.agg(F.expr(f"bit_or({_BIT})").alias("_bits"))
        words, observation = observe_metrics(
            words,
            size=count_sum(estimate_row_bytes(words)),
            files=F.collect_set("_file"),
        )
        written = self._write(words, "masks")
        masked_files = sorted(observation.get["files"])
        return {
            part_id: Mask(
                path,
                [name for name in masked_files if f"/{self.column}={part_id}/" in name],
                observation.get["size"],
            )
            for part_id, path in written.items()
        }

    def _blanks(self, partitions: Iterable[int]) -> dict[int, str]:
        write_folder = _new_write_folder_name(self._types_tag()) + _EMPTY_SUFFIX
        if paths := {
            part_id: f"{write_folder}/{self.column}={part_id}" for part_id in partitions
        }:
            empty_df = empty_frame(self.spark, self._stored).drop(self.column)
            run_concurrently(
                self.spark,
                *(
                    partial(empty_df.write.parquet, f"{self._folder}/{path}")
                    for path in paths.values()
                ),
            )
            self.catalog.put(TYPES + self._types_tag(), self._types())
        return paths

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        """Scan ``paths`` with internal columns, ignoring masks. Files with older column types are read separately."""
        stored_schema = self._stored
        current_types = self._types()
        tags = {
            path: path.removeprefix(f"{_WRITE_ID}=").partition("-")[0]
            for path in sorted(paths)
        }
        old_types_by_tag = {
            tag: tuple(
                entry
                for entry in self.catalog.get(TYPES + tag).items()
                if current_types.get(*entry) != entry[1]
            )
            for tag in set(tags.values())
        }

        def read_and_cast(old_types: tuple[tuple[str, str], ...]) -> DataFrame:
            schema = struct_of(
                stored_schema,
                **{name: StructType.fromDDL(ddl) for name, ddl in old_types},
                **{_WRITE_ID: TEXT},
            )
            matching_paths = (
                f"{self._folder}/{path}"
                for path, tag in tags.items()
                if old_types_by_tag[tag] == old_types
            )
            rows = (
                self.spark.read.schema(schema)
                .option("basePath", self._folder)
                .parquet(*matching_paths)
            )
            file_expr = (
                f"substring_index(_metadata.file_path, '/{DATA_FOLDER}/', -1) AS _file"
            )
            rows = rows.selectExpr(
                *map(quoted, stored_schema.names),
                file_expr,
                "_metadata.row_index AS _position",
            )
            return rows.withColumns(
                {
                    name: F.col(quoted(name)).cast(current_types[name])
                    for name, _ in old_types
                }
            )

        if not tags:
            return empty_frame(
                self.spark, struct_of(stored_schema, _file=TEXT, _position=LONG)
            )
        return reduce(
            DataFrame.union, map(read_and_cast, sorted(set(old_types_by_tag.values())))
        )

    def _files(self, paths: Iterable[str]) -> set[str]:
        """Return ``paths`` with each directory expanded into its files."""
        file_paths = set()
        for path in paths:
            write_folder, _, subpath = path.partition("/")
            names = _list_write_files(self.spark, f"{self._folder}/{write_folder}").get(
                subpath
            )
            file_paths.update([f"{path}/{name}" for name in names] if names else [path])
        return file_paths

    def _split(
        self, paths: Iterable[str], masks: Sequence[Mask]
    ) -> tuple[set[str], set[str]]:
        """Split ``paths`` into paths with no masked rows and files with at least one."""
        paths = set(paths)
        masked_files = _masked_files(paths, masks)
        masked_dirs = paths & {name.rpartition("/")[0] for name in masked_files}
        return (
            paths - masked_dirs | self._files(masked_dirs)
        ) - masked_files, masked_files

    def _live_rows(self, paths: Iterable[str], masks: Sequence[Mask]) -> DataFrame:
        unmasked_paths, masked_files = self._split(paths, masks)
        if not masked_files:
            return self._scan(unmasked_paths)
        rows = self._join_masks(self._scan(masked_files), masks, "left_anti")
        return self._scan(unmasked_paths).unionByName(rows) if unmasked_paths else rows

    def _rows_only_in(
        self, state: State, exclusive_paths: set[str], other: State
    ) -> DataFrame:
        """Return the live rows of ``state`` in ``exclusive_paths``, plus rows in shared files masked only in ``other``."""
        rows = self._live_rows(exclusive_paths, _get_masks(state))
        other_masks = _diff_masks(other, state)
        if not (masked_files := _masked_files(_get_data_paths(state), other_masks)):
            return rows
        masked_df = self._join_masks(
            self._live_rows(masked_files, _diff_masks(state, other)),
            other_masks,
            "left_semi",
        )
        return rows.unionByName(masked_df)

    def _mask_lookup(self, masks: Sequence[Mask]) -> Lookup:
        """Build a mask lookup by word, or packed into ``_words`` blocks if only that form can be broadcast."""
        paths = tuple(sorted(f"{self._folder}/{mask.path}" for mask in masks))
        size_bytes = sum(
            {_get_write_folder_name(mask.path): mask.size for mask in masks}.values()
        )
        if (word_lookup := Lookup(_read_masks(self.spark, paths), size_bytes)).fits:
            return word_lookup
        block_lookup = Lookup(
            _merge_masks_into_blocks(word_lookup.table),
            _mask_blocks_bytes(self.spark, paths),
        )
        return block_lookup if block_lookup.fits else word_lookup

    def _join_masks(
        self, rows: DataFrame, masks: Sequence[Mask], how: str
    ) -> DataFrame:
        """Join rows to their masks. A word covers at most 64 rows, so a shuffle join needs no salting."""
        lookup = self._mask_lookup(masks)
        masks_df = lookup.table.withColumnRenamed("_file", "_masked").hint(
            "broadcast" if lookup.fits else "merge"
        )
        key_condition = f"{_WORD} = _word"
        bits_expr = "_bits"
        if "_words" in masks_df.columns:
            key_condition = f"{_WORD} div {_BLOCK_WORDS} = _block"
            bits_expr = f"get(_words, int({_WORD} % {_BLOCK_WORDS}))"
        return rows.join(
            masks_df,
            F.expr(
                f"_file = _masked AND {key_condition} AND {_BIT} & {bits_expr} <> 0"
            ),
            how,
        )


def _read_masks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return (
        spark.read.schema(_MASKS).option("recursiveFileLookup", "true").parquet(*paths)
    )


def _with_block_position(words: DataFrame) -> DataFrame:
    return words.selectExpr(
        "*",
        f"_word div {_BLOCK_WORDS} AS _block",
        f"int(_word % {_BLOCK_WORDS}) AS _place",
    )


def _merge_masks_into_blocks(words: DataFrame) -> DataFrame:
    """Merge masks with bitwise OR into blocks with one bit per row. Each block ends at its last non-zero word."""
    merged_df = (
        _with_block_position(words)
        .groupBy("_file", "_block", "_place")
        .agg(F.bit_or("_bits").alias("_bits"))
    )
    blocks = merged_df.groupBy("_file", "_block").agg(
        F.max("_place").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("_place", "_bits"))).alias("_bits"),
    )
    dense_words = F.transform(
        F.sequence(F.lit(0), "_last"), lambda offset: F.try_element_at("_bits", offset)
    )
    return blocks.select("_file", "_block", dense_words.alias("_words"))


@lru_cache(maxsize=256)
def _mask_blocks_bytes(spark: SparkSession, paths: tuple[str, ...]) -> int:
    """Estimate the output size of :func:`_merge_masks_into_blocks` in bytes. Cached because masks are immutable."""
    blocks = (
        _with_block_position(_read_masks(spark, paths))
        .groupBy("_file", "_block")
        .agg(F.max("_place").alias("_last"))
    )
    return blocks.agg(
        count_sum(estimate_row_bytes(blocks) + 8 * (F.col("_last") + 1))
    ).first()[0]


@lru_cache(maxsize=256)
def _list_write_files(spark: SparkSession, write_folder: str) -> dict[str, list[str]]:
    """List a write's files by partition directory. Cached because completed writes are immutable."""
    return files.list_files_by_folder(spark, write_folder)


def _new_write_folder_name(tag: str) -> str:
    return f"{_WRITE_ID}={tag}-{uuid.uuid4().hex}"


def _get_write_folder_name(path: str) -> str:
    return path.partition("/")[0]


def _get_data_paths(state: State) -> set[str]:
    return {path for partition in state.values() for path in partition.paths}


def _get_masks(state: State) -> list[Mask]:
    return [mask for partition in state.values() for mask in partition.masks]


def _diff_masks(state: State, other: State) -> list[Mask]:
    other_paths = {mask.path for mask in _get_masks(other)}
    return [mask for mask in _get_masks(state) if mask.path not in other_paths]


def _masked_files(paths: set[str], masks: Sequence[Mask]) -> set[str]:
    """Return the files with masked rows whose own path or parent directory is in ``paths``."""
    return {
        name
        for mask in masks
        for name in mask.files
        if not paths.isdisjoint((name, name.rpartition("/")[0]))
    }

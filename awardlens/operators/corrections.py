"""Apply drop and fix rules in order, in a single pass over the contracts.

Rules are kept in a table, so the query plan does not grow with their number. Each rule is indexed by
one of its conditions, its *anchor*, preferably on a column that no rule assigns. One equi-join per
anchor column attaches the few candidate rules to each row, and these are then applied in order.

A rule whose condition columns are all assigned by some rule may match a row only after another fix.
These *wildcard* rules are joined to every row that matches any anchor. Most rows match none and skip
rule evaluation.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructType

from awardlens.functions.binding import any_of, column_function
from awardlens.functions.numbers import count_sum
from awardlens.operators.rules import RULE_KEY, parse_typed_rules
from awardlens.schema import TEXT, YEAR, quoted
from awardlens.skew.joins import (
    Lookup,
    as_lookup,
    broadcast_limit,
    join_lookup,
    estimate_row_bytes,
)
from awardlens.sources.scratch import materialize_with_metrics

# Preferred anchor columns, most selective first; all other columns rank after these.
_SELECTIVE_COLUMNS = (
    "contractid",
    "contractnumber",
    "normalized_contractors",
    "entityid",
)
_WILDCARD_JOIN_KEY = "*"
# Maximum number of changed rules to push down to the scan as a filter.
_MAX_PUSHDOWN_RULES = 128


@dataclass(frozen=True)
class Corrections:
    """Correction rules validated against a table's schema. Create with :func:`load_corrections`."""

    rules: Lookup
    columns: dict[str, DataType]
    assigned: Sequence[str]
    anchors: Sequence[str]
    has_unconditional: bool
    digest: int | None

    def apply(self, df: DataFrame) -> DataFrame:
        """Remove rows that match a drop rule and apply all fixes. Match keys are not recomputed."""
        outcome = F.col("_outcome")
        retained = self._with_outcome(df).filter(_is_kept(outcome))
        return retained.select(
            *(self.value_after(outcome, name).alias(name) for name in df.columns)
        )

    def with_outcome(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a struct column with the result of the rules for each row, or null if no rule can match."""
        return self._with_outcome(df).select(
            *map(quoted, df.columns), F.col("_outcome").alias(output_col)
        )

    def value_after(self, outcome: Column, name: str) -> Column:
        """Return the corrected value of a column, given a rule outcome."""
        if name.lower() not in self.assigned:
            return F.col(quoted(name))
        corrected = outcome["cells"][list(self.columns).index(name.lower())]
        return F.when(outcome.isNull(), F.col(quoted(name))).otherwise(
            corrected.cast(self.columns[name.lower()])
        )

    def match_counts(self, df: DataFrame) -> DataFrame:
        """Dry-run the rules in order and return each rule's matched row count and status."""
        matches = self._with_outcome(df).select(F.inline_outer("_outcome.hits"))
        counts = matches.groupBy(*RULE_KEY).agg(F.count("*").alias("hits"))
        match_count = F.coalesce("hits", F.lit(0))
        outcome = (
            F.when(~F.col("acts"), "skipped")
            .when(match_count == 0, "dead")
            .otherwise("applied")
        )
        return self.rules.table.join(counts, list(RULE_KEY), "left").select(
            "file_no",
            "rule_kind",
            "rule_no",
            match_count.alias("matched_rows"),
            outcome.alias("outcome"),
        )

    def _with_outcome(self, df: DataFrame) -> DataFrame:
        """Add the result of :func:`_apply_rules` as ``_outcome``, which is null if no rule can match."""
        rules_by_key = self._rules_by_slot()
        joined = df
        rule_cols = [f"_on_{anchor}" for anchor in self.anchors]
        for anchor, name in zip(self.anchors, rule_cols):
            join_key = _slot(F.lit(anchor), F.col(quoted(anchor)).cast(TEXT))
            joined = _join_rules(
                joined, join_key, self._lookup(rules_by_key, f"{anchor}="), name
            )
        # Unlike a literal true, this is not constant-folded, so the join below stays an equi-join.
        always_true = F.spark_partition_id() >= 0
        is_candidate = (
            always_true
            if self.has_unconditional
            else F.coalesce(*rule_cols, F.lit(None)).isNotNull()
        )
        wildcard_lookup = self._lookup(rules_by_key, _WILDCARD_JOIN_KEY)
        joined = _join_rules(
            joined,
            F.when(is_candidate, _WILDCARD_JOIN_KEY),
            wildcard_lookup,
            "_roaming",
        )

        candidate_rules = F.concat(
            *(F.coalesce(name, F.array()) for name in [*rule_cols, "_roaming"])
        )
        cells = F.array(
            *(F.col(quoted(name)).cast(TEXT) for name in self.columns)
        ).cast("array<string>")
        rule_input = F.when(
            is_candidate, F.struct(candidate_rules.alias("rules"), cells.alias("cells"))
        )
        return joined.withColumn("_work", rule_input).withColumn(
            "_outcome", _apply_rules("_work")
        )

    def _lookup(self, rules_by_key: DataFrame, prefix: str) -> Lookup:
        """Return the rule lookup for a join key prefix.

        A small rule set shares one broadcast. A larger one is sized per anchor, so only large lookups need a shuffle.
        """
        if self.rules.size <= broadcast_limit(rules_by_key.sparkSession):
            return Lookup(rules_by_key, self.rules.size)
        return as_lookup(rules_by_key.filter(F.col("_slot").startswith(prefix)))

    def _rules_by_slot(self) -> DataFrame:
        """Group rules into ``_rules`` by the join key ``_slot``, replacing column names with positions.

        Wildcard rules share one join key and leave an empty list under their anchor key, so it still matches.
        """

        def to_positional(field: Column) -> Column:
            position = (
                F.array_position(
                    _string_array_literal(self.columns), field["column_name"]
                )
                - 1
            )
            return F.struct(
                position.cast("int").alias("position"), field["value"].alias("value")
            )

        condition_cols = F.col("conditions.column_name")
        anchor_col = F.get(
            F.array_intersect(_string_array_literal(self.anchors), condition_cols), 0
        )
        anchor_value = F.get(
            "conditions.value",
            (F.array_position(condition_cols, anchor_col) - 1).cast("int"),
        )
        rule = F.struct(
            *RULE_KEY,
            F.transform("conditions", to_positional).alias("conditions"),
            F.transform("assignments", to_positional).alias("assignments"),
        )
        is_wildcard = (
            F.size(F.array_except(condition_cols, _string_array_literal(self.assigned)))
            == 0
        )
        join_keys = F.array_compact(
            F.array(
                _slot(anchor_col, anchor_value), F.when(is_wildcard, _WILDCARD_JOIN_KEY)
            )
        )
        keyed_rules = self.rules.table.filter("acts").withColumn(
            "_slot", F.explode(join_keys)
        )
        belongs_to_key = is_wildcard == (F.col("_slot") == _WILDCARD_JOIN_KEY)
        return keyed_rules.groupBy("_slot").agg(
            F.collect_list(F.when(belongs_to_key, rule)).alias("_rules")
        )


def _is_kept(outcome: Column) -> Column:
    return ~outcome["dropped"].eqNullSafe(True)


def _string_array_literal(names: Iterable[str]) -> Column:
    return F.lit(list(names)).cast("array<string>")


def _slot(column: Column, value: Column) -> Column:
    return F.concat(column, F.lit("="), value)


def _join_rules(
    df: DataFrame, join_key: Column, lookup: Lookup, output_col: str
) -> DataFrame:
    joined = join_lookup(df.withColumn("_slot", join_key), lookup, ["_slot"], "left")
    return joined.withColumnRenamed("_rules", output_col).drop("_slot")


@column_function
def _apply_rules(work: Column) -> Column:
    """Apply a row's ``rules`` in order and return its ``cells``, ``dropped`` flag and matched rules (``hits``)."""
    empty_hits = F.array().cast(
        "array<struct<rule_kind:string,file_no:bigint,rule_no:int>>"
    )
    return F.aggregate(
        F.sort_array(work["rules"]),
        _build_state(work["cells"], F.lit(False), empty_hits),
        _apply_rule,
    )


def _build_state(cells: Column, dropped: Column, hits: Column) -> Column:
    return F.struct(cells.alias("cells"), dropped.alias("dropped"), hits.alias("hits"))


def _apply_rule(state: Column, rule: Column) -> Column:
    def matches_conditions(cells: Column) -> Column:
        return F.forall(
            rule["conditions"],
            lambda condition: F.get(cells, condition["position"]) == condition["value"],
        )

    def apply_assignment(cells: Column, assignment: Column) -> Column:
        def update_cell(cell: Column, position: Column) -> Column:
            return F.when(
                position == assignment["position"], assignment["value"]
            ).otherwise(cell)

        return F.when(
            matches_conditions(cells), F.transform(cells, update_cell)
        ).otherwise(cells)

    next_state = _build_state(
        F.aggregate(rule["assignments"], state["cells"], apply_assignment),
        rule["rule_kind"] == "Drop",
        F.array_append(
            state["hits"],
            F.struct(*(rule[key_col].alias(key_col) for key_col in RULE_KEY)),
        ),
    )
    return F.when(
        ~state["dropped"] & matches_conditions(state["cells"]), next_state
    ).otherwise(state)


def load_corrections(
    rule_files: DataFrame, schema: StructType, aliases: Mapping[str, str] | None = None
) -> Corrections:
    """Parse rule files against a table's schema. Raise ``ValueError`` if a rule is invalid for the table.

    Rules may also refer to a column by one of the ``aliases``.
    """
    return restore_corrections(
        parse_typed_rules(rule_files, _get_atomic_column_types(schema), aliases or {}),
        schema,
    )


def _get_atomic_column_types(schema: StructType) -> dict[str, DataType]:
    return {
        field.name.lower(): field.dataType
        for field in schema
        if isinstance(field.dataType, AtomicType)
    }


def restore_corrections(rules: DataFrame, schema: StructType) -> Corrections:
    """Validate a parsed ``rules`` table and build :class:`Corrections` from it.

    Only the distinct rule signatures (the columns they test and assign) are collected to the driver.
    """
    types = _get_atomic_column_types(schema)
    rule_fields = ("conditions", "assignments", "misfits")
    signature = F.struct(
        *(
            F.sort_array(F.array_distinct(f"{field}.column_name")).alias(field)
            for field in rule_fields
        ),
        "acts",
    )
    table, metrics = materialize_with_metrics(
        rules,
        size=count_sum(estimate_row_bytes(rules)),
        shapes=F.collect_set(signature),
        digest=F.bit_xor(F.xxhash64(F.to_json(F.struct(*rules.columns)))),
    )
    signatures = metrics["shapes"]
    condition_cols, assigned_cols, mismatched_cols = (
        {column for signature in signatures for column in signature[field]}
        for field in rule_fields
    )
    if unknown_cols := (condition_cols | assigned_cols) - types.keys():
        raise ValueError(
            f"Rules name unknown columns: {', '.join(sorted(unknown_cols))}"
        )
    if mismatched_cols:
        raise ValueError(
            f"Rules assign values that do not fit the columns {', '.join(sorted(mismatched_cols))}"
        )
    if YEAR in assigned_cols:
        raise ValueError(
            f"Rules cannot assign {YEAR}, because years are stored and cleaned separately"
        )
    return Corrections(
        rules=Lookup(table, metrics["size"]),
        columns={name: types[name] for name in sorted(condition_cols | assigned_cols)},
        assigned=sorted(assigned_cols),
        anchors=_select_join_columns(
            [signature for signature in signatures if signature["acts"]], assigned_cols
        ),
        has_unconditional=any(
            signature["acts"] and not signature["conditions"]
            for signature in signatures
        ),
        digest=metrics["digest"],
    )


def _select_join_columns(
    signatures: Sequence[Row], assigned_cols: set[str]
) -> list[str]:
    """Return the preferred condition column of each rule signature, in priority order."""

    def sort_key(column: str) -> tuple[bool, int, str]:
        return (
            column in assigned_cols,
            (*_SELECTIVE_COLUMNS, column).index(column),
            column,
        )

    join_cols = {
        min(signature["conditions"], key=sort_key)
        for signature in signatures
        if signature["conditions"]
    }
    return sorted(join_cols, key=sort_key)


def apply_corrections(df: DataFrame, rule_files: DataFrame) -> DataFrame:
    """Apply all drops, then all fixes, ordered by file and position. Later rules see earlier results."""
    return load_corrections(rule_files, df.schema).apply(df)


def diff_rule_outcomes(
    df: DataFrame, old_rules: Corrections | None, new_rules: Corrections | None
) -> DataFrame:
    """Return ``before`` and ``after`` structs for each uncorrected row on which two rule sets disagree.

    A side is null if its rules drop the row. Both sets run in one pass, and rows are never compared
    with each other, so duplicate rows need no unique key.
    """
    is_retained, values, assigned_cols = {}, {}, set()
    candidates = df.filter(
        _build_changed_rules_filter(
            [rule_set for rule_set in (old_rules, new_rules) if rule_set]
        )
    )
    for side, corrections in {"before": old_rules, "after": new_rules}.items():
        is_retained[side], values[side] = F.lit(True), {
            name: F.col(quoted(name)) for name in df.columns
        }
        if corrections:
            candidates, outcome = corrections.with_outcome(
                candidates, f"_{side}"
            ), F.col(f"_{side}")
            is_retained[side] = _is_kept(outcome)
            values[side] = {
                name: corrections.value_after(outcome, name) for name in df.columns
            }
            assigned_cols.update(corrections.assigned)
    compare_cols = [name for name in df.columns if name.lower() in assigned_cols]
    values_differ = any_of(
        [
            ~values["before"][name].eqNullSafe(values["after"][name])
            for name in compare_cols
        ]
    )
    is_changed = F.when(
        is_retained["before"] & is_retained["after"], values_differ
    ).otherwise(is_retained["before"] | is_retained["after"])
    structs = {
        side: F.struct(*(value.alias(name) for name, value in cols.items()))
        for side, cols in values.items()
    }
    return candidates.filter(is_changed).select(
        *(F.when(is_retained[side], row).alias(side) for side, row in structs.items())
    )


def _build_changed_rules_filter(rule_sets: list[Corrections]) -> Column:
    """Build a Parquet pushdown filter for rows that could match a rule found in only one of the rule sets.

    Drop rules test the stored values. Fix rules are only guaranteed to do so for columns that no rule assigns.
    """
    if not rule_sets:
        return F.lit(False)
    rules = reduce(
        DataFrame.union, (rule_set.rules.table.filter("acts") for rule_set in rule_sets)
    )
    rule_counts = rules.groupBy(*RULE_KEY, "conditions", "assignments").count()
    if (
        len(
            changed_rules := rule_counts.filter("count = 1")
            .limit(_MAX_PUSHDOWN_RULES + 1)
            .collect()
        )
        > _MAX_PUSHDOWN_RULES
    ):
        return F.lit(True)
    types = {
        name: data_type.simpleString()
        for rule_set in rule_sets
        for name, data_type in rule_set.columns.items()
    }
    assigned_cols = {name for rule_set in rule_sets for name in rule_set.assigned}

    def build_predicate(rule: Row) -> Column:
        conditions = (
            (condition["column_name"], condition["value"])
            for condition in rule["conditions"]
        )
        pushable = (
            (name, value)
            for name, value in conditions
            if rule["rule_kind"] == "Drop" or name not in assigned_cols
        )
        predicates = (
            F.col(quoted(name)) == F.lit(value).try_cast(types[name])
            for name, value in pushable
        )
        return reduce(and_, predicates, F.lit(True))

    return any_of(list(map(build_predicate, changed_rules)))

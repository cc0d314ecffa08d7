"""Batch search over the contract register, returning one sorted page of results per request."""

from functools import reduce
from itertools import chain, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.functions.binding import any_of
from awardlens.functions.keys import lower_case
from awardlens.functions.numbers import count_sum
from awardlens.operators.terms import get_grant_day
from awardlens.schema import DATE_COLUMNS
from awardlens.skew.joins import (
    GROUP_LIMIT,
    Lookup,
    as_lookup,
    join_lookup,
    join_selective,
    estimate_row_bytes,
)
from awardlens.skew.ranks import values_at_ranks
from awardlens.sources.scratch import stash, materialize_with_metrics

RESULT_ORDER = ("dateofgrant", "contractid", "amounttopay", "contractors")

_PAGINATION_COLUMNS = ("request_id", "start_row", "page_length")
# Equality filters, most selective first.
_EXACT_FILTERS = (
    "contractnumber",
    "pconumber",
    "contractors",
    "service",
    "fundid",
    "entityid",
    "servicegroup",
    "contractingformid",
)
# Up to this many requests are pushed down as individual predicates, so the scan can use Bloom filters.
_MAX_PUSHDOWN_REQUESTS = 64
# Range filters mapped to the columns they constrain. Both bounds are inclusive.
_LOWER_BOUND_FILTERS = {
    "dateofgrantfrom": "dateofgrant",
    "effectivedatefrom": "effectivedatefrom",
    "amountfrom": "amounttopay",
}
_UPPER_BOUND_FILTERS = {
    "dateofgrantto": "dateofgrant",
    "effectivedateto": "effectivedateto",
    "amountto": "amounttopay",
}
# Maximum number of date ranges pushed down to the second scan; nearby days are merged into one range.
_MAX_DAY_RANGES = 32
_NULL_DAY_SENTINEL = 2**31 - 1
# Award years are bucketed modulo this, so an open-ended date range maps to a bounded number of buckets.
_NUM_YEAR_BUCKETS = 64


def search(
    df: DataFrame, requests: DataFrame, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Return each request's page of matches, numbered in :data:`RESULT_ORDER`, with the total match count.

    A request may match the entire register, so its matches are never fully sorted. Daily match
    counts identify the days that the page covers, and only those days are ranked.
    """
    offset = F.col("start_row").cast("long")
    page_end = offset + F.col("page_length")

    def overlaps_page(start: Column, end: Column, _: Column) -> Column:
        return F.greatest(start, offset) < F.least(end, page_end)

    day = F.coalesce(
        F.unix_date(F.col("dateofgrant").cast("date")), F.lit(_NULL_DAY_SENTINEL)
    )
    matches = match_requests(
        df.drop(*_PAGINATION_COLUMNS), requests, *_PAGINATION_COLUMNS
    ).withColumn("weight", F.lit(1))
    page = values_at_ranks(
        matches,
        _PAGINATION_COLUMNS,
        RESULT_ORDER,
        day,
        overlaps_page,
        group_limit,
        lambda days: _build_day_range_filter(df, days),
    )
    row_numbers = F.sequence(
        F.greatest("start", offset) + 1,
        F.least(F.col("start") + F.col("weight"), page_end),
    )
    return page.select(
        "request_id",
        F.explode(row_numbers).alias("hit_no"),
        *RESULT_ORDER,
        F.col("total").alias("records_filtered"),
    )


def search_unpaged(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all matches for each request, with its ``request_id`` and match count (``records_filtered``)."""
    matches = stash(match_requests(df, requests, "request_id"))
    totals = as_lookup(
        matches.groupBy("request_id").agg(F.count("*").alias("records_filtered"))
    )
    return join_lookup(matches, totals, ["request_id"]).select(
        *matches.columns, "records_filtered"
    )


def match_requests(
    df: DataFrame, requests: DataFrame, *request_columns: str
) -> DataFrame:
    """Join each request's ``request_columns`` to every contract row that satisfies all of its filters.

    Null filters are ignored, and optional filter columns may be missing from the requests. The scan is
    prefiltered to rows that could match any request. Each request is then bucketed by its most selective
    equality filter, or by year if it has none, so that candidate pairs can be found with an equi-join.
    """
    filter_bounds = _collect_filter_bounds(requests)
    exact_filters = [
        column
        for column in _EXACT_FILTERS
        if any(column in bounds for bounds in filter_bounds)
    ]
    scan_predicates = [
        _build_bounds_predicate(
            df,
            {name: _build_bound_literals(*min_max) for name, min_max in bounds.items()},
        )
        for bounds in filter_bounds
    ]
    year_bucket = F.coalesce(
        _get_year_bucket(F.year(get_grant_day(df))), F.lit(_NUM_YEAR_BUCKETS)
    )
    bucket_keys = {column: _slot(column, F.col(column)) for column in exact_filters} | {
        "year": _slot("year", year_bucket)
    }
    matches = _join_by_bucket(
        df.filter(any_of(scan_predicates)),
        bucket_keys,
        _bucket_requests(requests, exact_filters),
    )
    for name in sorted(set(chain(*filter_bounds))):
        filter_value = F.col(f"wants_{name}")
        matches = matches.filter(
            filter_value.isNull()
            | _build_bounds_predicate(df, {name: (filter_value, filter_value)})
        )
    name_substring = F.col("wants_contractorname")
    matches = matches.filter(
        name_substring.isNull() | lower_case("contractors").contains(name_substring)
    )
    return matches.select(
        *(F.col(f"wants_{name}").alias(name) for name in request_columns), *df.columns
    )


def _join_by_bucket(
    df: DataFrame, bucket_keys: dict[str, Column], bucketed_requests: DataFrame
) -> DataFrame:
    """Join each row to the requests that share one of its bucket keys.

    Request sizes are estimated per filter. If a filter's requests are too large to broadcast, only
    rows matching one of their values are shuffled, rather than every row once per bucket key.
    """
    bucket_filter = F.col("_filed_under")
    sizes = {
        name: count_sum(
            F.when(bucket_filter == name, estimate_row_bytes(bucketed_requests))
        )
        for name in bucket_keys
    }
    requests, sizes = materialize_with_metrics(bucketed_requests, **sizes)
    filter_groups: list[list[str]] = []
    for name in sorted(bucket_keys, key=sizes.get):
        if (
            filter_groups
            and Lookup(
                requests,
                sum(sizes[filter_name] for filter_name in [*filter_groups[-1], name]),
            ).fits
        ):
            filter_groups[-1].append(name)
        else:
            filter_groups.append([name])

    def join_filter_group(names: list[str]) -> DataFrame:
        probe_df = df.withColumn(
            "_slot", F.explode(F.array(*map(bucket_keys.get, names)))
        )
        return join_selective(
            probe_df,
            Lookup(
                requests.filter(bucket_filter.isin(names)), sum(map(sizes.get, names))
            ),
            ["_slot"],
        )

    return reduce(DataFrame.unionByName, map(join_filter_group, filter_groups))


def _collect_filter_bounds(requests: DataFrame) -> list[dict[str, tuple]]:
    """Group requests by the filters they set and collect each filter's min and max value per group.

    Small batches are not grouped: each request gets its own entry.
    """
    filter_names = [
        name
        for name in (*_EXACT_FILTERS, *_LOWER_BOUND_FILTERS, *_UPPER_BOUND_FILTERS)
        if name in requests.columns
    ]
    if (
        len(
            first_rows := requests.select(*filter_names)
            .limit(_MAX_PUSHDOWN_REQUESTS + 1)
            .collect()
        )
        <= _MAX_PUSHDOWN_REQUESTS
    ):
        return [
            {
                name: (value, value)
                for name, value in zip(filter_names, row)
                if value is not None
            }
            for row in first_rows
        ]
    min_max_aggregates = (
        F.struct(F.min(name), F.max(name)).alias(name) for name in filter_names
    )
    group_bounds = (
        requests.groupBy(*map(F.isnull, filter_names))
        .agg(*min_max_aggregates)
        .collect()
    )
    return [
        {name: bounds[name] for name in filter_names if bounds[name][0] is not None}
        for bounds in group_bounds
    ]


def _build_bound_literals(lower: object, upper: object) -> tuple[Column, Column]:
    lower_literal = F.lit(lower)
    return lower_literal, lower_literal if lower == upper else F.lit(upper)


def _build_bounds_predicate(
    df: DataFrame, filter_bounds: dict[str, tuple[Column, Column]]
) -> Column:
    """Build a predicate for rows that satisfy every filter for some value within that filter's bounds."""

    def get_comparable_column(column: str) -> Column:
        if column == "dateofgrant":
            return get_grant_day(df)
        return F.col(column).cast("date") if column in DATE_COLUMNS else F.col(column)

    def build_condition(name: str, lower: Column, upper: Column) -> Column:
        if name in _LOWER_BOUND_FILTERS:
            return get_comparable_column(_LOWER_BOUND_FILTERS[name]) >= lower
        if name in _UPPER_BOUND_FILTERS:
            return get_comparable_column(_UPPER_BOUND_FILTERS[name]) <= upper
        return (
            get_comparable_column(name) == lower
            if lower is upper
            else get_comparable_column(name).between(lower, upper)
        )

    return reduce(
        and_,
        (build_condition(name, *min_max) for name, min_max in filter_bounds.items()),
        F.lit(True),
    )


def _build_day_range_filter(df: DataFrame, days: list[int]) -> Column:
    """Build a filter covering the sorted ``days``, split into ranges at the widest gaps between them."""
    grant_day = get_grant_day(df)
    non_null_days = [day for day in days if day != _NULL_DAY_SENTINEL]
    gaps = sorted(
        sorted(pairwise(non_null_days), key=lambda gap: gap[0] - gap[1])[
            : _MAX_DAY_RANGES - 1
        ]
    )
    bounds = [
        F.date_from_unix_date(F.lit(day))
        for day in chain(non_null_days[:1], *gaps, non_null_days[-1:])
    ]
    return any_of(
        [
            *map(grant_day.between, bounds[::2], bounds[1::2]),
            grant_day.isNull() & F.lit(_NULL_DAY_SENTINEL in days),
        ]
    )


def _slot(filter_name: str, value: Column) -> Column:
    return F.xxhash64(F.lit(filter_name), value)


def _get_year_bucket(year: Column) -> Column:
    return F.pmod(year, F.lit(_NUM_YEAR_BUCKETS))


def _bucket_requests(requests: DataFrame, exact_filters: list[str]) -> DataFrame:
    """Explode requests by bucket key (``_slot``) and rename their columns to ``wants_<column>``.

    ``_filed_under`` holds the name of the filter used for bucketing.
    """
    start_year = F.year("dateofgrantfrom")
    end_year = F.year("dateofgrantto")
    range_buckets = F.transform(F.sequence(start_year, end_year), _get_year_bucket)
    all_buckets_with_null = F.sequence(F.lit(0), F.lit(_NUM_YEAR_BUCKETS))
    year_buckets = F.when(
        F.abs(end_year - start_year) < _NUM_YEAR_BUCKETS, range_buckets
    ).otherwise(all_buckets_with_null)
    exact_keys = [
        F.when(F.col(column).isNotNull(), F.array(_slot(column, F.col(column))))
        for column in exact_filters
    ]
    bucket_keys = F.coalesce(
        *exact_keys, F.transform(year_buckets, lambda year: _slot("year", year))
    )
    return requests.withColumn("contractorname", lower_case("contractorname")).select(
        F.explode(bucket_keys).alias("_slot"),
        F.coalesce(
            *(F.when(F.col(name).isNotNull(), name) for name in exact_filters),
            F.lit("year"),
        ).alias("_filed_under"),
        *(F.col(name).alias(f"wants_{name}") for name in requests.columns),
    )

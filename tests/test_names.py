"""Test spelling canonicalization, entity resolution and contractor networks."""

import logging
import random
import string
from itertools import combinations

import duckdb
import pytest

from awardlens.operators import identities, networks, spellings
from awardlens.queries.names import link_contractor_identities
from awardlens.schema import CONTRACTS
from awardlens.skew.edits import edit_distance_join
from tests.support import frame, collect_sorted_tuples, values


def named(spark, counts: dict[str | None, int], year: int = 2024):
    rows = [
        {"contractors": name, "grant_year": year}
        for name, count in counts.items()
        for _ in range(count)
    ]
    return frame(spark, CONTRACTS, rows)


def test_merge_selects_most_frequent_spelling_and_is_idempotent(spark):
    counts = {
        "Acme Inc": 3,
        "ACME INC": 2,
        "Acme-Inc": 1,
        "Beta Co": 2,
        "BETA CO": 2,
        "---": 2,
        "-": 1,
        None: 1,
    }
    df = named(spark, counts)
    resolution = spellings.resolve_spellings(df)
    merged_df = resolution.apply(df)
    assert values(merged_df, "contractors") == [
        "-",
        "---",
        "---",
        *["Acme Inc"] * 6,
        *["BETA CO"] * 4,
        None,
    ]
    assert resolution.figures["contractors"] == {
        "name_keys": 2,
        "contested_keys": 2,
        "rows_updated": 5,
    }
    assert collect_sorted_tuples(
        spellings.merge_spellings(merged_df)
    ) == collect_sorted_tuples(merged_df)


def test_merge_uses_existing_match_keys(spark):
    df = spellings.add_match_keys(
        named(spark, {"A B, C": 2, "a-b, c": 1, "A B C": 1}), strip="first"
    )
    assert values(spellings.merge_spellings(df), "contractors") == [
        "A B C",
        *["A B, C"] * 3,
    ]


def test_add_match_keys_reports_all_missing_columns_but_merge_skips_them(spark, caplog):
    df = named(spark, {"Acme": 2, "ACME": 1}).drop("entityname", "servicegroup")
    with pytest.raises(KeyError, match="entityname, servicegroup"):
        spellings.add_match_keys(df)
    with caplog.at_level(logging.WARNING):
        assert values(spellings.merge_spellings(df), "contractors") == ["Acme"] * 3
    assert "entityname is missing" in caplog.text


def test_partner_counts_are_exact_for_large_overlapping_teams(spark):
    shared_firms = [f"firm {i}" for i in range(5000)]
    df = named(
        spark,
        {
            "; ".join([*shared_firms, "left"]): 1,
            "; ".join(["right", *shared_firms]): 1,
            "right; far": 1,
        },
    )
    counts_df = (
        networks.contractor_networks(df)
        .groupBy("network", "network_size", "partners")
        .count()
    )
    assert collect_sorted_tuples(counts_df) == [
        ("far", 5003, 1, 1),
        ("far", 5003, 5000, 1),
        ("far", 5003, 5001, 5001),
    ]


def test_find_near_duplicates_detects_single_edit_anywhere_in_long_name(spark):
    name = "".join(random.Random(5).choices(string.ascii_lowercase, k=1500))
    variants = {name: 2, name[1:]: 1, name + "0": 1, name[:900] + "0" + name[901:]: 1}
    duplicates_df = identities.find_near_duplicates(
        named(spark, variants | {name[:-3] + "000": 1})
    )
    assert collect_sorted_tuples(duplicates_df) == sorted(
        (variant, name, 4, count) for variant, count in variants.items()
    )


def test_link_identities_groups_variants_and_separates_distinct_firms(spark):
    firms = [
        {
            "Peña & Valdés Constructora, Inc.": 40,
            "PENA Y VALDES CONSTRUCTORA INCORPORADO": 3,
            "Pe&ntilde;a &amp; Valdés Constructora": 1,
            "Peña & Valdés Constuctra LLC": 2,
            "Peña & Vadlés Constructora": 1,
        },
        {
            "Zuval Medios Corp; Peña & Valdés Constructora": 2,
            "Peña &amp; Valdés Constructora; Zuval Medos": 1,
        },
        {"Zuval Medios": 9, "Zuval Medios LLLC": 1, "Zuval Medios Incorporatde": 1},
        {"Transporte Maribel del Sur": 30},
        {"Transporte Marisel del Sur": 20},
        {"Eventos del Caribe 804": 9},
        {"Eventos del Caribe 805": 1},
        {"Abc Inc": 9},
        {"Abd Inc": 1},
        {"澜柯栩": 2, "澜柯栩 LLC": 1},
    ]
    counts = {label: count for firm in firms for label, count in firm.items()}
    linked_rows = identities.link_identities(
        named(spark, counts | {"N/D": 3, "---": 1, None: 1})
    ).collect()
    groups = {}
    for row in linked_rows:
        groups.setdefault(row["identity"], {})[row["contractors"]] = row["row_count"]
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, firms))
    display_names = {
        row["identity_name"] for row in linked_rows if row["contractors"] in firms[0]
    }
    assert display_names == {"Peña & Valdés Constructora, Inc."}


def test_link_identities_handles_edge_cases_and_empty_input(spark, awkward, empty):
    identity_by_label = dict(
        collect_sorted_tuples(
            link_contractor_identities(spark, awkward), "contractors", "identity"
        )
    )
    assert (
        identity_by_label["ACME CONSULTING LLC"]
        == identity_by_label["Acme Consultng LLC"]
        == "acmeconsulting"
    )
    assert (
        identity_by_label["Acme Consultnk LLC"]
        == identity_by_label["Acme Consulting LLCs"]
        == "acmeconsulting"
    )
    assert {
        identity_by_label[label]
        for label in identity_by_label
        if "hijos" in label.lower()
    } == {"penahijos"}
    assert (
        identity_by_label["Beta; Gamma"]
        == identity_by_label["Gamma; Beta; beta"]
        == "beta+gamma"
    )
    assert collect_sorted_tuples(link_contractor_identities(spark, empty)) == []


def add_typos(
    rng: random.Random,
    text: str,
    num_typos: int,
    alphabet: str = string.ascii_lowercase,
) -> str:
    for _ in range(num_typos):
        pos, (num_deleted, num_inserted) = rng.randrange(len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = (
            text[:pos] + rng.choice(alphabet) * num_inserted + text[pos + num_deleted :]
        )
    return text


@pytest.mark.parametrize(
    ("most", "options"), [(2, {}), (3, {"max_typos": 3, "characters_per_typo": 4})]
)
def test_injected_typos_are_linked_in_short_and_long_names(spark, most, options):
    rng = random.Random(0)
    suffixes = [
        "".join(rng.choices(string.ascii_lowercase, k=length - 7))
        for length in (12, 38, 70)
    ]
    firms = [
        "".join(rng.choices(string.ascii_lowercase, k=7)) + suffix
        for suffix in suffixes * 50
    ]
    firm_by_label = {
        add_typos(rng, firm, num_typos): firm
        for firm in firms
        for num_typos in (0, 1, 2, most)
    }
    counts = {name: 12 if name == firm else 1 for name, firm in firm_by_label.items()}
    identity_by_label = dict(
        collect_sorted_tuples(
            identities.link_identities(named(spark, counts), **options),
            "contractors",
            "identity",
        )
    )
    predicted_pairs, true_pairs = (
        {(a, b) for a, b in combinations(firm_by_label, 2) if mapping[a] == mapping[b]}
        for mapping in (identity_by_label, firm_by_label)
    )
    assert (
        len(predicted_pairs & true_pairs) / len(predicted_pairs) > 0.99
        and len(predicted_pairs & true_pairs) / len(true_pairs) > 0.99
    )


def test_link_from_recurring_name_is_flagged_as_doubtful(spark):
    counts = {
        "Maria Rodriguez Torres": 30,
        "Mario Rodriguez Torres": 4,
        "Maria Rodrigez Tores": 1,
    }
    linked_df = identities.link_identities(named(spark, counts))
    assert collect_sorted_tuples(linked_df, "row_count", "distance", "is_doubtful") == [
        (1, 2, False),
        (4, 1, True),
        (30, 0, False),
    ]


@pytest.mark.parametrize("edits", [2, 3])
def test_splitting_skewed_buckets_preserves_all_pairs_within_edit_distance(
    spark, edits
):
    rng = random.Random(7)
    texts = sorted(
        {
            add_typos(rng, "abcabcabcab"[: rng.randint(4, 11)], rng.randrange(4), "abc")
            for _ in range(200)
        }
    )
    df = frame(
        spark,
        "node long, text string, group long",
        [(node, text, 0) for node, text in enumerate(texts)],
    )
    all_pairs_sql = """SELECT a.i - 1, b.i - 1, levenshtein(a.text, b.text) AS distance
        FROM unnest($1) WITH ORDINALITY a(text, i), unnest($1) WITH ORDINALITY b(text, i) WHERE distance <= $2"""
    assert collect_sorted_tuples(edit_distance_join(df, df, edits, 3)) == sorted(
        duckdb.execute(all_pairs_sql, [texts, edits]).fetchall()
    )

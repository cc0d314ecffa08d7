"""Generate two synthetic contract registers: one with edge cases and deliberately malformed text, and one empty."""

import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from awardlens.schema import DATE_COLUMNS
from awardlens.sources.tables import SCHEMAS
from tests.support import make_arrow_table

TERMS = [
    ("Año 1/2 (a=b) 100%", date(2019, 1, 2), date(2020, 12, 27)),
    ("2020", date(2020, 12, 28), date(2021, 1, 1)),
    ("", date(2021, 1, 2), date(2025, 1, 1)),
    ("last", date(2025, 1, 2), date(2029, 1, 1)),
    ("Last", date(2029, 1, 2), date(2030, 1, 1)),
]
CONTRACTORS = [
    *["Acme Consulting, LLC"] * 8,
    *(
        "ACME CONSULTING LLC",
        "Acme Consultng LLC",
        "Acme Consultnk LLC",
        "Acme Consulting LLCs",
    ),
    *(
        "Peña & Hijos Corp",
        "Pen\N{COMBINING TILDE}a & Hijos Corp",
        "Peña &amp; Hijos Corp",
        "PEÑA & HIJOS CORP",
    ),
    *(
        "Beta; Gamma",
        "Gamma; Beta; beta",
        "Gamma; Delta; Eta",
        "Eta; Zeta; Beta; Mu",
        "Iota; ---",
        "Nu; Xi",
    ),
    *(
        "Emoji \U0001f600",
        "Emoji ～",
        "\N{KELVIN SIGN}elvin",
        "kelvin",
        "澜柯栩",
        "",
        " ",
        "---",
        None,
    ),
]
SERVICES = ["Auditoría", "AUDITORÍA", "Obras", "obras ", "Line one\nline two", "", None]
AGENCIES = {
    1: ["Agencia Uno", "AGENCIA UNO"],
    2: ["Dos", "Agencia Uno"],
    3: ["dos", "3"],
    4: ["", None],
    None: ["Dos"],
}
AMOUNTS = [
    *[20000] * 3,
    10000,
    9999.99,
    15000.01,
    25000,
    31000.55,
    90000,
    400000,
    2e7,
    21500005,
    0,
    -500,
    None,
]
TIMESTAMPS = [
    *(
        datetime(2018, 5, 5),
        datetime(2019, 9, 8, 0, 30),
        datetime(2020, 12, 27, 23, 59, 59),
        datetime(2020, 12, 28),
    ),
    *(
        datetime(2024, 3, 4, 4),
        datetime(2025, 1, 1, 23, 59, 59, 999999),
        datetime(2025, 1, 2),
        None,
    ),
]
DATE_STRINGS = [
    *(
        "/Date(1709524800000)/",
        "/Date(1709524800123-0400)/",
        "/Date(1735790400)/",
        "/Date(-1100000000000)/",
    ),
    *(
        "/Date(946684800000)/",
        "/Date(1000000000000)/",
        "/Date(99999999999999999999)/",
        "/Date()/",
    ),
    *(
        "2024-03-04",
        "2024-12-31 23:59:59",
        "2024-09-08T00:30:00.50Z",
        "2025-01-01T23:30:00-04:00",
    ),
    *(
        "2025-06-01T04:00:00",
        "2024-02-30",
        "2024-03-04\n",
        "2024",
        "3/4/2024",
        "25/12/2024",
        "01/02/2025",
    ),
    *("31/02/2024", "Apr 14, 2024", "pendiente", "", None),
]
FIELDS = {
    "ContractId": [1, 2, 3, "4", 5.5, "x", 10**20, True, None],
    "ContractNumber": ["2024-1", 7, False, None],
    "EntityId": [1, 1, 1, 2, "1", None],
    "EntityName": ["Agencia Uno", "AGENCIA UNO", None],
    "Contractors": [
        [{"Role": "x", "Name": "Peña \U0001f600"}],
        {"name": "Beta"},
        "Acme Consulting, LLC",
        [],
        None,
    ],
    "Service": SERVICES,
    "ServiceGroup": ["Grupo", "GRUPO", ["a", 1]],
    "DateOfGrant": [*DATE_STRINGS, 1709524800000],
    "CancellationDate": [None, "2024-06-01", "junk"],
    "AmountToPay": [20000, 1.005, "25000.555", 23997070.55, "N/D", 1e30, [1], None],
    "FundId": [100, {"a": 1}],
    "service": ["another field"],
}
RULE_FILES = {
    10: {
        "Fix": {"AmountToPay": 25000, "amounttopay_new": 26000.5},
        "Notes": [1],
        "fix": [{"service_new": "no"}],
    },
    2: {
        "Fix": [
            {
                "contractId": 1.0,
                "AmountToPay": 20000,
                "AmountToPay_new": 25000,
                "Service_new": "never",
            },
            {
                "CONTRACTID": 2,
                "AmountToPay": 20000,
                "Service_new": "Auditoría",
                "AmountToPay_new": None,
            },
            *(None, {}, {"ContractId": 3}, {"Service": None, "Service_new": "never"}),
            {"AmountToPay": 10000.004, "ContractNumber_new": "never"},
            {"Service": "Auditoría", "Service_new": "Revisión"},
            {"normalized_Contractors": "", "Contractors_new": "Sin nombre"},
        ],
        "Drop": [
            {"EntityId": 2, "AmountToPay": 0},
            {},
            {"ContractId": None},
            {"ContractId": 5},
            {"contractid": 5},
        ],
    },
    3: {
        "Drop": {"normalized_Service": "obras", "EntityId": 3},
        "Fix": [{"ServiceGroup_new": "Todos"}],
    },
    4: {},
}
SEARCHES = [
    {},
    {"start_row": 290, "page_length": 400},
    {"start_row": 2**31 - 1, "page_length": 2**31 - 1},
    {"page_length": 0},
    {"entityid": 1, "service": "Obras", "start_row": 2},
    {"contractnumber": "", "servicegroup": "Grupo"},
    {"contractorname": "PEÑA &"},
    {"contractorname": "%"},
    {"contractorname": ""},
    {
        "dateofgrantfrom": date(2020, 12, 27),
        "dateofgrantto": date(2025, 1, 1),
        "start_row": 70,
    },
    {
        "dateofgrantfrom": date(1900, 1, 1),
        "dateofgrantto": date(2099, 1, 1),
        "start_row": 70,
    },
    {"dateofgrantfrom": date(2025, 1, 1), "dateofgrantto": date(2020, 1, 1)},
    {
        "dateofgrantto": date(2019, 9, 8),
        "effectivedatefrom": date(2020, 12, 28),
        "effectivedateto": date(2025, 1, 1),
    },
    {"amountfrom": 10000, "amountto": 20000},
]


def write_edge_case_register(output_dir: Path, seed: int = 0) -> str:
    choice = random.Random(seed).choice
    fetch_runs = [_make_fetch_run(choice, fetch_id) for fetch_id in range(1, 41)]
    tables = {
        "contract_rows": _with_duplicates([_make_contract(choice) for _ in range(500)]),
        "raw_contracts": _with_duplicates(
            [_make_raw_contract(choice) for _ in range(300)]
        ),
        "early_contracts": _with_duplicates(
            [_make_epoch_date_contract(choice) for _ in range(100)]
        ),
        "fetch_runs": fetch_runs,
        "fetch_pages": _with_duplicates(
            [page for fetch_id in range(3, 43) for page in _pages(choice, fetch_id)]
        ),
        "review_decisions": [
            _make_review_decision(choice, review_id) for review_id in range(200, 0, -1)
        ],
        "rule_files": [
            (file_number, json.dumps(rules, indent=1))
            for file_number, rules in RULE_FILES.items()
        ],
    }
    return _write(output_dir, tables)


def write_empty_register(output_dir: Path) -> str:
    return _write(output_dir, {})


def _write(output_dir: Path, tables: dict[str, list]) -> str:
    search_requests = [
        {"request_id": request_id, "start_row": 0, "page_length": 9, **params}
        for request_id, params in enumerate(SEARCHES)
    ]
    tables = {"office_terms": TERMS[::-1], "search_requests": search_requests, **tables}
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, []))
        columns_to_drop = ["servicegroup"] if name == "early_contracts" else []
        pq.write_table(
            table.drop_columns(columns_to_drop), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _with_duplicates(rows: list) -> list:
    return rows + rows[::9] + rows[:1] * 40


def _make_contract(choice: Callable) -> dict:
    agency_id = choice(list(AGENCIES))
    return {
        "contractid": choice([*range(-1, 12), None]),
        "contractnumber": choice(["2024-1", "", None]),
        "entityid": agency_id,
        "entityname": choice(AGENCIES[agency_id]),
        "contractors": choice(CONTRACTORS),
        "service": choice(SERVICES),
        "servicegroup": choice(["Grupo", "GRUPO", "Otro", "*", None]),
        "dateofgrant": choice(TIMESTAMPS),
        "effectivedatefrom": choice([*TIMESTAMPS, datetime(1900, 1, 1)]),
        "effectivedateto": choice([*TIMESTAMPS, datetime(2099, 12, 31)]),
        "cancellationdate": choice([*TIMESTAMPS, *[None] * 20]),
        "amounttopay": choice(AMOUNTS),
        "grant_year": choice([2020, 2024, 2025]),
    } | choice(
        [
            *[{}] * 8,
            {"contractid": choice(range(100, 140))},
            _make_flat_fee_contract(choice),
        ]
    )


def _make_flat_fee_contract(choice: Callable) -> dict:
    return {
        "contractid": choice(range(100, 140)),
        "contractors": "Cuota Fija",
        "amounttopay": choice([*[12000] * 4, 5e6]),
    }


def _make_contractors_json(choice: Callable) -> str | None:
    name = choice(CONTRACTORS)
    json_variants = [
        [{"Name": name}],
        [{"Name": "", "name": name}, {}, None],
        {"name": name},
        name,
        [name, 7, True, None],
    ]
    edge_cases = [
        "[]",
        "{}",
        "123",
        "123 Corp",
        ' [{"Name": "Beta"}]\n',
        '[{"Name": "Be',
        '["A"] x',
        "['A']",
        "",
        name,
        None,
    ]
    return choice([json.dumps(choice(json_variants))] * 3 + [choice(edge_cases)])


def _make_raw_contract(choice: Callable) -> dict:
    dates = {column: choice(DATE_STRINGS) for column in DATE_COLUMNS}
    return (
        _make_contract(choice) | dates | {"contractors": _make_contractors_json(choice)}
    )


def _make_epoch_date_contract(choice: Callable) -> dict:
    epochs = [0, 950000000, 950000000000, 10**12, 10**12 + 1, -(2**63), 2**63 - 1, None]
    return _make_raw_contract(choice) | {
        **{column: choice(epochs) for column in DATE_COLUMNS},
        "cancellationdate": choice(
            [1.1e12 + 0.9, -1.9, float("nan"), float("inf"), 1e300, None]
        ),
        "amounttopay": choice(
            [
                "20000",
                " 25000.555 ",
                "+7",
                "-0.005",
                "1e5",
                "$1,200.00",
                "9" * 17,
                "1.",
                "",
                None,
            ]
        ),
        "pconumber": choice(["PCO-22891", None]),
        "grant_year": choice([1970, 2000, 2001, 2024]),
    }


def _make_fetch_run(choice: Callable, fetch_id: int) -> dict:
    return {
        "fetch_id": fetch_id,
        "entityid": choice([1, 1, 2]),
        "grant_year": choice([2024, 2024, 2025, 2026]),
        "date_from": choice(
            [None, None, "1/1", " 04/3 ", "05/03", "29/02", "01/09", "", "0403"]
        ),
        "date_to": choice([None, None, "", "04/03", "31/08", "30/12", " ", "1/13"]),
        "scheduled": choice([True, False]),
        "page_length": choice([3, 3, 10000]),
        "started_at": datetime(2026, 1, 1)
        + timedelta(days=choice([0, 0, 59, 63, 200])),
    }


def _pages(choice: Callable, fetch_id: int) -> list[tuple]:
    def make_record() -> object:
        fields = {
            name: choice(candidates)
            for name, candidates in FIELDS.items()
            if choice(range(8))
        }
        return choice([*[fields] * 20, None, {}, 7, [fields], json.dumps(fields)])

    def make_response_body() -> str | None:
        counts = {
            "recordsTotal": choice([0, 3, 6]),
            "recordsFiltered": choice([0, 2, 4, 7, -1, "9", 9.5, None]),
        }
        body = json.dumps(
            counts | {"data": [make_record() for _ in range(choice([0, 2, 3, 3, 3]))]}
        )
        malformed_bodies = [
            None,
            "",
            "<html>",
            body[:-9],
            body + "}",
            f"[{body}]",
            "{}",
            '{"data": {"a": 1}, "recordsTotal": 1}',
        ]
        return choice([*[body] * 4, choice(malformed_bodies)])

    base_timestamp = datetime(2026, 9, 6, 0, 30, 0, 123456)
    fetched_page_numbers = (
        page_number for page_number in (1, 2, 4) if choice(range(7))
    )
    return [
        (
            fetch_id,
            page_number,
            base_timestamp + timedelta(days=choice(range(9))),
            make_response_body(),
        )
        for page_number in fetched_page_numbers
    ]


def _make_review_decision(choice: Callable, review_id: int) -> dict:
    return {
        "review_id": review_id,
        "contractid": choice([1, 1, 1, 2, 3, 4, 6, 7, None]),
        "normalized_contractors": choice(
            ["acmeconsultingllc"] * 3 + ["", "peahijoscorp", None]
        ),
        "amounttopay": choice(AMOUNTS),
        "verdict": choice([*["fix"] * 20, *["ok"] * 5, "drop", "FIX", None]),
        "amounttopay_new": choice(AMOUNTS),
        "reviewed_at": datetime(2026, 1, choice([1, 2, 3])),
    }

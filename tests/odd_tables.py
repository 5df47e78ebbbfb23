"""Generate a small, deterministic dataset for all tables with a high rate of edge-case rows.

All data is synthetic, including the deliberately malformed values and pages.
"""

from datetime import date, datetime
from random import Random

from tests.builders import body, make_fetch_rows, markers

ORG_NAMES = [
    *["Veltrasko Harbor Mills, Inc.", "VELTRASKO  harbor mills (east)"] * 3,
    *[
        "Fenvor Co., Ltd.",
        "fenvor",
        "Fenvor L.L.C.",
        "Société Bleue",
        "Zeta_9",
        "𝒜lpha",
        "Ｚed",
    ],
    *["Co., Inc.", "  ", "", None],
]
FIRM_NAMES = [
    "Brelkorva Public Affairs LLC",
    "BRELKORVA PUBLIC AFFAIRS",
    "Oskel & Sons",
    "",
    None,
]
PERSON_NAMES = ["Ana", "ANA", "Éa", "Na", "Co", "", None]
PHRASES = [
    *[
        "import levy",
        "IMPORT LEVY",
        "import\nlevy",
        "import  levy",
        "surcharge",
        "surcharges",
    ],
    *[
        "norvalia",
        "Norvalian",
        "Ostrel-Norvalia-Tavesk Accord",
        "tavesk accord",
        "qeshara",
    ],
    *[
        "schedule 4.2",
        "schedule 4x2",
        "ev",
        "éev",
        "ev_",
        "review",
        "grid",
        "bill",
        "CRÈCHE",
    ],
    *[
        "creche",
        "50 ml",
        "ml",
        "server9 mlhall",
        "c++",
        "onta",
        "harbor dredging",
        '"quoted" \\b',
    ],
]
ISSUE_CODES = ["XCM", "XCM", "XCM", "xcm", " XCM", "CUS", "SPN", "ARM", None]
ENTITIES = ["Upper Assembly", "Upper Assembly", "UPPER ASSEMBLY", "Board", "", None]
POSITIONS = ["Clerk", "Aide", " aide ", " N/A ", "none", "  ", "\t", None]
PERIODS = [
    "first_quarter",
    "second_quarter",
    "third_quarter",
    "fourth_quarter",
    "mid_year",
    None,
]
YEARS = [2011, 2013, 2013, 2014, 2014, 2014, 2016, None]
TIMESTAMPS = [
    *["2013-03-10T02:30:00", "2013-03-10T23:59:59.999999", "2014-12-31T23:30:00"],
    *["2024-03-10T02:30:00.25", "2024-03-13T02:30:00.5", None],
]
DELIVERED_TIMESTAMPS = [
    *TIMESTAMPS,
    *[
        "2024-03-10T02:29:59.999999Z",
        "2024-12-31T23:59:59-05:00",
        "2025-01-01T00:00:00+09:00",
    ],
    *["2025-01-04T00:00:00", "2025-06-01T10:00:00.5-04:00"],
]
RAW_IDS = [
    "1",
    "1",
    " 2 ",
    "003",
    "30",
    "31\t",
    "-7",
    "New",
    "+5",
    "1.5",
    "",
    "9" * 20,
    None,
]
INVALID_OVERRIDES = [
    {"filing_uuid": None},
    {"dt_posted": "2024-02-30T10:00:00"},
    {"income": "1e3", "expenses": ""},
    {"termination_date": "2024-1-5"},
    {"registrant": {"id": 1, "dt_updated": "never"}},
    {"client": {"id": "1", "effective_date": "01.02.2024"}},
]
TOPICS = [
    {
        "topic_key": "import_levies",
        "label": "Import levies",
        "keywords": ["import levy", " surcharge ", "SURCHARGE", "schedule 4.2"],
        "general_issue_codes": ["CUS", "XCM"],
    },
    {
        "topic_key": "norvalia",
        "keywords": ["norvalia", "norvalian", None, " "],
        "general_issue_codes": [],
        "strip_patterns": ["ostrel[- ]norvalia[- ]tavesk (accord|pact)"],
    },
    {
        "topic_key": "Automation",
        "keywords": ["ml", "server hall", "c++"],
        "general_issue_codes": ["XCM", "SPN"],
        "strip_patterns": ["[0-9]+ ml"],
    },
    {"topic_key": "child_care", "keywords": ["crèche", "ev"]},
    {"topic_key": "qeshara", "keywords": ["qeshara"]},
    {"topic_key": "unused", "keywords": ["regolith"]},
    {"topic_key": "wordless", "keywords": [], "general_issue_codes": ["XCM"]},
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return generated rows for every table, keyed by table name."""
    rng = Random(seed)
    ingest_state = markers(
        backfill_done_2013="1",
        backfill_done_2014="1",
        backfill_done_2015="1",
        backfill_done_2016=" 1",
        backfill_done_20170="1",
        backfill_done_2022="0",
        backfill_page_2020="two",
        backfill_page_2021="02",
        backfill_page_2022=None,
    )
    delivery_ids = rng.sample(range(-50, 500), 160)
    return {
        **_generate_store_tables(rng),
        "filing_feed": [
            _generate_document(rng, fault_share=0.1)
            | {"delivery_id": key, "page_no": rng.randrange(9) * 3}
            for key in delivery_ids
        ],
        "backfill_pages": _generate_fetches(rng),
        "topic_dictionary": TOPICS,
        "ingest_state": ingest_state,
    }


def _generate_store_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    filings = [
        _generate_header(rng)
        | {
            "filing_uuid": f"f-{index}",
            "dt_posted": (timestamp := choice(TIMESTAMPS))
            and datetime.fromisoformat(timestamp),
            "termination_date": choice([date(2014, 5, 1), None, None]),
            "income": choice([0.1, 0.2, 0.0, -1500.0, 12_000_000.5, None]),
            "expenses": choice([70.07, None, None]),
            "registrant_id": choice([1, 1, 1, 0, 2, 3, 4, 99, None]),
            "client_id": choice(
                [1, 1, rng.randrange(-4, 22), rng.randrange(-4, 22), None]
            ),
        }
        for index in range(240)
    ]
    return {
        "filings": filings,
        "registrants": [
            {
                "registrant_id": key,
                "house_registrant_id": choice([7, None]),
                "name": name,
            }
            for key, name in enumerate(FIRM_NAMES)
        ],
        "lobby_clients": [
            {
                "client_id": key,
                "name": ORG_NAMES[key % len(ORG_NAMES)],
                "state": choice(["OV", "ov", None]),
            }
            for key in range(-12, 20)
        ],
        "lobbyists": [
            {
                "lobbyist_id": key,
                "first_name": choice(PERSON_NAMES),
                "last_name": choice(PERSON_NAMES),
            }
            for key in range(2, 20)
        ],
        "lobbying_activities": [
            _generate_issue(rng)
            | {
                "activity_id": key,
                "filing_uuid": f"f-{choice([0, rng.randrange(250)])}",
            }
            for key in range(900)
        ],
        "activity_government_entities": [
            {
                "activity_id": choice([5, rng.randrange(920)]),
                "entity_name": choice(ENTITIES),
            }
            for _ in range(1200)
        ],
        "activity_lobbyists": [
            {
                "activity_id": rng.randrange(920),
                "lobbyist_id": (lobbyist_id := choice([3, rng.randrange(16)])),
                "covered_position": choice(
                    POSITIONS if lobbyist_id % 3 else POSITIONS[3:6]
                ),
            }
            for _ in range(700)
        ],
    }


def _generate_fetches(rng: Random) -> list[dict]:
    def make_page(last: bool = False) -> str:
        return body(*(_generate_document(rng) for _ in range(5)), last=last)

    return make_fetch_rows(
        *[
            (1998, 1, make_page()),
            (2013, 1, make_page()),
            (2012, 1, make_page()[:-9]),
            (2012, 1, make_page()),
        ],
        *[
            (2012, 5, make_page(last=True)),
            (2012, 6, body(last=True)),
            (2012, 6, "<html></html>"),
        ],
        *[
            (2020, 0, make_page()),
            (2020, 1, make_page()),
            (2020, 2, make_page(last=True)),
            (2020, 2, make_page()),
        ],
        *[
            (2021, 2, None),
            (2021, 3, make_page()),
            (2021, 4, '{"detail": "Busy"}'),
            (2021, 5, make_page()),
        ],
        *[
            (2022, 1, make_page()),
            (2022, 1, make_page()),
            (2022, 2, make_page(last=True)),
        ],
        *[
            (2023, 1, make_page(last=True)),
            (2023, 2, body(_generate_document(rng, fault_share=1))),
        ],
    )


def _generate_document(rng: Random, fault_share: float = 0) -> dict:
    choice = rng.choice

    def make_nullable_list(factory):
        """Return a random list of generated items and nulls, or occasionally None."""
        items = [
            choice([factory(), factory(), factory(), None])
            for _ in range(rng.randrange(5))
        ]
        return choice([items] * 5 + [None])

    def make_activity_lobbyist() -> dict:
        lobbyist = {
            "id": choice([3, 4, 40, None]),
            "first_name": choice(PERSON_NAMES),
            "last_name": "Ro",
        }
        return {
            "covered_position": choice(POSITIONS),
            "lobbyist": choice([lobbyist, lobbyist, None]),
        }

    def make_activity() -> dict:
        entities = make_nullable_list(
            lambda: {"id": choice([1, None]), "name": choice(ENTITIES)}
        )
        return _generate_issue(rng) | {
            "government_entities": entities,
            "lobbyists": make_nullable_list(make_activity_lobbyist),
        }

    registrant = {
        "id": choice([1, 2, 50, 50, 51, 52, None]),
        "house_registrant_id": choice(RAW_IDS),
        "name": choice(FIRM_NAMES),
        "dt_updated": choice(DELIVERED_TIMESTAMPS),
    }
    client = {
        "id": choice(RAW_IDS),
        "client_id": "12",
        "name": choice([*ORG_NAMES[7:], "Newcomer LP", "NEWCOMER", "Latecomer"]),
        "effective_date": choice(["2024-02-29", None]),
    }
    valid_doc = _generate_header(rng) | {
        "filing_uuid": f"f-{choice([1, rng.randrange(220, 270), rng.randrange(220, 270)])}",
        "dt_posted": choice(DELIVERED_TIMESTAMPS),
        "income": choice(["0.10", "-1500.00", "007", None]),
        "registrant": choice([registrant] * 5 + [None]),
        "client": choice([client] * 5 + [None]),
        "lobbying_activities": make_nullable_list(make_activity),
    }
    return (
        valid_doc | choice(INVALID_OVERRIDES)
        if rng.random() < fault_share
        else valid_doc
    )


def _generate_header(rng: Random) -> dict:
    return {
        "filing_type": rng.choice(["Q1", "Q2", "Q3", "Q1A", "RG", "q1", None]),
        "filing_year": rng.choice(YEARS),
        "filing_period": rng.choice(PERIODS),
    }


def _generate_issue(rng: Random) -> dict:
    text = rng.choice([" ", "; ", "\n", "-"]).join(
        rng.sample(PHRASES, rng.randrange(6))
    )
    return {
        "general_issue_code": rng.choice(ISSUE_CODES),
        "description": rng.choice([text] * 9 + [None]),
    }

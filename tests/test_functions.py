"""Tests for name normalization, IDs, strict value parsing and whole-word matching."""

import hashlib
import re
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from anteroom.functions.ids import client_id, loose_id, stable_id
from anteroom.functions.names import name_key, person_key, plain_name
from anteroom.functions.search import code, term
from anteroom.functions.text import words
from anteroom.functions.values import read_amount, read_date, read_time, sum_amounts
from tests.builders import make_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each input to its expected value."""

    def assert_mapping(column_fn, expected: dict):
        input_df = make_df(spark, "description string", [(text,) for text in expected])
        result_df = input_df.select("description", column_fn(col("description")))
        assert dict(result_df.collect()) == expected

    return assert_mapping


NAME_KEYS = {
    "Fenvor Corp.": "fenvor",
    "Fenvor (East) Co., Ltd.": "fenvor",
    "The Oskel Group, LLC": "the oskel group",
    "D'Arno & Daughters (2019)": "d arno daughters",
    "Birch (US) Mills": "birch mills",
    "a (b (c) d) e": "a d e",
    "Birch (never\nclosed": "birch never closed",
    "Birch L.L.C.": "birch l l c",
    "Inc Birchco": "inc birchco",
    "Birch Company Stores Co": "birch company stores",
    "SOCIÉTÉ Bleue": "société bleue",
    "a_b ½": "a_b ½",
    "Birch" + " inc" * 5000: "birch",
    "Co., Inc.": "",
    None: "",
}


def test_name_key_normalizes_names(check):
    check(name_key, NAME_KEYS)


def test_name_key_is_idempotent(check):
    check(name_key, {key: key for key in NAME_KEYS.values()})


def test_plain_name_keeps_legal_suffixes(check):
    check(plain_name, {"Fenvor (East) Co., Ltd.": "fenvor co ltd", None: ""})


def test_person_key_strips_surnames_matching_legal_suffixes(check):
    check(
        lambda surname: person_key(lit("Mi"), surname),
        {"Ro": "mi ro", "Na": "mi", None: "mi"},
    )


def test_loose_id_parses_integers_and_returns_null_otherwise(check):
    valid_cases = {" 12 ": 12, "12\t": 12, " 12": 12, "-7": -7, "0" * 30 + "5": 5}
    boundary_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
    }
    invalid_cases = dict.fromkeys(
        ["New", "+5", "1.5", "", "--5", "-", "1 2", "١٢", None]
    )
    check(loose_id, valid_cases | boundary_cases | invalid_cases)


def test_stable_id_uses_leading_bits_of_sha1(check):
    texts = [f"é-{i}|0" for i in range(200)]
    check(
        stable_id,
        {t: int(hashlib.sha1(t.encode()).hexdigest()[:16], 16) % 2**63 for t in texts},
    )
    check(lambda uuid: stable_id(uuid, lit("0")), {"f-1": 6666230199837015559})


def test_surrogate_client_ids_are_derived_from_name_key(check):
    acme_id = -2345409444296455967
    empty_key_id = -5105366314437503775
    expected = {
        "ACME Inc": acme_id,
        "acme": acme_id,
        " ": empty_key_id,
        "LLC": empty_key_id,
    }
    check(lambda name: client_id(lit("New"), name), expected | {"": None, None: None})


def test_timestamp_parsing_preserves_wall_clock_time(check):
    valid_cases = {
        "2024-01-01T23:30:00-05:00": datetime(2024, 1, 1, 23, 30),
        "2024-04-22T11:10:53.5Z": datetime(2024, 4, 22, 11, 10, 53, 500_000),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid_timestamps = [
        *[
            "2023-02-29T10:00:00",
            "2024-01-01T24:00:00",
            "2024-01-01T10:00:60",
            "2024-01-01",
        ],
        *[
            "2024-01-01 10:00:00",
            "2024-01-01T10:00:00.1234567",
            "2024-01-01T10:00:00\n",
            "",
        ],
    ]
    check(read_time, valid_cases | dict.fromkeys(invalid_timestamps))


def test_dates_and_amounts_require_exact_format(check):
    invalid_dates = ["2023-02-29", "2024-1-5", "2024", " 2024-01-05", "0000-01-01", ""]
    check(read_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates))
    invalid_amounts = ["1e3", "+5", ".5", "5.", "1,000", " 5", "NaN", ""]
    check(
        read_amount, {"-1500.00": -1500.0, "007": 7.0} | dict.fromkeys(invalid_amounts)
    )


def test_sum_amounts_is_exact_and_handles_nulls_and_large_values(spark):
    rows = [("cents", 0.1)] * 10 + [("none", None), ("huge", 1e40), ("huge", 1.0)]
    grouped = make_df(spark, "kind string, income double", rows).groupBy("kind")
    assert dict(grouped.agg(sum_amounts("income")).collect()) == {
        "cents": 1.0,
        "none": None,
        "huge": 1e40,
    }


def test_terms_match_whole_words_only(check):
    matches = dict.fromkeys(["EV.", "an ev", "éev", "review of ev-s"], True)
    check(
        lambda _: term("ev"),
        matches | dict.fromkeys(["review", "ev_", "ev2", "", None], False),
    )
    check(lambda _: term("c++"), {"C++ rules": True, "c++x": False, "c+": False})
    check(
        lambda _: term("4.2 rate"),
        {"4.2 RATE": True, "4x2 rate": False, "4.2\nrate": False},
    )


def test_terms_ignore_case_but_not_accents(check):
    check(lambda _: term("crèche"), {"CRÈCHE": True, "creche": False})
    check(lambda _: term("maß kelvin"), {"MAẞ KELVIN": True, "mass kelvin": False})


def test_terms_match_python_regex_on_random_text(check):
    rng = Random(3)
    texts = [
        "".join(rng.choices("aAé É_.-]^&\\𝒜", k=rng.randrange(7))) for _ in range(3000)
    ]
    for keyword in ["a", "é.", "]a", "^", "a a", "\\", "&&", "-", "𝒜a"]:
        pattern = re.compile(rf"(?a:(?<!\w))(?i:{re.escape(keyword)})(?a:(?!\w))")
        check(
            lambda _, keyword=keyword: term(keyword),
            {t: bool(pattern.search(t)) for t in texts},
        )


def test_blank_term_is_rejected():
    with pytest.raises(ValueError, match="blank"):
        term(" ")


def test_negated_filters_keep_null_text_and_codes(spark):
    ddl = "general_issue_code string, description string"
    df = make_df(spark, ddl, [(None, None), ("Xcm", "")])
    assert df.where(~code("xcm") & ~term("ev")).collect() == [(None, None)]


def test_words_tokenizes_and_lowercases_text(check):
    check(
        words,
        {"Co-pay_2 für ÉVs": ["co", "pay", "2", "für", "évs"], "...": [], None: None},
    )

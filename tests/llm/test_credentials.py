"""All credentials in these tests are made up."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickcart.llm import credentials


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["token", "TOKEN", "secret", "api_key", "apikey", "=", ":", " ", '"', "AKIA", "A1B2C3D4", "0a1b2c3d",
                                 "deadbeef", "x", "é", "K", "ſ", "abc", "g", "\n"]), max_size=14).map("".join))
def test_fixed_patterns_match_their_definitions(text):
    letters = {c: f"[{c}{c.upper()}]" for c in "abcdefghijklmnopqrstuvwxyz"}
    names = "|".join("".join(letters.get(c, c) for c in n) for n in ("password", "passwd", "secret", "token", "api_?key"))
    assign = re.compile(f"({names})[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    expected = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    got = [s for s in credentials.find_secrets(text) if s[0] != "guess"]
    assert got == [(credentials.KINDS[k], a, b) for a, k, b in sorted(expected)]


@pytest.mark.parametrize("easy", ["changeme", "Password123", "p4ssw0rd!", "2020-01-01", "qwertyuiop", "aaaaaaaaaaaa",
                                  "abcdefgh12345678", "your_secret_key", "9876543210"])
def test_placeholders_are_cheap_and_random_values_dear(easy):
    assert credentials.guess_cost(easy) < 7
    assert credentials.guess_cost("8fJd0s9aQpZx" + easy) > 14


def test_no_segmentation_costs_more_than_brute_force():
    for value in ("hunter2hunter2", "Tr0ub4dor&3", "aab", "x"):
        assert credentials.guess_cost(value) <= sum(map(credentials.character_cost, value)) + 1e-9


def test_context_values_and_odd_rows(documents):
    docs = documents([(1, 'é pwd = "8fJd0s9aQpZx"'), (2, "pwd = changeme"), (3, None), (4, ""),
                      (5, "token = " + "ab12" * 10)]).withColumnRenamed("source", "secrets")
    rows = credentials.secrets_found(docs).orderBy("doc_id")
    spans = [r[0] for r in rows.select(credentials.joined_spans(rows.secrets)).collect()]
    assert spans == ["guess:9:21", "", "", "", "assign:0:48,hex:8:48"]
    assert credentials.secrets_found(documents([])).count() == 0


@pytest.mark.parametrize("before, value, after", [
    ('password = "', "#x9!Kv$2mQz", '"'), ("aws_secret_access_key=", "#Jq7/Zr+w0pXv8Lt", "\n"), ("SECRET_KEY = '", "u%3k(z;1,q<_w8", "'"),
    ("db_pwd=", "8fJd0s9aQpZx", " x"), ('{"clientSecret": "', "~8fJd0s9aQpZx", '"}'), ("x-api-key: ", "!8fJd0s9aQpZx", ""),
    ('"Authorization": "Bearer ', "8fJd0s9aQpZx", '"'), ("password_2: ", "$8fJd0s9aQpZx", ", next")])
def test_values_of_all_credential_names_are_judged(before, value, after):
    found = credentials.find_secrets(f"é {before}{value}{after}")
    assert ("guess", len(before) + 2, len(before) + 2 + len(value)) in found


def test_other_names_and_placeholders_hold_no_secret():
    for text in ("compass = 8fJd0s9aQpZx", "author: 8fJd0s9aQpZx", "secretary: #8fJd0s9aQpZx", "my_password = $changeme", "token_count = 12"):
        assert credentials.find_secrets(text) == []


def test_long_and_partly_covered_values_are_marked_whole():
    long = "".join(f"{i * i % 97}xK{i % 7}." for i in range(2_000))
    hexes = "Zq~" + "0a1b2c3d" * 4 + "~9Kv"
    for before, value in (("Authorization: Bearer ", long), ('signing_key = "', long), ("auth = ", hexes), ("password=", "abcdef#x9!Kv$2mQz")):
        assert ("guess", len(before), len(before) + len(value)) in credentials.find_secrets(before + value + " end")


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["password", "p4ss", "2020-01-01", "20", "abcdef", "qwerty", "aaaa", "aaaaaaaaaaaa", "x", "Q", "9", "#", "placeholde", "r"]),
                max_size=12).map("".join), st.sampled_from([3.0, 6.0, 10.0]))
def test_an_early_end_gives_the_same_verdict(value, enough):
    assert (credentials.guess_cost(value, enough) >= enough) == (credentials.guess_cost(value) >= enough)


@pytest.fixture(scope="module")
def ranks():
    from clickcart.llm import pieces, queries

    return credentials.ranked_words(pieces.frequent_words(queries.piece_model()))


@pytest.mark.parametrize("code", [
    "auth = request.headers.get('X-User')", "access_key = config.get_value(section)", "auth: authentication_backend",
    "client_secret: https://example.org/docs/authentication", "db_password: settings.DATABASE_PASSWORD"])
def test_code_holds_no_hard_value(code, ranks):
    assert [s for s in credentials.find_secrets(code, ranks) if s[0] == "guess"] == []


@pytest.mark.parametrize("value", ["8fJd0s9aQpZx", "Kx.Pq.Zr.Ty9", "eyJhbGciOiJI.eyJzdWIiOiIx.SflKxwRJSMeK", "#x9!Kv$2mQz",
                                   "correcthorsebatterystaple", "https://example.org/hook/8fJd0s9aQpZxU1"])
def test_secrets_stay_hard_with_many_known_words(value, ranks):
    assert credentials.value_cost(value, ranks=ranks) >= credentials.LEAST_GUESSES

"""Credentials assigned to a name, whatever their form."""

from __future__ import annotations

import random

from linewise.llm import secrets

# All credentials here are made up for the test.
TOKEN = "ghp_" + "a1B2c3" * 6


def test_assigned_values_are_candidates_without_their_name():
    texts = {
        'password = "Tr0ub4dor-and-3"': "Tr0ub4dor-and-3",
        "API_KEY=" + TOKEN: TOKEN,
        "db_password: 'pa.ss!w@rd 1'": "pa.ss!w@rd 1",
        "pwd=x7!, then": "x7!",
        '{"secret": "a.b.c1"}': "a.b.c1",
    }
    for text, value in texts.items():
        ((start, end),) = secrets.candidates(text)
        assert text[start:end] == value and secrets.signature_label(text, start, end) == 1.0
    assert secrets.candidates("author: Smith2, keyword = x1") == []
    assert secrets.signature_label("password = getpass()", 11, 20) == 0.0


def test_short_passwords_are_found(spark):
    pick = random.Random(4)
    passwords = ["".join(pick.choice("abcdefXYZ0123456789.!@-") for _ in range(9)) + "7" for _ in range(30)]
    rows = [(i, f'user = "ann"\npassword = "{p}"\n') for i, p in enumerate(passwords)]
    rows += [(100 + i, f"see docs/{'guide' * 4}/{'part' * i} and the token: word") for i in range(30)]
    texts = dict(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, texts[r.doc_id][r.start : r.end]) for r in secrets.find_secrets(docs).collect()}
    assert found == set(enumerate(passwords))

"""Names matched across case, accents and spacing."""

from __future__ import annotations

import pytest

from linewise.plans.names import match_key, name_spellings_job


@pytest.mark.parametrize(
    "name, key",
    [
        ("José", "jose"), ("JOSE\u0301", "jose"), ("  Ana\u00a0\tMaria ", "ana maria"), ("Straße", "strasse"),
        ("Søren", "søren"), ("ﬁona", "fiona"), ("İpek", "ipek"), ("\u3000", ""), ("\x1fA", "\x1fa"), ("田花", "田花"),
    ],
)
def test_match_key(name, key):
    assert match_key(name) == key


def test_the_most_used_spelling_is_proposed(spark):
    names = ["Ada"] * 3 + ["ada", " Ada", "Bö", "Bo", "Cy", "Cy", "", " "]
    lines = [(f"1,{n},x,HR,1-01-2024",) for n in names] + [("1,ADA,x",), ("",), ("1,CY,,",)]
    found = name_spellings_job(spark.createDataFrame(lines, "value string")).collect()
    assert sorted(map(tuple, found)) == [
        (" Ada", "ada", 1, "Ada"), ("Ada", "ada", 3, "Ada"), ("Bo", "bo", 1, "Bo"), ("Bö", "bo", 1, "Bo"), ("ada", "ada", 1, "Ada"),
    ]

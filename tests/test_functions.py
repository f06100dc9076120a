"""Column rules checked against plain-Python versions of the same rules.

The free text below is made up for the tests: the listed edge cases plus
random strings built from the characters that matter to each rule.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from fieldops.functions import text

INT_MAX = 2**31 - 1


def py_signed_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) <= INT_MAX:
        return int(t)
    return None


def py_bracket_count(c):
    if c is None or "[" not in c:
        return 0
    rest = c[c.index("[") + 1:]
    if "]" not in rest:
        return 0
    value = py_signed_int(rest[:rest.index("]")])
    return 0 if value is None else value


def py_hole_count(probhaz, number):
    if probhaz is None or probhaz.rstrip(" ").lower() != "rodent holes":
        return 0
    value = py_signed_int(number)
    if value is not None:
        return value
    return 10 if number == "10+" else 0


def py_rodent(desc):
    if desc is None:
        return False
    d = desc.lower()
    return ("rodent" in d or " rat " in d or " rats " in d or d.startswith("rat ")
            or d.startswith("rats ") or d.endswith(" rat") or d.endswith(" rats"))


def random_strings(alphabet, n, seed, max_len=12):
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))) for _ in range(n)]


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


BRACKET_CASES = ["holes [3]", "[ 4 ]", "[2] near [3]", None, "none", "[n/a]", "[]", "[1.5]",
                 "[10+]", "[-2]", "[+7]", "[99999999999]", "[5\n]", "[[5]", "x[ 12 ]y", "]3[4]",
                 "[4", "ratón [٣]"]


def test_bracket_count_edge_cases(spark):
    got = evaluate(spark, BRACKET_CASES, text.bracket_count)
    assert got == [py_bracket_count(c) for c in BRACKET_CASES]
    assert got[:3] == [3, 4, 2]


def test_bracket_count_matches_brute_force(spark):
    values = random_strings("[] 0123+-.an", 400, seed=7)
    assert evaluate(spark, values, text.bracket_count) == [py_bracket_count(v) for v in values]


def test_hole_count(spark):
    cases = [("Rodent Holes", "4"), ("rodent holes ", "10+"), ("RODENT HOLES", " 3"),
             ("Rodent Holes", "n/a"), ("Rodent Holes", "1.5"), ("Rodent Holes", None),
             ("Graffiti", "5"), (None, "5"), ("Rodent Holes", "10+ "), ("Rodent Holes", "-1")]
    df = spark.createDataFrame(cases, "p string, n string")
    got = [r.h for r in df.select(text.hole_count(F.col("p"), F.col("n")).alias("h")).collect()]
    assert got == [py_hole_count(p, n) for p, n in cases]


DESCRIPTIONS = ["Rat baiting", "bait for rats", "Rodenticide refill", "fix grate", "rat",
                "saw a rat, north side", "rats", "a rat, b", "Pirate ship", "rat-proof bin",
                "ratón", None, "big rat", "RATS everywhere", "two rats here", "the rats",
                "rodents!", " rat", "rat ", "brat cat"]


def test_rodent_description_cases(spark):
    got = evaluate(spark, DESCRIPTIONS, text.is_rodent_description)
    assert got == [py_rodent(d) for d in DESCRIPTIONS]
    assert got[:5] == [True, True, True, False, False]


def test_rodent_description_brute_force(spark):
    values = random_strings("rats od en", 500, seed=11, max_len=10)
    assert evaluate(spark, values, text.is_rodent_description) == [py_rodent(v) for v in values]


@pytest.mark.parametrize("value,expected", [
    ("Work", True), ("WORK", True), ("work ", True), ("Work  ", True), (" Work", False),
    ("Worker", False), (None, None)])
def test_equals_ignoring_case(spark, value, expected):
    got = evaluate(spark, [value], lambda c: text.equals_ignoring_case(c, "work"))
    assert got == [expected]


def test_ice_flag(spark):
    cases = ["Dry Ice applied", "rat ice and dry ice", "dry-ice", None, "DRY ICE", "checked",
             "dryice", "rat  ice"]
    assert evaluate(spark, cases, text.ice_flag) == [1, 1, 0, 0, 1, 0, 0, 0]


def test_strip_whitespace(spark):
    cases = ["\tWork \n", "  work", "Work", None, "  Lunch "]
    assert evaluate(spark, cases, text.strip_whitespace) == ["Work", "work", "Work", None, "Lunch"]

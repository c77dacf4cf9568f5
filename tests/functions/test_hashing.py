"""Tests for salted hashing. All phone numbers and addresses are synthetic."""

from importlib.util import find_spec

import pytest
from pyspark.sql import functions as F

from rollbook.functions.hashing import hash_cost, salted_hash, verify_hash
from rollbook.settings import Hashing
from tests.support import by_hand
from tests.support.results import evaluate


def test_identical_inputs_produce_distinct_verifiable_hashes(spark):
    plaintexts = ["555-0100", "555-0100", "", "Zoé", None]
    hashes = evaluate(spark, salted_hash(F.col("value"), Hashing(cost=16)), plaintexts)
    assert len(set(hashes)) == len(plaintexts)
    assert all(map(by_hand.is_hash_of, hashes, plaintexts))


def test_default_cost_is_production_strength(spark):
    (actual,) = evaluate(spark, salted_hash(F.col("value"), Hashing()), ["555-0100"])
    assert actual.startswith("scrypt$16384$8$1$")


def test_verify_hash_checks_full_input_and_returns_null_for_invalid_hashes(any_mode):
    address = "long street " * 20
    valid_hash = by_hand.scrypt(address + "1")
    cases = {valid_hash: True, by_hand.scrypt(address + "2"): False}
    cases |= dict.fromkeys([None, address + "1", valid_hash[:-1], valid_hash + "\n"])
    cases |= {valid_hash.replace("$16$", f"${cost}$"): None for cost in (0, 15, 10**30)}
    is_match = verify_hash(F.lit(address + "1"), F.col("value"))
    assert evaluate(any_mode, is_match, cases) == list(cases.values())


def test_hash_cost_parses_scrypt_and_bcrypt(spark):
    cases = {
        by_hand.scrypt("", cost=4): 4,
        "bcrypt-sha256$2b$12$" + "a" * 53: 4096,
        "clear": None,
    }
    assert evaluate(spark, hash_cost(F.col("value")), cases) == list(cases.values())


@pytest.mark.parametrize("choice", [{"scheme": "md5"}, {"cost": 1}, {"cost": 1000}])
def test_invalid_settings_raise_value_error(choice):
    with pytest.raises(ValueError):
        Hashing(**choice)


@pytest.mark.skipif(find_spec("bcrypt") is not None, reason="bcrypt is installed")
def test_missing_bcrypt_raises_instead_of_falling_back():
    with pytest.raises(ValueError, match="needs the bcrypt package"):
        Hashing(scheme="bcrypt")


@pytest.mark.skipif(find_spec("bcrypt") is None, reason="bcrypt is not installed")
def test_bcrypt_does_not_truncate_input_at_72_bytes(spark):
    plaintexts = ["x" * 80 + suffix for suffix in "12"]
    stored_hash = salted_hash(F.lit(plaintexts[0]), Hashing(scheme="bcrypt", cost=16))
    assert evaluate(spark, verify_hash(F.col("value"), stored_hash), plaintexts) == [
        True,
        False,
    ]

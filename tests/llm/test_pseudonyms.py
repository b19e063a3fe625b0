"""Pseudonyms of values in all their spellings.  All numbers and addresses are made up for the test."""

import re
import time

import pytest

from wharf.llm.pseudonyms import Pseudonymizer


@pytest.mark.parametrize("spellings", [
    ["+1 (826) 555-4081", "+1 826-555-4081", "+1 826 555 4081", "(826) 555-4081", "826-555-4081", "826.555.4081"],
    ["+44 (0)20 7946 0958", "+44 20 7946 0958", "+44 20 79460958", "+44 207 946 0958"],
    ["+49 30 1234567", "+4930 123 4567", "+49 (30) 1234567"],
])
def test_a_phone_number_has_one_pseudonym(spellings):
    replace = Pseudonymizer(b"key")
    found = {re.sub("[^0-9]", "", replace(f"call {s}!")[0].replace("(0)", ""))[-9:] for s in spellings}
    assert len(found) == 1
    assert found != {re.sub("[^0-9]", "", spellings[0])[-9:]}


def test_addresses_next_to_other_values():
    replace = Pseudonymizer(b"key")
    alone = replace("ann.b-7@example.com")[0]
    for before, after in (("+49 30 123456 ", ""), ("(", ")"), ("10.0.0.1 ", " 10.0.0.1"), ("x@", ""), ("é", "")):
        assert alone in replace(before + "ann.b-7@example.com" + after)[0]
    assert [s["kind"] for s in replace("10.0.0.1 ann@example.com 10.0.0.1 bob@example.org.")[1]] == ["ip", "email"] * 2
    assert replace("ann.@example.com @example.com ann@example")[1] == []


@pytest.mark.parametrize("run", ["a1", "a", "1", "a.", "1-", "@", "a@", "a@b.", "+1 ", "AB12"])
def test_long_runs_take_time_in_proportion(run):
    text = run * (400_000 // len(run))
    start = time.process_time()
    Pseudonymizer(b"key")(text)
    assert time.process_time() - start < 30

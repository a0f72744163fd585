"""Disguised personal data; all numbers and addresses are made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from tiertext.llm.pii import find, find_all


@pytest.mark.parametrize(("kind", "number"), [
    ("phone", "+1 438 five five five 5817"),
    ("phone", "+one 438 555 58 one seven"),
    ("phone", "plus 1 438 555 5817"),
    ("phone", "plus one four three eight five five five five eight one seven"),
    ("ip", "one nine two dot one six eight dot zero dot one"),
    ("ip", "192 dot 168 dot zero dot seven"),
    ("ip", "one zero [dot] zero [dot] zero [dot] eight"),
    ("ip", "192.168.zero.one"),
])
def test_numbers_of_words_and_figures(kind, number):
    text = f"Reach it under {number}, or later."
    start = text.index(number)
    assert find_all(text) == [{"kind": kind, "start": start, "end": start + len(number), "disguised": True}]


def test_prose_with_spelled_digits_holds_no_personal_data():
    assert not find_all("One of 20 people took two plus 3 apples. Seven dot matrix printers, nine to five, 1999 one two.")


@pytest.mark.parametrize("text", ["1.2.3." + "0" * 5000, " " * 100_000, "7" * 100_000, "a" * 100_000 + "@", "one" + " " * 100_000, "x@" * 50_000])
def test_long_runs_take_no_longer_than_other_text(text):
    start = time.process_time()
    find_all(text)
    assert time.process_time() - start < 5


def test_plain_finds_equal_the_patterns():
    """Random strings of made-up pieces, against the patterns that say what an address is."""
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices(["a", "b-", "_", "@", ".", " ", "12", "255", "3"], k=rng.randint(1, 20)))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s for s in find(text) if s[0] in ("email", "ip")] == want, text

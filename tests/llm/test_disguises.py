"""Disguised personal data, each disguise alone in its text. All identifiers are made up for the tests."""

import time

import pytest

from feedreel.llm.personal_data import personal_spans


@pytest.mark.parametrize(
    "kind, found",
    [
        ("ip", "10.0.0[.]7"),
        ("email", "ann@example[.]com"),
        ("email", "ann [ at ] example.com"),
        ("email", "ann{at}example.com"),
        ("email", "ann<at>example.com"),
        ("email", "ann(@)example.com"),
        ("email", "ann at example dot com"),
        ("email", "ann AT mail DOT example DOT com"),
        ("phone", "plus five five five five five five five five five five"),
        ("email", "аnn@example.com"),
    ],
)
def test_each_disguise_alone(kind, found):
    assert {"kind": kind, "start": 6, "end": 6 + len(found), "disguised": True} in personal_spans(f"Write {found}, please")


def test_long_runs_are_read_once():
    assert personal_spans("x" * 300_000 + " dot") == []


def test_many_addresses_beside_one_disguise():
    # Made-up addresses; looking at all of them again for each disguise would take minutes.
    text = "ann [at] example.com " * 20_000 + "bob@example.com " * 50_000
    start = time.monotonic()
    assert len(personal_spans(text)) == 70_000
    assert time.monotonic() - start < 20


def test_a_place_is_no_address():
    assert personal_spans("Meet me at example dot com") == []
    assert [s["kind"] for s in personal_spans("Write to ann at example dot com")] == ["email"]

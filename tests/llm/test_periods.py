"""Repeating stretches against their definition."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.llm.periods import find_runs, lyndon_lengths, repeats, run_report, word_runs
from tests.llm.conftest import ODD


def longest_lyndon_words(values: list[int]) -> list[int]:
    # A word is as long as all endings within it are larger than the text from its first place on.
    smaller = lambda i: next((j for j in range(i + 1, len(values)) if values[j:] < values[i:]), len(values))
    return [smaller(i) - i for i in range(len(values))]


def expected_runs(values: list, copies: int, least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(values) // copies + 1):
        at = 0
        while at + period < len(values):
            start = at
            while at + period < len(values) and values[at] == values[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(least, copies * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            at += at == start
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


@st.composite
def periodic(draw):
    values = draw(st.lists(st.integers(0, 3), max_size=60))
    if values and draw(st.booleans()):
        at, period = draw(st.integers(0, len(values) - 1)), draw(st.integers(1, 7))
        values = [v if i < at + period else values[at + (i - at) % period] for i, v in enumerate(values)]
    return values


@settings(max_examples=500, deadline=None)
@given(periodic())
def test_runs_match_their_definition(values):
    assert lyndon_lengths(values) == longest_lyndon_words(values)
    assert repeats(values, 3, 3) == expected_runs(values, 3, 3)
    assert find_runs([b"%d" % v for v in values]) == expected_runs(values, 4, 6)


def test_only_the_first_copy_stays(spark, odd, empty):
    rows = [(1, "So la la la\tla la la la end"), (2, "a b a b a b a"), (3, "A a A a A a A a")]
    out = {r.doc_id: r for r in word_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(r) for r in out[1].runs] == [(1, 7, 1)] and out[1].collapsed == "So la end"
    assert out[2].runs == [] and out[2].collapsed == rows[1][1]
    assert [tuple(r) for r in out[3].runs] == [(0, 8, 2)] and out[3].collapsed == "A a"
    report = sorted((r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_report(odd).collect())
    assert len(report) == len(ODD) and [r for r in report if r[1]] == [(7, 1, 0, 40000, 1, 40_000_000)]
    assert run_report(empty).collect() == []

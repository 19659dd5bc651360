"""Periodic runs against a search of every period, on small texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from hierarchy_engine.llm import queries
from hierarchy_engine.llm.periodic_runs import collapse_periodic_runs


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            start = i
            while i < n - q and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)  # the smallest period comes first
            i += 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def texts() -> list[str | None]:
    rng, out = random.Random(3), [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "A a A a A a A a A a"]
    loop, other = "s p q r".split(), "s t u v w".split()
    # A period that holds each of its short grams twice.
    out.append(" ".join((loop * 2 + other * 2) * 5))
    for _ in range(120):
        letters = "ab" if rng.random() < 0.5 else "abcdefgh"
        words = []
        while len(words) < rng.choice([20, 60, 300]):
            unit = rng.choices(letters, k=rng.choice([1, 2, 3, 5, 7, 11, 30]))
            words += (unit * rng.choice([1, 2, 4, 5, 9]))[: rng.randrange(4, 200)]
        out.append(rng.choice([" ", "  ", "\n"]).join(words))
    out.append(" ".join(f"w{k % 1500}" for k in range(9000)))
    return out


def test_runs_and_collapsed_texts_match_brute_force(spark):
    rows = [(k, t, "x") for k, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = {r.doc_id: r for r in collapse_periodic_runs(docs).collect()}
    assert len(got) == len(rows)
    for k, text, _ in rows:
        words = (text or "").split()
        runs = brute_force(words)
        assert [tuple(r) for r in got[k].runs] == runs, text
        assert got[k].text == collapsed(words, runs)
    assert collapse_periodic_runs(docs.limit(0)).count() == 0


def test_digest_names_the_longest_run(spark):
    # Two runs of the same length: the first one counts.
    rows = [(1, "a a a a a a x b b b b b b y"), (2, "no run"), (2, "no run"), (3, None)]
    got = queries.periodic_run_digests(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[:6] for r in got] == [(1, 2, 0, 6, 1, 6000)] + [(k, 0, None, None, None, None) for k in (2, 2, 3)]
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert [(r.runs_sha256 == empty, r.collapsed_sha256 == empty) for r in got] == [(False, False), (True, False), (True, False), (True, True)]
    assert pytest.approx(got[0].exponent_milli / 1000) == 6

"""Comparing all rows in blocks: sums over runs, and the nearest rows against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from weft.operators import row_blocks


def test_sums_over_runs_of_any_length():
    rnd = np.random.default_rng(1)
    values = rnd.integers(0, 9, (50, 7))
    lengths = np.array([1, 31, 32, 700, 2, 33, 1])
    places = rnd.integers(0, 50, lengths.sum())
    want = [values[run].sum(axis=0) for run in np.split(places, np.cumsum(lengths)[:-1])]
    assert np.array_equal(row_blocks.run_sums(values, places, lengths), want)


def test_numbers_follow_the_order_of_values(spark):
    names = spark.createDataFrame([(x,) for x in ["b", "Z", "a", "é", "a", None, "ab"]], "name string")
    assert {r.name: r.at for r in row_blocks.numbered(names, "name", "at").collect()} == {"Z": 0, "a": 1, "ab": 2, "b": 3, "é": 4}

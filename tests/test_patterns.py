"""Frequent page patterns equal those found by listing all patterns of every path."""

import random
from collections import Counter
from itertools import combinations

import pytest

from clickpaths.operators.patterns import frequent_patterns
from clickpaths.plans.master_jobs import frequent_page_patterns

SCHEMA = "path array<int>, count bigint"


def plain_patterns(frequencies, least_support):
    counts, total = Counter(), sum(count for _, count in frequencies)
    for path, count in frequencies:
        for pattern in {pattern for size in range(1, len(path) + 1) for pattern in combinations(path, size)}:
            counts[pattern] += count
    return {pattern: count for pattern, count in counts.items() if count / total >= least_support}


@pytest.mark.parametrize("seed, pages, least_support", [(1, 4, 0.2), (2, 12, 0.05), (3, 2, 0.5)])
def test_equals_listing_all_patterns(spark, seed, pages, least_support):
    rng = random.Random(seed)
    frequencies = [([rng.randrange(pages) for _ in range(rng.randint(1, 9))], rng.choice([1, 2, 50])) for _ in range(60)]
    found = frequent_patterns(spark.createDataFrame(frequencies, SCHEMA), least_support).collect()
    expected = plain_patterns(frequencies, least_support)
    assert {tuple(row.pattern): row.paths for row in found} == expected and len(found) == len(expected)
    total = sum(count for _, count in frequencies)
    assert all(row.support == pytest.approx(row.paths / total) for row in found)


def test_repeated_pages_and_long_paths(spark):
    found = frequent_patterns(spark.createDataFrame([([3, 5, 3], 1)], SCHEMA), 1.0).collect()
    assert sorted(tuple(row.pattern) for row in found) == [(3,), (3, 3), (3, 5), (3, 5, 3), (5,), (5, 3)]
    # One path far longer than the others, and a pattern as long as most paths.
    frequencies = [(list(range(12)), 99), (list(range(20, 40)) * 500, 1)]
    assert len(frequent_patterns(spark.createDataFrame(frequencies, SCHEMA), 0.5).collect()) == 2**12 - 1
    assert frequent_patterns(spark.createDataFrame([], SCHEMA)).collect() == []


def test_patterns_without_one_page_are_listed_too(spark, sf001):
    found = {tuple(row.pattern): row.paths for row in frequent_page_patterns(spark, sf001).collect()}
    assert any(len(pattern) > 1 for pattern in found)
    for pattern, paths in found.items():
        for left_out in range(len(pattern) if len(pattern) > 1 else 0):
            assert found[pattern[:left_out] + pattern[left_out + 1:]] >= paths

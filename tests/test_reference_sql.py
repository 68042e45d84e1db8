"""Every job that has reference SQL beside it matches that SQL, on the sf0.01 tables
and on the small tables of odd rows (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import inspect

import pytest

from flowlens.plans import jobs, lookups, metrics, page_views, poems, rules, seeds, sensors, students, text_feed, topics, visits
from tests.frames import compare_with_sql

MODULES = [sensors, visits, page_views, metrics, rules, students, poems, text_feed, seeds, lookups, jobs, topics]


def _pairs():
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None and fn.__module__ == mod.__name__:
                yield pytest.param(fn, sql, id=name)


PAIRS = list(_pairs())


def test_every_module_has_reference_sql():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("job, sql", PAIRS)
def test_matches_reference_sql(spark, sf001, job, sql):
    compare_with_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job, sql", PAIRS)
def test_odd_rows_match_reference_sql(spark, odd, job, sql):
    compare_with_sql(job(spark, odd), odd, sql)

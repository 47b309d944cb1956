"""Groups of ids that share contacts, and overlapping attempts per host."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest

from lakeload.operators.components import connected_groups
from lakeload.plans.entity_people import entity_person_groups, person_groups
from lakeload.plans.host_load import HOST_PEAK_CONCURRENCY_SQL, host_peak_concurrency, peak_concurrency
from lakeload.sources.files import TableFolder
from tests.compare import assert_same_rows, duckdb_result


def _groups(rows):
    """Union-find over (id, email, phone)."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    ids = {i for i, *_ in rows if i is not None}
    for i, email, phone in rows:
        if i is None:
            continue
        root(("id", i))
        for contact in (("email", (email or "").strip().lower()), ("phone", re.sub("[^0-9]", "", phone or ""))):
            if contact[1]:
                parent[root(contact)] = root(("id", i))
    least = {}
    for i in sorted(ids, reverse=True):
        least[root(("id", i))] = i
    size = Counter(root(("id", i)) for i in ids)
    return sorted((i, least[root(("id", i))], size[root(("id", i))]) for i in ids)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_person_groups_equal_union_find(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = TableFolder(spark, tables).read("entity_records").select("id", "email", "phone").collect()
    assert sorted(map(tuple, entity_person_groups(spark, tables).collect())) == _groups(rows)


def test_hot_number_long_chain_and_empty_values(spark):
    """Contacts made up for the test: one number on 400 ids, a chain of 300 links, and values that link nothing."""
    draw = random.Random(1)
    rows = [(i, None, "+1 (555) 000") for i in range(1000, 1400)]
    chain = draw.sample(range(300), 300)
    rows += [(i, f" C{k}@x ", f"{k + 1}-7") for k, i in enumerate(chain)] + [(i, f"c{k + 1}@X", None) for k, i in enumerate(chain)]
    rows += [(5000, "", "()"), (5001, " ", "-"), (None, "c1@x", "555000"), (5002, None, None), (5002, None, None), (-3, None, "1555000")]
    draw.shuffle(rows)
    records = spark.createDataFrame(rows, "id long, email string, phone string")
    assert sorted(map(tuple, person_groups(records).collect())) == _groups(rows)
    assert person_groups(records.limit(0)).count() == 0


def test_connected_groups_of_random_links(spark):
    draw = random.Random(2)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(150)]
    got = {row.node: row.least for row in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    least = {x: x for link in links for x in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    assert got == {x: y for x, y in least.items() if any(x in link and link[0] != link[1] for link in links)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_host_peaks_equal_the_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(host_peak_concurrency(spark, tables), duckdb_result(tables, HOST_PEAK_CONCURRENCY_SQL))


def test_peaks_with_ties_and_midnight(spark):
    start, draw = dt.datetime(2024, 1, 1), random.Random(3)
    spans = []
    for _ in range(300):
        first = start + dt.timedelta(minutes=30 * draw.randrange(200))  # many equal times, some at midnight
        spans.append((draw.choice(["a", "b", None]), first, first + dt.timedelta(minutes=30 * draw.choice([0, 0, 1, 5, 60]))))
    want = []
    for host, day in {(h, a.date()) for h, a, _ in spans}:
        mine = [(a, b) for h, a, b in spans if h == host]
        begun = [a for a, _ in mine if a.date() == day]
        instants = {*begun, dt.datetime.combine(day, dt.time())}
        less, at = min((-sum(a <= t <= b for a, b in mine), t) for t in instants)
        want.append((str(host), day, len(begun), -less, at))
    got = peak_concurrency(spark.createDataFrame(spans, "host_name string, first_ts timestamp_ntz, last_ts timestamp_ntz"))
    assert sorted((str(row[0]), *row[1:]) for row in got.collect()) == sorted(want)

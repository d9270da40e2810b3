"""Connected components against a plain union of sets."""

import random

import pytest

from eventstrata.llm.components import smallest_reachable
from eventstrata.llm.warc import read_records


def plain_components(links):
    group = {}
    for a, b in links:
        merged = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(merged, merged))
    return {(node, min(found)) for node, found in group.items() if node != min(found)}


def test_components_equal_plain_union(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)] + [(300, 300), (7, 200)]
    loose = [(rng.randrange(400, 520), rng.randrange(400, 520)) for _ in range(90)]
    links = chain + star + loose
    rng.shuffle(links)
    found = smallest_reachable(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == plain_components(links)
    more = spark.createDataFrame([(139, 7)], "a long, b long").union(found)
    assert {tuple(r) for r in smallest_reachable(more).collect()} == plain_components([*links, (139, 7)])


def test_a_cut_archive_is_an_error():
    import gzip

    member = gzip.compress(b"WARC/1.1\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n")
    assert [(r[0], r[3]) for r in read_records(member * 3)] == [(0, b"hi"), (len(member), b"hi"), (2 * len(member), b"hi")]
    with pytest.raises(EOFError):
        list(read_records(member[:-4]))

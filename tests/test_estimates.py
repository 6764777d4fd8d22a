"""Queries whose results are bounded rather than exact, checked against brute force on the landed tables."""

import math
import os

import pytest

from dimforge.functions import normalize_email, normalize_phone
from dimforge.plans import  identity
from dimforge.sources import tables


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_identity_clusters_equal_union_find(spark, tables_dir):
    docs = tables.order_docs(spark, tables_dir)
    rows = docs.select(
        "customerId", normalize_email("customerEmail").alias("e"), normalize_phone("invoiceAddress.phone").alias("p")
    ).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_token = {}
    for r in rows:
        parent.setdefault(r["customerId"], r["customerId"])
        for token in (("e", r["e"]), ("p", r["p"])):
            if token[1] is not None:
                by_token.setdefault(token, []).append(r["customerId"])
    for members in by_token.values():
        for m in members[1:]:
            union(members[0], m)
    roots = {c: find(c) for c in parent}
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    got = {r["customerId"]: (r["cluster_id"], r["cluster_size"]) for r in identity.customer_identity_clusters(docs).collect()}
    assert got == {c: (root, sizes[root]) for c, root in roots.items()}

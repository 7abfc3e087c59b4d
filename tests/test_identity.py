"""Account clusters against a plain union-find over the same links."""

import re

from tillroll.plans.identity import connected_accounts
from tillroll.plans.warehouse import Warehouse


def union_find_clusters(rows):
    parent = {u: u for u, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for u, email, phone in rows:
        keys = []
        if email is not None and email.strip().lower():
            keys.append("e:" + email.strip().lower())
        digits = re.sub(r"[^0-9]", "", phone or "")
        if len(digits) >= 7:
            keys.append("p:" + digits)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(u)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = u
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


def test_clusters_match_union_find(spark, sf001):
    users = Warehouse(spark, sf001).users
    rows = [(r.user_uuid, r.email_address, r.phone_number) for r in users.collect()]
    expected = union_find_clusters(rows)
    got = {r.user_uuid: (r.cluster_id, r.cluster_size) for r in connected_accounts(users).collect()}
    assert got == expected


def test_chain_links_transitively(spark):
    # Made-up accounts for the test: a-b share an e-mail, b-c a phone, d stands alone.
    rows = [("a", " X@Mail.com", "111"), ("b", "x@mail.com", "+44 1234 567"), ("c", "c@m", "441234567"),
            ("d", "d@m", "12")]
    df = spark.createDataFrame(rows, "user_uuid string, email_address string, phone_number string")
    got = {r.user_uuid: (r.cluster_id, r.cluster_size) for r in connected_accounts(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}

from collections import defaultdict

import pytest


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    out = {}
    for members in groups.values():
        least = min(members, key=lambda s: s.encode())
        for m in members:
            out[m] = (least, len(members))
    return out


def test_components_of_a_long_chain(spark):
    from daylake.operators.graph import connected_components
    names = [f"n{i:04d}" for i in range(200)]
    edges = spark.createDataFrame(list(zip(names[1:], names[:-1])) + [("z1", "z2")], "a string, b string")
    nodes = spark.createDataFrame([(n,) for n in names + ["z1", "z2", "lonely"]], "node string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert all(got[n] == "n0000" for n in names)
    assert got["z2"] == "z1" and got["lonely"] == "lonely"

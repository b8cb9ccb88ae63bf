"""Connected components by label propagation against a union-find on a graph built here.

The graph has a long chain (labels must travel far, so pointer jumping matters), one
attribute shared by many entities (a hot key), and small separate groups.
"""

from __future__ import annotations

from wardrobe.operators.graph import component_labels


def union_find_labels(edges: list[tuple[int, str]]) -> dict[int, int]:
    parent: dict[object, object] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e, a in edges:
        parent[find(("a", a))] = find(("e", e))
    members: dict[object, list[int]] = {}
    for e, _ in edges:
        members.setdefault(find(("e", e)), []).append(e)
    return {e: min(group) for group in members.values() for e in group}


def test_components_match_union_find(spark):
    edges = []
    # A chain 1000 - 1001 - ... - 1063: the smallest id sits at one end, 63 links from the other.
    edges += [(1000 + i, f"chain{i}") for i in range(64)] + [(1000 + i + 1, f"chain{i}") for i in range(63)]
    # A hot attribute shared by 200 entities, one of which also joins the chain's far end.
    edges += [(2000 + i, "hot") for i in range(200)] + [(2000, "chain63")]
    # Small separate groups and a loner.
    edges += [(5, "p"), (6, "p"), (6, "q"), (7, "q"), (9, "alone")]
    got = {r["entity"]: r["label"] for r in
           component_labels(spark.createDataFrame(edges, "entity long, attribute string")).collect()}
    assert got == union_find_labels(edges)

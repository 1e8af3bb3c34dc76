import numpy as np

from pricetrail.llm import cover_tree
from pricetrail.llm.cover_tree import linked, near_vectors


def brute(rows, threshold):
    def unit(v):
        if v is None or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        return np.array(v, dtype=float) / np.linalg.norm(np.array(v, dtype=float))

    units = {i: unit(v) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    links, component = dict.fromkeys(units, 0), {i: i for i in units}
    for a in units:
        for b in units:
            if a < b and labels[a] is not None and labels[a] == labels[b] and units[a] is not None and units[b] is not None:
                if units[a] @ units[b] >= threshold:
                    links[a] += 1
                    links[b] += 1
                    low, high = sorted((component[a], component[b]))
                    component = {i: low if x == high else x for i, x in component.items()}
    return links, component


def test_links_and_components_are_those_of_comparing_all_pairs(spark):
    rng = np.random.default_rng(6)
    rows = []
    for label in (0, 1, 2):
        centres = rng.normal(size=(12, 8))
        for i in range(150):
            v = centres[i % 12] + rng.normal(size=8) * (0.02 if label == 1 else 0.35)
            rows.append((len(rows), v.astype(np.float32).tolist(), label))
    same = rows[5][1]
    odd = [(same, 0)] * 30 + [(same, 2), (same, None), (None, 0), ([0.0] * 8, 0), ([1.0, None] * 4, 0), ([float("nan")] * 8, 1), ([float("inf")] * 8, 1)]
    rows += [(1000 + i, v, label) for i, (v, label) in enumerate(odd)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, unit string")
    links, component = brute(rows, 0.93)
    for block_rows in (2048, 20):
        found = {r.vec_id: r for r in near_vectors(frame, block_rows=block_rows).collect()}
        assert {i: r.n_links for i, r in found.items()} == links
        assert {i: r.component_id for i, r in found.items()} == component
        assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert near_vectors(frame.limit(0)).count() == 0


def test_lengths_never_mix_and_many_small_labels(spark):
    rows = [(i, [1.0, 0.5 * (i % 2)] + [0.0] * (i % 3), i // 12) for i in range(240)]
    links, component = {}, {}
    for length in (2, 3, 4):
        found = brute([r for r in rows if len(r[1]) == length], 0.93)
        links, component = links | found[0], component | found[1]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long")
    result = near_vectors(frame).collect()
    assert {r.vec_id: r.n_links for r in result} == links
    assert {r.vec_id: r.component_id for r in result} == component


def test_clustered_vectors_need_few_cosines(monkeypatch):
    """A tree compares a row with the centres above it, not with all rows."""
    rng = np.random.default_rng(8)
    points = np.repeat(rng.normal(size=(40, 16)), 50, axis=0) + rng.normal(size=(2000, 16)) * 0.01
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    counted = []
    distance = cover_tree._distance
    monkeypatch.setattr(cover_tree, "_distance", lambda cosines: counted.append(np.size(cosines)) or distance(cosines))
    found = linked(points, points, 0.93)
    assert (found == (points @ points.T >= 0.93)).all()
    assert sum(counted) < len(points) ** 2 / 8


def test_walking_two_trees_finds_every_pair():
    rng = np.random.default_rng(7)
    for spread in (0, 0.01, 0.1, 1):
        points = rng.normal(size=(6, 5))[rng.integers(0, 6, 300)] + rng.normal(size=(300, 5)) * spread
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        assert (linked(points[:170], points[170:], 0.9) == (points[:170] @ points[170:].T >= 0.9)).all()

"""Groups of similar vectors against all cosines."""

import numpy as np
import pytest

from fieldops.llm import lattice_duplicates as lattice

SCHEMA = "vec_id long, label string, vector array<double>, copies string"


def expected(rows):
    """n_links and component_id of each row, from every pair."""
    ids = np.array([i for i, *_ in rows])
    usable = [k for k, (_, label, v) in enumerate(rows) if label is not None and v and np.isfinite([np.nan if x is None else x for x in v]).all() and any(v)]
    unit = {k: np.array(rows[k][2]) / np.linalg.norm(rows[k][2]) for k in usable}
    links = {k: [j for j in usable if j != k and rows[j][1] == rows[k][1] and len(unit[j]) == len(unit[k]) and unit[j] @ unit[k] >= 0.98]
             for k in usable}
    least = list(ids)
    for _ in rows:
        least = [min([least[k], *(least[j] for j in links.get(k, []))]) for k in range(len(rows))]
    return sorted((int(i), len(links.get(k, [])), int(least[k]), bool(i == least[k])) for k, i in enumerate(ids))


def near(rng, centre, cosine):
    away = rng.normal(size=len(centre))
    away -= (away @ centre) * centre / (centre @ centre)
    return cosine * centre / np.linalg.norm(centre) + np.sqrt(1 - cosine ** 2) * away / np.linalg.norm(away)


@pytest.mark.parametrize("rows_in_a_block", [7, 1024])
def test_groups_match_all_pairs(spark, monkeypatch, rows_in_a_block):
    monkeypatch.setattr(lattice, "BLOCK_ROWS", rows_in_a_block)
    rng = np.random.default_rng(3)
    made = [("a" if k % 2 else "b", rng.normal(size=64)) for k in range(80)]
    made += [(label, 3 * near(rng, v, rng.uniform(0.981, 0.999))) for label, v in made[:40]]        # pairs
    made += [("a", near(rng, made[1][1], 0.995)) for _ in range(40)]                                # a group of near copies
    made += [("a", made[3][1])] * 12 + [("b", made[3][1]), ("b", -made[0][1]), (None, made[0][1])]  # copies and others
    made += [("a", np.ones(16)), ("a", np.ones(16) * 2), ("a", np.ones(3))]
    order = rng.permutation(len(made)) - 20
    rows = [(int(i), label, v.tolist()) for i, (label, v) in zip(order, made)]
    rows += [(900, "a", None), (901, "a", []), (902, "a", [0.0] * 64), (903, "a", [float("nan")] * 64), (904, "a", [None, 1.0])]
    found = lattice.similar_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_rows_without_an_id_and_repeated_rows_stay(spark):
    v, w = [1.0, 0.0], [0.0, 1.0]
    rows = [(1, "a", v, ""), (1, "a", v, ""), (2, "a", v, ""), (3, "a", w, ""), (None, "a", w, "")]
    found = lattice.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, 0, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)]


def test_most_pairs_at_the_limit_share_a_cell():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y = np.stack([near(rng, v, 0.98) for v in x])
    a, b = (lattice.Lattice().cells(v) for v in (x, y))
    assert (a[:, :, None] == b[:, None]).any((1, 2)).mean() > 0.999
    assert (a[1:, :, None] == b[:-1, None]).any((1, 2)).mean() < 0.005


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(2).normal(size=(500, 8)) * 3
    home, steps = lattice.nearest_points(x), lattice.minimal_vectors()
    assert len(np.unique(steps, axis=0)) == 240 and np.allclose((steps ** 2).sum(1), 2)
    assert (((x - home) ** 2).sum(1)[:, None] <= ((x[:, None] - home[:, None] - steps) ** 2).sum(2) + 1e-9).all()


def test_empty_table(spark):
    assert lattice.similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0

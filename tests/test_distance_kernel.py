import numpy as np

from blockreach.operators import distance_kernel


def test_detailed_boundaries_in_parts_agree_with_one_pass(monkeypatch):
    def circle(x, n):
        a = np.linspace(0, 2 * np.pi, n + 1)
        px, py = x + 100 * np.cos(a), 100 * np.sin(a)
        return [px[:-1], py[:-1], px[1:], py[1:]]

    sides = [circle(0, 90), circle(0, 40)], [circle(500, 70), circle(150, 80)]
    a, b = ([np.concatenate(c) for c in zip(*side)] for side in sides)
    offsets = np.array([0, 90, 130]), np.array([0, 70, 150])
    both = np.array([True, True])
    whole = distance_kernel._edge_d2(offsets[0], a, offsets[1], b, both, both)
    monkeypatch.setattr(distance_kernel, "_CHUNK_ELEMENTS", 500)
    parts = distance_kernel._edge_d2(offsets[0], a, offsets[1], b, both, both)
    assert np.allclose(whole, parts) and abs(whole[0] - 300**2) < 50 and whole[1] == 0

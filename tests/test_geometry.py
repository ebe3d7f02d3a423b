"""Mesh operators on small hand-built meshes, checked against brute-force Python."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundscope.operators import geometry as geo

VSCHEMA = "mesh_id bigint, vertex_id bigint, x double, y double, z double, r double, g double, b double, nx double, ny double, nz double"
FSCHEMA = "mesh_id bigint, face_id bigint, v0 bigint, v1 bigint, v2 bigint"

# Mesh 1: a square pyramid with a welded-away copy of vertex 1 (id 5), a -0.0 twin
# of vertex 0 (id 6), a rotated repeat, a reversed copy, an extra face on edge {0,1}
# and a face naming a vertex that does not exist.
V1 = [(0, 0.0, 0.0, 0.0), (1, 1.0, 0.0, 0.0), (2, 1.0, 1.0, 0.0), (3, 0.0, 1.0, 0.0), (4, 0.5, 0.5, 1.0),
      (5, 1.0, 0.0, 0.0), (6, -0.0, 0.0, 0.0)]
F1 = [(0, 0, 1, 4), (1, 1, 2, 4), (2, 2, 3, 4), (3, 3, 0, 4), (4, 0, 2, 1), (5, 0, 3, 2),
      (6, 1, 4, 0), (7, 0, 4, 1), (8, 0, 1, 2), (9, 0, 1, 99), (10, 5, 2, 4)]
# Mesh 2: a flat sheet (constant z) of two triangles.
V2 = [(0, 0.0, 0.0, 2.0), (1, 2.0, 0.0, 2.0), (2, 2.0, 4.0, 2.0), (3, 0.0, 4.0, 2.0)]
F2 = [(0, 0, 1, 2), (1, 0, 2, 3)]


@pytest.fixture(scope="module")
def mesh(spark):
    v = [(1, i, x, y, z, None, None, None, None, None, None) for i, x, y, z in V1]
    v += [(2, i, x, y, z, 0.5, 0.5, 0.5, None, None, None) for i, x, y, z in V2]
    f = [(1, *t) for t in F1] + [(2, *t) for t in F2]
    return spark.createDataFrame(v, VSCHEMA), spark.createDataFrame(f, FSCHEMA)


def _pos():
    p = {(1, i): np.array([x, y, z]) for i, x, y, z in V1}
    p.update({(2, i): np.array([x, y, z]) for i, x, y, z in V2})
    return p


def _faces():
    return [(1, *t) for t in F1] + [(2, *t) for t in F2]


def _area(p, m, a, b, c):
    if any((m, k) not in p for k in (a, b, c)):
        return 0.0
    return 0.5 * np.linalg.norm(np.cross(p[(m, b)] - p[(m, a)], p[(m, c)] - p[(m, a)]))


def test_dedup_faces_keeps_winding(mesh):
    _, f = mesh
    got = {(r.mesh_id, r.face_id) for r in geo.dedup_faces(f).collect()}
    seen, exp = {}, set()
    for m, fid, a, b, c in sorted(_faces(), key=lambda t: (t[0], t[1])):
        key = (m, min((a, b, c), (b, c, a), (c, a, b)))
        if key not in seen:
            seen[key] = fid
            exp.add((m, fid))
    assert got == exp
    assert (1, 6) not in got and (1, 7) in got


def test_weld_maps_to_smallest_equal_vertex(mesh):
    v, f = mesh
    survivors, faces = geo.weld_vertices(v, f)
    assert {r.vertex_id for r in survivors.where("mesh_id = 1").collect()} == {0, 1, 2, 3, 4}
    got = {r.face_id: (r.v0, r.v1, r.v2) for r in faces.where("mesh_id = 1").collect()}
    assert got[10] == (1, 2, 4) and got[9] == (0, 1, 99)


def test_only_merged_vertices_are_mapped(mesh):
    got = {(r.mesh_id, r.vertex_id, r.survivor) for r in geo.weld_map(mesh[0]).collect()}
    assert got == {(1, 5, 1), (1, 6, 0)}


def test_vertex_normals_brute_force(mesh):
    v, f = mesh
    p = _pos()
    sums = {}
    for m, fid, a, b, c in _faces():
        if all((m, k) in p for k in (a, b, c)):
            n = np.cross(p[(m, b)] - p[(m, a)], p[(m, c)] - p[(m, a)])
            for k in (a, b, c):
                sums[(m, k)] = sums.get((m, k), 0) + n
    exp = {k: s / np.linalg.norm(s) for k, s in sums.items() if np.linalg.norm(s) > 0}
    got = {(r.mesh_id, r.vertex_id): np.array([r.nx, r.ny, r.nz]) for r in geo.vertex_normals(v, f).collect()}
    assert set(got) == set(exp)
    for k in exp:
        assert np.allclose(got[k], exp[k])


def test_prune_non_manifold_one_pass(mesh):
    v, f = mesh
    p = _pos()
    edges = {}
    for m, fid, a, b, c in _faces():
        for e in {tuple(sorted(x)) for x in ((a, b), (b, c), (c, a)) if x[0] != x[1]}:
            edges.setdefault((m, e), []).append((-_area(p, m, a, b, c), fid))
    drop = set()
    for (m, e), fs in edges.items():
        for _, fid in sorted(fs)[2:]:
            drop.add((m, fid))
    exp = {(t[0], t[1]) for t in _faces()} - drop
    got = {(r.mesh_id, r.face_id) for r in geo.prune_non_manifold(v, f).collect()}
    assert got == exp


def test_only_faces_on_over_shared_edges_get_an_area(mesh):
    v, f = mesh
    p, edges = _pos(), {}
    for m, fid, a, b, c in _faces():
        for e in {tuple(sorted(x)) for x in ((a, b), (b, c), (c, a)) if x[0] != x[1]}:
            edges.setdefault((m, *e), {})[fid] = pytest.approx(_area(p, m, a, b, c))
    got = {}
    for r in geo.shared_edges(v, f).collect():
        got.setdefault((r.mesh_id, r.e0, r.e1), {})[r.face_id] = r.area
    assert got == {e: fs for e, fs in edges.items() if len(fs) > 2}


def test_normalize_scale_example(spark):
    v = spark.createDataFrame([(7, 0, 0.0, 0.0, 0.0), (7, 1, 1.0, 2.0, 4.0)], "mesh_id bigint, vertex_id bigint, x double, y double, z double")
    rows = {r.vertex_id: (r.x, r.y, r.z) for r in geo.normalize_scale(v, 1.8).collect()}
    assert rows[0] == pytest.approx((0.275, 0.55, 1.1)) and rows[1] == pytest.approx((0.725, 1.45, 2.9))


def test_orient_makes_y_tallest(mesh):
    v, _ = mesh
    out = geo.orient_y_up(v)
    st = out.groupBy("mesh_id").agg(*[(F.max(a) - F.min(a)).alias(a) for a in "xyz"]).collect()
    for r in st:
        assert r.y >= r.x - 1e-12 and r.y >= r.z - 1e-12


def test_axis_extrema_ties_to_smallest_id(mesh):
    v, _ = mesh
    r = {x.mesh_id: x for x in geo.axis_extrema(v, "y").collect()}
    assert r[1].min_vertex_id == 0 and r[1].max_vertex_id == 2
    assert r[2].min_vertex_id == 0 and r[2].max_vertex_id == 2


def test_voxelize_counts_all_points(mesh):
    v, _ = mesh
    vox = geo.voxelize(v).collect()
    assert sum(r.n_points for r in vox if r.mesh_id == 1) == len(V1)
    diag = math.sqrt(2.0 ** 2 + 4.0 ** 2)
    size = diag / 120
    for r in vox:
        if r.mesh_id == 2:
            assert r.cx == pytest.approx(0.0 - size / 2 + (r.ix + 0.5) * size)


def test_sample_surface_exact_count_on_faces_and_deterministic(spark, mesh):
    v, f = mesh
    n = 4000
    pts = geo.sample_surface(v, f, n, seed=7)
    rows = pts.collect()
    again = geo.sample_surface(v.repartition(3), f.repartition(5), n, seed=7).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    by_mesh = {}
    for r in rows:
        by_mesh.setdefault(r.mesh_id, []).append(r)
    assert {m: len(x) for m, x in by_mesh.items()} == {1: n, 2: n}
    assert sorted(r.point_id for r in by_mesh[2]) == list(range(n))
    # mesh 2: triangles (0,1,2) and (0,2,3) have equal area; the x > y*0.5 half is face 0
    on_first = sum(1 for r in by_mesh[2] if r.x >= r.y * 0.5)
    share = on_first / n
    assert abs(share - 0.5) <= 5 * math.sqrt(0.25 / n) + 1 / n
    for r in by_mesh[2]:
        assert r.z == pytest.approx(2.0) and -1e-9 <= r.x <= 2 + 1e-9 and -1e-9 <= r.y <= 4 + 1e-9


def test_sampled_points_follow_the_areas_closely(spark):
    # 60 triangles side by side, the k-th of area (k + 1) / 2; every mesh has an id gap that starts a new block of ids
    v = [(1, 3 * k + c, 100.0 * k + x * (k + 1), y, 0.0) for k in range(60) for c, (x, y) in enumerate(((0, 0.0), (1, 0.0), (0, 1.0)))]
    f = [(1, k if k < 30 else k + 5000, 3 * k, 3 * k + 1, 3 * k + 2) for k in range(60)]
    v, f = spark.createDataFrame(v, "mesh_id long, vertex_id long, x double, y double, z double"), spark.createDataFrame(f, FSCHEMA)
    n, total = 5000, sum(range(1, 61))
    rows = geo.sample_surface(v, f, n, seed=3).collect()
    assert sorted(r.point_id for r in rows) == list(range(n))
    for k in range(60):
        assert abs(sum(r.x // 100 == k for r in rows) - n * (k + 1) / total) < 2
    assert len({r.x // 100 for r in rows if r.point_id < 500}) > 50


def test_running_sum_across_blocks(spark):
    rows = [(g, i, float(i % 7)) for g in (1, 2) for i in range(50)]
    df = spark.createDataFrame(rows, "g bigint, i bigint, v double")
    out = {(r["g"], r["i"]): (r["__cum_lo"], r["__cum_hi"]) for r in geo.running_sum(df, "g", "i", "v", block=8).collect()}
    for g in (1, 2):
        acc = 0.0
        for i in range(50):
            assert out[(g, i)] == (pytest.approx(acc), pytest.approx(acc + i % 7))
            acc += i % 7


def test_clip_renumbers_used_vertices(mesh):
    v, f = mesh
    out_v, out_f = geo.clip_by_plane(v, f, "y", True)
    m2 = sorted((r.vertex_id, r.old_vertex_id) for r in out_v.where("mesh_id = 2").collect())
    # centre y = 2; face (0,1,2) has centroid y = 4/3 (kept), (0,2,3) has 8/3 (dropped)
    assert m2 == [(0, 0), (1, 1), (2, 2)]
    assert [(r.v0, r.v1, r.v2) for r in out_f.where("mesh_id = 2").collect()] == [(0, 1, 2)]


def test_sample_per_mesh_bounds(spark):
    df = spark.createDataFrame([(m, i) for m in (1, 2) for i in range(10 if m == 1 else 3)], "mesh_id bigint, k bigint")
    got = geo.sample_per_mesh(df, ["k"], n=4, seed=3).groupBy("mesh_id").count().collect()
    assert {r.mesh_id: r["count"] for r in got} == {1: 4, 2: 3}


def test_mesh_values_travel_to_the_rows(spark, mesh, capsys):
    v, f = mesh
    points = v.repartition(3)
    for rows in (geo.normalize_scale(points), geo.orient_y_up(points), geo.axis_gradient(points)):
        rows.explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    fp = geo.face_points(v, f)
    assert sorted(geo.sample_surface(v, f, 50, points=fp).collect()) == sorted(geo.sample_surface(v, f, 50).collect())
    assert {r.old_vertex_id for r in geo.clip_by_plane(v, f, points=fp)[0].collect()} == {r.old_vertex_id for r in geo.clip_by_plane(v, f)[0].collect()}


def _sequential_prune(faces, p):
    remaining = {(m, fid): (a, b, c) for m, fid, a, b, c in faces}

    def edges_of(t):
        a, b, c = t
        return {tuple(sorted(x)) for x in ((a, b), (b, c), (c, a)) if x[0] != x[1]}

    while True:
        count = {}
        for (m, fid), t in remaining.items():
            for e in edges_of(t):
                count[(m, e)] = count.get((m, e), 0) + 1
        bad = [(m, fid) for (m, fid), t in remaining.items() if any(count[(m, e)] > 2 for e in edges_of(t))]
        if not bad:
            return set(remaining)
        # least area first, ties to the greatest face_id; one face per mesh per step is
        # equivalent to one face globally because meshes are independent
        m, fid = min(bad, key=lambda k: (_area(p, k[0], *remaining[k]), -k[1]))
        del remaining[(m, fid)]


def test_prune_iterative_matches_sequential(spark, mesh):
    v, f = mesh
    got = {(r.mesh_id, r.face_id) for r in geo.prune_non_manifold_iterative(v, f).collect()}
    exp = _sequential_prune(_faces(), _pos())
    assert got == exp
    one_pass = {(r.mesh_id, r.face_id) for r in geo.prune_non_manifold(v, f).collect()}
    assert one_pass <= got


def test_prune_iterative_on_a_fan(spark):
    # five faces on edge {0,1} with distinct areas, plus one face sharing edge {0,2}
    verts = [(0, 0.0, 0.0, 0.0), (1, 1.0, 0.0, 0.0)] + [(i, 0.5, float(i), float(i % 2)) for i in range(2, 7)]
    fcs = [(i - 2, 0, 1, i) for i in range(2, 7)] + [(9, 0, 2, 5)]
    v = spark.createDataFrame([(3, *t) for t in verts], "mesh_id bigint, vertex_id bigint, x double, y double, z double")
    f = spark.createDataFrame([(3, *t) for t in fcs], FSCHEMA)
    p = {(3, i): np.array([x, y, z]) for i, x, y, z in verts}
    got = {(r.mesh_id, r.face_id) for r in geo.prune_non_manifold_iterative(v, f).collect()}
    assert got == _sequential_prune([(3, *t) for t in fcs], p)


def test_pruning_a_wide_fan_takes_few_rounds(spark):
    # 300 triangles on one edge, each larger than the one before: all but the last two go.
    vertices = [(1, 0, 0.0, 0.0, 0.0), (1, 1, 1.0, 0.0, 0.0)] + [(1, k + 2, 0.0, 1.0 + k, 0.0) for k in range(300)]
    v = spark.createDataFrame(vertices, "mesh_id long, vertex_id long, x double, y double, z double")
    f = spark.createDataFrame([(1, k, 0, 1, k + 2) for k in range(300)], "mesh_id long, face_id long, v0 long, v1 long, v2 long")
    cuts = []

    def cut(df):
        cuts.append(1)
        return df.checkpoint()

    from fundscope.session import shared_dir

    shared_dir(spark)
    left = geo.prune_non_manifold_iterative(v, f, cut).collect()
    assert sorted(r.face_id for r in left) == [298, 299] and len(cuts) <= 5


def test_pruning_long_chains_takes_one_step(spark):
    # Made-up meshes of 40 random faces on eight vertices: almost every edge is over-shared and removals depend on each other.
    rng = np.random.default_rng(5)
    p = {(m, i): rng.integers(0, 4, 3).astype(float) for m in range(6) for i in range(8)}
    fcs = [(m, k, *map(int, rng.integers(0, 8, 3))) for m in range(6) for k in range(40)]
    v = spark.createDataFrame([(*k, *map(float, x)) for k, x in p.items()], "mesh_id long, vertex_id long, x double, y double, z double")
    cuts = []

    def cut(df):
        cuts.append(1)
        return df.localCheckpoint()

    left = geo.prune_non_manifold_iterative(v, spark.createDataFrame(fcs, FSCHEMA), cut).collect()
    assert {(r.mesh_id, r.face_id) for r in left} == _sequential_prune(fcs, p) and len(cuts) == 1


def test_clipping_by_any_plane(spark):
    points = [(0.0, 0.0, 0.0), (1.0, 0.0, 0.0), (0.0, 1.0, 0.0), (4.0, 4.0, 0.0), (5.0, 4.0, 0.0), (4.0, 5.0, 0.0)]
    v = spark.createDataFrame([(1, i, *p) for i, p in enumerate(points)], "mesh_id long, vertex_id long, x double, y double, z double")
    f = spark.createDataFrame([(1, 0, 0, 1, 2), (1, 1, 3, 4, 5)], "mesh_id long, face_id long, v0 long, v1 long, v2 long")
    for keep_left, want in ((True, [0, 1, 2]), (False, [3, 4, 5])):
        out, faces = geo.clip_by_plane(v, f, keep_left=keep_left, normal=(1.0, 1.0, 0.0), point=(2.0, 2.0, 0.0))
        assert sorted(r.old_vertex_id for r in out.collect()) == want and faces.count() == 1


def test_second_outputs_go_to_the_named_folder(spark, small_dir, tmp_path):
    from fundscope.plans import meshes

    middle = spark.read.parquet(f"{small_dir}/vertices.parquet").agg(F.avg("x")).first()[0]
    faces = meshes.crop_box(spark, small_dir, lo=(-1e6, -1e6, -1e6), hi=(middle, 1e6, 1e6), out_dir=str(tmp_path))
    kept = spark.read.parquet(str(tmp_path / "cropped-vertices"))
    corners = faces.selectExpr("mesh_id", "explode(array(v0, v1, v2)) vertex_id").distinct()
    assert kept.count() > 0 and corners.join(kept, ["mesh_id", "vertex_id"], "left_anti").count() == 0
    assert kept.where(F.col("x") > middle).count() == 0
    cleaned = meshes.mesh_cleanup(spark, small_dir, out_dir=str(tmp_path))
    edges = cleaned.selectExpr("mesh_id", "face_id", "inline(array(struct(v0 a, v1 b), struct(v1 a, v2 b), struct(v2 a, v0 b)))")
    edges = edges.where("a != b").select("mesh_id", "face_id", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    assert edges.groupBy("mesh_id", "a", "b").count().where("count > 2").count() == 0
    assert spark.read.parquet(str(tmp_path / "cleaned-vertices")).count() > 0

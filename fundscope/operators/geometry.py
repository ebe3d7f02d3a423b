"""Geometry operators over tables of many triangle meshes.

Tables: ``vertices(mesh_id, vertex_id, x, y, z, [r, g, b, nx, ny, nz])`` and
``faces(mesh_id, face_id, v0, v1, v2)``. Every operator is a composition of joins,
aggregates and windows keyed by ``mesh_id`` plus a finer key, so the work spreads
over the cluster even when one mesh holds a large share of all rows:

- per-mesh statistics are aggregates (partial aggregation folds a big mesh map-side)
  joined back to the rows;
- faces meet the values of their vertices in three joins, one for each corner, so a
  face stays one row and is never folded back from its corners;
- running sums and dense renumbering within a mesh are two-level: per block of ids,
  then a small window over the block totals, so no window spans a whole mesh;
- randomness comes from hashes of (seed, ids), so retries and repartitioning agree.
"""

from __future__ import annotations

from itertools import count
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.session import stored

AXES = ["x", "y", "z"]
BLOCK = 4096
MASK53 = (1 << 53) - 1


def mesh_stats(vertices: DataFrame) -> DataFrame:
    """Per mesh: bounding box, extents, centre, diagonal and vertex mean."""
    aggs = []
    for a in AXES:
        aggs += [F.min(a).alias(f"min_{a}"), F.max(a).alias(f"max_{a}"), F.avg(a).alias(f"mean_{a}")]
    s = vertices.groupBy("mesh_id").agg(*aggs)
    for a in AXES:
        s = s.withColumn(f"extent_{a}", F.col(f"max_{a}") - F.col(f"min_{a}"))
        s = s.withColumn(f"center_{a}", (F.col(f"min_{a}") + F.col(f"max_{a}")) / 2)
    return s.withColumn("diagonal", F.sqrt(sum(F.col(f"extent_{a}") * F.col(f"extent_{a}") for a in AXES)))


def with_mesh_values(rows: DataFrame, values: DataFrame) -> DataFrame:
    """``rows`` joined with a table of one row per mesh. That is stored first, so its size is known and a
    small one travels to the rows, which stay where they are."""
    return rows.join(stored(values, "mesh-values"), "mesh_id")


def geometry_stats(vertices: DataFrame, faces: DataFrame) -> DataFrame:
    """Per mesh in either table: counts, colour and normal flags, box, extents, centre, diagonal."""
    colour = F.col("r").isNotNull() & F.col("g").isNotNull() & F.col("b").isNotNull()
    normal = F.col("nx").isNotNull() & F.col("ny").isNotNull() & F.col("nz").isNotNull()
    v = vertices.groupBy("mesh_id").agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.bool_or(colour).alias("has_colors"),
        F.bool_or(normal).alias("has_normals"),
        *[F.min(a).alias(f"min_{a}") for a in AXES],
        *[F.max(a).alias(f"max_{a}") for a in AXES],
    )
    f = faces.groupBy("mesh_id").agg(F.count(F.lit(1)).alias("n_faces"))
    s = v.join(f, "mesh_id", "full")
    s = (
        s.withColumn("n_vertices", F.coalesce("n_vertices", F.lit(0)).cast("bigint"))
        .withColumn("n_faces", F.coalesce("n_faces", F.lit(0)).cast("bigint"))
        .withColumn("has_colors", F.coalesce("has_colors", F.lit(False)))
        .withColumn("has_normals", F.coalesce("has_normals", F.lit(False)))
        .withColumn("is_empty", (F.col("n_vertices") == 0) | (F.col("n_faces") == 0))
    )
    for a in AXES:
        s = s.withColumn(f"extent_{a}", F.col(f"max_{a}") - F.col(f"min_{a}"))
    for a in AXES:
        s = s.withColumn(f"center_{a}", (F.col(f"min_{a}") + F.col(f"max_{a}")) / 2)
    s = s.withColumn("diagonal", F.sqrt(sum(F.col(f"extent_{a}") * F.col(f"extent_{a}") for a in AXES)))
    cols = ["mesh_id", "n_vertices", "n_faces", "has_colors", "has_normals", "is_empty"]
    cols += [f"min_{a}" for a in AXES] + [f"max_{a}" for a in AXES] + [f"extent_{a}" for a in AXES]
    cols += [f"center_{a}" for a in AXES] + ["diagonal"]
    return s.select(*cols)


def corners(faces: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per face corner: ``mesh_id, face_id, corner (0-2), vertex_id``."""
    keep = keep or []
    arr = F.array(
        F.struct(F.lit(0).alias("corner"), F.col("v0").alias("vertex_id")),
        F.struct(F.lit(1).alias("corner"), F.col("v1").alias("vertex_id")),
        F.struct(F.lit(2).alias("corner"), F.col("v2").alias("vertex_id")),
    )
    return faces.select("mesh_id", "face_id", *keep, F.inline(arr))


def at_corners(faces: DataFrame, table: DataFrame, values: list[str]) -> DataFrame:
    """Each face once, with ``values`` of its three vertices as ``<value>0`` to
    ``<value>2`` (NULL where ``table`` lacks the vertex)."""
    once = table.groupBy("mesh_id", "vertex_id").agg(*[F.max(c).alias(c) for c in values])
    out = faces.select("mesh_id", "face_id", "v0", "v1", "v2").repartition("mesh_id", "v0").dropDuplicates()
    for i in range(3):
        corner = once.select("mesh_id", F.col("vertex_id").alias(f"v{i}"), *[F.col(c).alias(f"{c}{i}") for c in values])
        out = out.join(corner, ["mesh_id", f"v{i}"], "left")
    return out


def face_points(vertices: DataFrame, faces: DataFrame) -> DataFrame:
    """Faces with the coordinates of their corners (``x0..z2``; NULL for a missing vertex)."""
    complete = F.col("x0").isNotNull() & F.col("x1").isNotNull() & F.col("x2").isNotNull()
    return at_corners(faces, vertices, AXES).withColumn("complete", complete)


def face_cross(prefix: str = "") -> tuple[Column, Column, Column]:
    """Cross product (p1 - p0) x (p2 - p0) of a face_points row."""
    ax, ay, az = (F.col(f"{a}1") - F.col(f"{a}0") for a in AXES)
    bx, by, bz = (F.col(f"{a}2") - F.col(f"{a}0") for a in AXES)
    return ay * bz - az * by, az * bx - ax * bz, ax * by - ay * bx


def with_area(fp: DataFrame) -> DataFrame:
    """Face area = half the length of the cross product; 0 when a vertex is missing."""
    cx, cy, cz = face_cross()
    area = 0.5 * F.sqrt(cx * cx + cy * cy + cz * cz)
    return fp.withColumn("area", F.when(F.col("complete"), area).otherwise(F.lit(0.0)))


def weld_map(vertices: DataFrame) -> DataFrame:
    """``(mesh_id, vertex_id) -> survivor`` for the vertices that are merged into another:
    the survivor is the smallest id among vertices with equal coordinates (compared as
    numbers, so -0.0 = 0.0; NaN never equal)."""
    v = vertices.select("mesh_id", "vertex_id", *[(F.col(a) + F.lit(0.0)).alias(a) for a in AXES])
    v = v.where(~(F.isnan("x") | F.isnan("y") | F.isnan("z")))
    groups = v.groupBy("mesh_id", *AXES).agg(F.min("vertex_id").alias("survivor"), F.max("vertex_id").alias("last"))
    shared = groups.where(F.col("survivor") < F.col("last")).drop("last")
    return v.join(shared, ["mesh_id", *AXES]).where(F.col("vertex_id") > F.col("survivor")).select("mesh_id", "vertex_id", "survivor")


def remap_faces(faces: DataFrame, mapping: DataFrame, src: str = "vertex_id", dst: str = "survivor") -> DataFrame:
    """Faces with each corner index replaced through ``mapping``; unknown indexes kept."""
    m = mapping.select("mesh_id", F.col(src).alias("vertex_id"), F.col(dst).alias("__new"))
    found = at_corners(faces, m, ["__new"])
    return found.groupBy("mesh_id", "face_id").agg(*[F.max(F.coalesce(f"__new{i}", f"v{i}")).alias(f"v{i}") for i in range(3)])


def weld_vertices(vertices: DataFrame, faces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge vertices with identical coordinates per mesh: (surviving vertices, remapped faces)."""
    m = stored(weld_map(vertices), "merged-vertices")
    placed = F.isnan("x") | F.isnan("y") | F.isnan("z") | (F.col("x") + F.col("y") + F.col("z")).isNotNull()
    known = vertices.where(placed & F.col("mesh_id").isNotNull() & F.col("vertex_id").isNotNull())
    return known.join(m, ["mesh_id", "vertex_id"], "left_anti"), remap_faces(faces, m)


def dedup_faces(faces: DataFrame) -> DataFrame:
    """Drop faces that are cyclic rotations of another face of the same mesh (same
    winding); the smallest face_id of each group stays with its own vertex order."""
    turns = [F.array("v0", "v1", "v2"), F.array("v1", "v2", "v0"), F.array("v2", "v0", "v1")]
    f = faces.withColumn("__c", F.least(*turns))
    f = f.withColumn("turn", F.when(F.col("__c") == turns[0], 0).when(F.col("__c") == turns[1], 1).otherwise(2))
    f = f.select("mesh_id", "face_id", "turn", *[F.col("__c")[i].alias(f"c{i}") for i in range(3)])
    keep = f.groupBy("mesh_id", "c0", "c1", "c2").agg(F.min("face_id").alias("face_id"), F.min_by("turn", "face_id").alias("turn"))
    own = [F.when(F.col("turn") == 0, F.col(f"c{i}")).when(F.col("turn") == 1, F.col(f"c{(i + 2) % 3}")).when(F.col("turn") == 2, F.col(f"c{(i + 1) % 3}")) for i in range(3)]
    return keep.select("mesh_id", "face_id", *[c.alias(f"v{i}") for i, c in enumerate(own)])


def _edges(faces: DataFrame, keep: list[str]) -> DataFrame:
    """``(mesh_id, e0, e1)`` and the columns ``keep`` for each side of every face whose ends differ."""
    sides = F.array(*[F.struct(F.least(a, b).alias("e0"), F.greatest(a, b).alias("e1")) for a, b in (("v0", "v1"), ("v1", "v2"), ("v2", "v0"))])
    known = F.array(*[F.col(a) != F.col(b) for a, b in (("v0", "v1"), ("v1", "v2"), ("v2", "v0"))])
    sides = F.filter(F.arrays_zip(sides.alias("s"), known.alias("k")), lambda p: p["k"])
    return faces.select("mesh_id", *keep, F.explode(sides).alias("p")).select("mesh_id", "p.s.e0", "p.s.e1", *keep)


def shared_edges(vertices: DataFrame, faces: DataFrame) -> DataFrame:
    """``(mesh_id, e0, e1, face_id, area)``: every face on each edge that more than two faces use.

    Edges are counted by their ends alone. Only the faces on over-shared ones, few in
    most meshes, meet the coordinates and get an area.
    """
    ends, corner_ids = ["mesh_id", "e0", "e1"], ["face_id", "v0", "v1", "v2"]
    wide = stored(_edges(faces, []).groupBy(*ends).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 2).select(*ends), "shared-edges")
    on_wide = _edges(faces, corner_ids).join(wide, ends, "left_semi").select("mesh_id", *corner_ids)
    areas = with_area(face_points(vertices, on_wide))
    return _edges(areas, ["face_id", "area"]).join(wide, ends, "left_semi").dropDuplicates([*ends, "face_id"])


def _excess_faces(vertices: DataFrame, faces: DataFrame) -> DataFrame:
    """``(mesh_id, face_id)`` of every face that two larger ones outrank on one of its edges (by area, then
    the smaller face_id). Each edge's faces are ranked in a window keyed by the edge, a bounded group."""
    w = Window.partitionBy("mesh_id", "e0", "e1").orderBy(F.col("area").desc(), F.col("face_id").asc())
    ranked = shared_edges(vertices, faces).withColumn("rk", F.row_number().over(w))
    return ranked.where(F.col("rk") >= 3).select("mesh_id", "face_id").distinct()


def prune_non_manifold(vertices: DataFrame, faces: DataFrame) -> DataFrame:
    """Leave at most two faces per edge in one pass: on every edge with more than two
    faces, faces ranked third or later by area (descending, then face_id) are dropped."""
    return faces.join(stored(_excess_faces(vertices, faces), "excess-faces"), ["mesh_id", "face_id"], "left_anti")


def vertex_normals(vertices: DataFrame, faces: DataFrame) -> DataFrame:
    """Unit vertex normals from the area-weighted sum of adjacent face normals; one
    row per vertex whose sum is non-zero."""
    fp = face_points(vertices, faces).where(F.col("complete"))
    cx, cy, cz = face_cross()
    fn = fp.select("mesh_id", "face_id", "v0", "v1", "v2", cx.alias("fx"), cy.alias("fy"), cz.alias("fz"))
    c = corners(fn, ["fx", "fy", "fz"])
    s = c.groupBy("mesh_id", "vertex_id").agg(F.sum("fx").alias("sx"), F.sum("fy").alias("sy"), F.sum("fz").alias("sz"))
    n = F.sqrt(F.col("sx") ** 2 + F.col("sy") ** 2 + F.col("sz") ** 2)
    return s.where(n > 0).select(
        "mesh_id", "vertex_id", (F.col("sx") / n).alias("nx"), (F.col("sy") / n).alias("ny"), (F.col("sz") / n).alias("nz")
    )


def normalize_scale(vertices: DataFrame, target: float = 1.8) -> DataFrame:
    """Scale each mesh about its box centre so its largest extent equals ``target``;
    meshes whose largest extent is at most 0.001 are unchanged."""
    st = mesh_stats(vertices).withColumn("E", F.greatest(*[F.col(f"extent_{a}") for a in AXES]))
    st = st.select("mesh_id", "E", *[f"center_{a}" for a in AXES])
    j = with_mesh_values(vertices, st)
    f = F.lit(target) / F.col("E")
    out = [
        F.when(F.col("E") <= 0.001, F.col(a)).otherwise(F.col(f"center_{a}") + (F.col(a) - F.col(f"center_{a}")) * f).alias(a)
        for a in AXES
    ]
    rest = [c for c in vertices.columns if c not in ("mesh_id", "vertex_id", *AXES)]
    return j.select("mesh_id", "vertex_id", *out, *rest)


def orient_y_up(vertices: DataFrame, invert: bool = False) -> DataFrame:
    """Quarter-turn each mesh about its vertex mean so its tallest axis becomes Y
    (ties to X, then Y)."""
    st = mesh_stats(vertices)
    ex, ey, ez = (F.col(f"extent_{a}") for a in AXES)
    tall = F.when((ex >= ey) & (ex >= ez), "x").when(ey >= ez, "y").otherwise("z")
    st = st.select("mesh_id", tall.alias("tall"), *[f"mean_{a}" for a in AXES])
    j = with_mesh_values(vertices, st)
    dx, dy, dz = (F.col(a) - F.col(f"mean_{a}") for a in AXES)
    mx, my, mz = (F.col(f"mean_{a}") for a in AXES)
    if invert:
        zx, zy, zz = dx, dz, -dy
    else:
        zx, zy, zz = dx, -dz, dy
    t = F.col("tall")
    x = F.when(t == "z", mx + zx).when(t == "x", mx - dy).otherwise(F.col("x"))
    y = F.when(t == "z", my + zy).when(t == "x", my + dx).otherwise(F.col("y"))
    z = F.when(t == "z", mz + zz).when(t == "x", mz + dz).otherwise(F.col("z"))
    rest = [c for c in vertices.columns if c not in ("mesh_id", "vertex_id", *AXES)]
    return j.select("mesh_id", "vertex_id", x.alias("x"), y.alias("y"), z.alias("z"), *rest)


def axis_gradient(vertices: DataFrame, axis: str = "y") -> DataFrame:
    """Colour by height along an axis: t = (v - lo) / (hi - lo) (0 when the range is
    below 1e-6); r = t, g = 0, b = 1 - t."""
    st = vertices.groupBy("mesh_id").agg(F.min(axis).alias("lo"), F.max(axis).alias("hi"))
    j = with_mesh_values(vertices, st)
    rng = F.col("hi") - F.col("lo")
    t = F.when(rng < 1e-6, F.lit(0.0)).otherwise((F.col(axis) - F.col("lo")) / rng)
    return j.select("mesh_id", "vertex_id", t.alias("r"), F.lit(0.0).alias("g"), (1.0 - t).alias("b"))


def axis_extrema(vertices: DataFrame, axis: str = "y") -> DataFrame:
    """Lowest and highest vertex of every mesh along an axis; ties to the smallest id."""
    pos = F.struct("vertex_id", "x", "y", "z")
    lo = F.min_by(pos, F.struct(F.col(axis), F.col("vertex_id")))
    hi = F.min_by(pos, F.struct(-F.col(axis), F.col("vertex_id")))
    a = vertices.groupBy("mesh_id").agg(lo.alias("lo"), hi.alias("hi"))
    return a.select(
        "mesh_id",
        F.col("lo.vertex_id").alias("min_vertex_id"), F.col("lo.x").alias("min_x"), F.col("lo.y").alias("min_y"), F.col("lo.z").alias("min_z"),
        F.col("hi.vertex_id").alias("max_vertex_id"), F.col("hi.x").alias("max_x"), F.col("hi.y").alias("max_y"), F.col("hi.z").alias("max_z"),
    )


def crop_box(vertices: DataFrame, faces: DataFrame, lo=(-1.0, -1.0, -1.0), hi=(1.0, 1.0, 1.0), scale: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Vertices inside an axis-aligned box (enlarged about its centre by ``scale``,
    bounds included) and the faces whose three corners are all kept vertices."""
    cond = F.lit(True)
    for a, l, h in zip(AXES, lo, hi):
        c, half = (l + h) / 2.0, (h - l) / 2.0 * scale
        cond = cond & F.col(a).between(c - half, c + half)
    kept_v = vertices.where(cond)
    c = corners(faces)
    kc = c.join(kept_v.select("mesh_id", "vertex_id"), ["mesh_id", "vertex_id"], "left_semi")
    full = kc.groupBy("mesh_id", "face_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 3)
    return kept_v, faces.join(full.select("mesh_id", "face_id"), ["mesh_id", "face_id"], "left_semi")


def voxelize(points: DataFrame, size: float | None = None) -> DataFrame:
    """Occupied voxel cells per mesh with point counts and cell centres.

    Default cell size per mesh is its bounding-box diagonal / 120 (1 for a zero
    diagonal); the grid origin is the least coordinate per axis less half a cell.
    """
    st = mesh_stats(points)
    sz = F.lit(float(size)) if size is not None else F.when(F.col("diagonal") > 0, F.col("diagonal") / 120.0).otherwise(F.lit(1.0))
    st = st.select("mesh_id", sz.alias("size"), *[(F.col(f"min_{a}") - sz / 2).alias(f"o{a}") for a in AXES])
    st = stored(st, "grids")
    idx = [F.floor((F.col(a) - F.col(f"o{a}")) / F.col("size")).cast("int").alias(f"i{a}") for a in AXES]
    cells = points.join(st, "mesh_id").select("mesh_id", *idx).groupBy("mesh_id", "ix", "iy", "iz").agg(F.count(F.lit(1)).alias("n_points"))
    return cells.join(st, "mesh_id").select(
        "mesh_id", "ix", "iy", "iz", "n_points",
        *[(F.col(f"o{a}") + (F.col(f"i{a}") + 0.5) * F.col("size")).alias(f"c{a}") for a in AXES],
    )


def _uniform(seed: int, *cols: Column | str, salt: int = 0) -> Column:
    """A uniform number in [0, 1) from a hash of the seed, the ids and a salt."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return (h.bitwiseAND(F.lit(MASK53))).cast("double") / float(1 << 53)


def sample_per_mesh(df: DataFrame, keys: list[str], n: int = 3000, seed: int = 0, ranges: int = 4096) -> DataFrame:
    """At most ``n`` rows per mesh, without replacement: the rows with the smallest seeded hash keys.

    Rows are counted per mesh and hash range first. All ranges below the one where the n-th row falls
    are kept whole, and only that range is ranked, so no task sorts a whole mesh.
    """
    rows = df.withColumn("__u", _uniform(seed, "mesh_id", *keys))
    rows = rows.withColumn("__range", F.floor(F.col("__u") * ranges).cast("int"))
    counts = rows.groupBy("mesh_id", "__range").agg(F.count(F.lit(1)).alias("__n"))
    upto = F.sum("__n").over(Window.partitionBy("mesh_id").orderBy("__range"))
    counts = counts.select("mesh_id", "__range", (F.lit(n) - upto + F.col("__n")).alias("__left")).where(F.col("__left") > 0)
    last = counts.groupBy("mesh_id").agg(F.max("__range").alias("__last"), F.min("__left").alias("__left"))
    rows = with_mesh_values(rows, last)
    w = Window.partitionBy("mesh_id", "__range").orderBy("__u", *keys)
    split = rows.where(F.col("__range") == F.col("__last")).withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= F.col("__left"))
    return rows.where(F.col("__range") < F.col("__last")).select(df.columns).union(split.select(df.columns))


def running_sum(df: DataFrame, group: str, order: str, value: str, block: int = BLOCK) -> DataFrame:
    """Adds ``__cum_lo``/``__cum_hi``: the running total of ``value`` before and after
    each row within ``group``, ordered by the integer ``order`` column, and ``__total``,
    the group's total. Each row starts exactly where the one before it ends.

    Two levels: a window inside blocks of ``block`` consecutive ids and a window
    over the (small) table of block totals, so no task holds a whole group.
    """
    d = df.withColumn("__blk", F.floor(F.col(order) / block).cast("long"))
    wi = Window.partitionBy(group, "__blk").orderBy(order)
    d = d.withColumn("__in", F.sum(value).over(wi.rowsBetween(Window.unboundedPreceding, 0)))
    d = d.withColumn("__before", F.coalesce(F.lag("__in").over(wi), F.lit(0.0)))
    # Block totals are taken from the ordered in-block sums, so every float total
    # is summed in id order and the result does not depend on the partitioning.
    tot = d.groupBy(group, "__blk").agg(F.max_by("__in", order).alias("__bsum"))
    wb = Window.partitionBy(group).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    tot = tot.withColumn("__boff", F.coalesce(F.sum("__bsum").over(wb), F.lit(0.0)))
    tot = tot.withColumn("__total", F.max_by(F.col("__boff") + F.col("__bsum"), "__blk").over(Window.partitionBy(group)))
    d = d.join(tot.drop("__bsum"), [group, "__blk"])
    d = d.withColumn("__cum_hi", F.col("__boff") + F.col("__in")).withColumn("__cum_lo", F.col("__boff") + F.col("__before"))
    return d.drop("__blk", "__boff", "__in", "__before")


def dense_renumber(df: DataFrame, group: str, order: str, out: str, block: int = BLOCK) -> DataFrame:
    """Adds ``out`` = 0-based position of each row within ``group`` by ``order``
    (unique per group), computed in two levels like ``running_sum``."""
    d = df.withColumn("__one", F.lit(1.0))
    d = running_sum(d, group, order, "__one", block)
    return d.withColumn(out, F.col("__cum_lo").cast("long")).drop("__one", "__cum_lo", "__cum_hi", "__total")


def sample_surface(vertices: DataFrame, faces: DataFrame, n: int = 50000, seed: int = 0, points: DataFrame | None = None) -> DataFrame:
    """Exactly ``n`` area-weighted uniform points on every mesh of positive area.

    The faces of a mesh, laid end to end by area, are cut into n equal stretches, and
    each stretch gets one point at a seeded random place. So every face makes its own
    points, none has to be looked up, and any part of the surface gets its share of
    them more evenly than from independent draws. Point ids stride over the
    stretches, so that a few successive ids already spread over the mesh. Barycentric
    weights come from two more hashes. ``points`` are the ``face_points`` of the two
    tables, if they are known already.
    """
    fa = with_area(face_points(vertices, faces) if points is None else points).where(F.col("area") > 0)
    fa = stored(fa.select("mesh_id", "face_id", "area", *[f"{a}{i}" for i in range(3) for a in AXES]), "face-areas")
    fa = running_sum(fa, "mesh_id", "face_id", "area")
    start, end = (
        F.when(F.col(c) < F.col("__total"), F.col(c) * float(n) / F.col("__total")).otherwise(float(n)) for c in ("__cum_lo", "__cum_hi")
    )
    fa = fa.withColumn("start", start).withColumn("end", end)
    first, last = F.floor("start"), F.floor("end")
    reached = F.when(F.least(last, F.lit(n - 1)) >= first, F.sequence(first, F.least(last, F.lit(n - 1))))
    pts = fa.withColumn("stretch", F.explode(reached)).withColumn("place", _uniform(seed, "mesh_id", "stretch", salt=1))
    # Stretch and place are compared one after the other, since their sum would be rounded.
    pts = pts.where((F.col("stretch") > first) | (F.col("place") >= F.col("start") - first))
    pts = pts.where((F.col("stretch") < last) | (F.col("place") < F.col("end") - last))
    stride = next(k for k in count(max(1, round(0.618 * n))) if gcd(k, n) == 1)
    pts = pts.withColumn("point_id", F.col("stretch") * F.lit(stride).cast("long") % F.lit(n))
    r1 = F.sqrt(_uniform(seed, "mesh_id", "point_id", salt=2))
    r2 = _uniform(seed, "mesh_id", "point_id", salt=3)
    w0, w1, w2 = 1.0 - r1, r1 * (1.0 - r2), r1 * r2
    return pts.select(
        "mesh_id", "point_id",
        *[(w0 * F.col(f"{a}0") + w1 * F.col(f"{a}1") + w2 * F.col(f"{a}2")).alias(a) for a in AXES],
    )


def clip_by_plane(
    vertices: DataFrame,
    faces: DataFrame,
    axis: str = "y",
    keep_left: bool = True,
    normal: tuple[float, float, float] | None = None,
    point: tuple[float, float, float] | None = None,
    points: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Cut each mesh by a plane: through ``point`` (its vertex box centre if None) with
    ``normal`` (the unit vector of ``axis`` if None).

    A face is kept when the signed distance of its centroid is <= 0 (>= 0 when
    ``keep_left`` is false); faces naming a missing vertex drop. Used vertices are
    renumbered 0..k-1 in old-id order. A mesh with nothing kept is returned
    unchanged. Returns (vertices with ``old_vertex_id`` and normals of the result,
    faces with new vertex ids).

    Faces meet the vertex coordinates once: one stored table has each face's side
    and its normal, and since renumbering moves no vertex, the result's vertex
    normals are summed per old id and carried over. ``points`` are the ``face_points``
    of the two tables, if they are known already.
    """
    weights = normal or tuple(float(a == axis) for a in AXES)
    centre = [((F.min(a) + F.max(a)) / 2 if point is None else F.lit(float(point[i]))).alias(f"c{a}") for i, a in enumerate(AXES)]
    cx, cy, cz = face_cross()
    fp = face_points(vertices, faces) if points is None else points
    fp = with_mesh_values(fp.where(F.col("complete")), vertices.groupBy("mesh_id").agg(*centre))
    away = [((F.col(f"{a}0") + F.col(f"{a}1") + F.col(f"{a}2")) / 3.0 - F.col(f"c{a}")) * w for a, w in zip(AXES, weights) if w]
    d = sum(away[1:], away[0])
    fp = stored(fp.select("mesh_id", "face_id", "v0", "v1", "v2", cx.alias("fx"), cy.alias("fy"), cz.alias("fz"),
                          (d <= 0 if keep_left else d >= 0).alias("keep")), "face-sides")
    kept = fp.where(F.col("keep"))
    clipped_meshes = stored(kept.select("mesh_id").distinct(), "clipped-meshes")
    # Normal sums per old vertex id over the result's faces: kept faces of clipped
    # meshes, every complete face of meshes passed through unchanged.
    result_faces = kept.unionByName(fp.join(clipped_meshes, "mesh_id", "left_anti"))
    sums = corners(result_faces, ["fx", "fy", "fz"]).groupBy("mesh_id", "vertex_id").agg(
        F.sum("fx").alias("sx"), F.sum("fy").alias("sy"), F.sum("fz").alias("sz")
    )
    n = F.sqrt(F.col("sx") ** 2 + F.col("sy") ** 2 + F.col("sz") ** 2)
    normals = sums.where(n > 0).select(
        "mesh_id", F.col("vertex_id").alias("old_vertex_id"),
        (F.col("sx") / n).alias("nx"), (F.col("sy") / n).alias("ny"), (F.col("sz") / n).alias("nz"),
    )
    kept = kept.select("mesh_id", "face_id", "v0", "v1", "v2")
    used = corners(kept).select("mesh_id", "vertex_id").distinct()
    used = stored(dense_renumber(used, "mesh_id", "vertex_id", "new_id"), "used-vertices")
    new_faces = remap_faces(kept, used, "vertex_id", "new_id")
    attrs = [c for c in ("r", "g", "b") if c in vertices.columns]
    nv = used.join(vertices, ["mesh_id", "vertex_id"]).select(
        "mesh_id", F.col("new_id").alias("vertex_id"), F.col("vertex_id").alias("old_vertex_id"), *AXES, *attrs
    )
    # Meshes where nothing survives are passed through unchanged.
    same_v = vertices.join(clipped_meshes, "mesh_id", "left_anti").select(
        "mesh_id", "vertex_id", F.col("vertex_id").alias("old_vertex_id"), *AXES, *attrs
    )
    same_f = faces.join(clipped_meshes, "mesh_id", "left_anti").select("mesh_id", "face_id", "v0", "v1", "v2")
    out_v = nv.unionByName(same_v).join(normals, ["mesh_id", "old_vertex_id"], "left")
    return out_v, new_faces.unionByName(same_f)


def prune_non_manifold_iterative(vertices: DataFrame, faces: DataFrame, checkpoint=None) -> DataFrame:
    """Remove faces one at a time, least area first (ties to the greatest face_id),
    while some edge has more than two remaining faces; the result equals that
    sequential repair exactly.

    No step has to wait for another. Edges only lose faces, so faces go in ascending order, and when
    a face's turn comes, only smaller ones are gone. If two or more larger faces share an edge with it,
    that edge still has more than two faces, and it goes. Once all such faces are gone, every edge has two
    faces at most, and the others stay. ``checkpoint`` cuts the removed faces from the lineage
    (by default they are stored in the shared folder).
    """
    removed = _excess_faces(vertices, faces)
    removed = checkpoint(removed) if checkpoint else stored(removed, "removed-faces")
    return faces.join(removed, ["mesh_id", "face_id"], "left_anti")

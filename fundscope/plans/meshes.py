"""Mesh jobs over the ``vertices`` and ``faces`` tables of a data folder.

Jobs that produce a second table (welded vertices, kept vertices, clipped faces,
cleaned vertices) write it as Parquet to a folder of its name under ``out_dir`` and
return the main result. Without ``out_dir`` it goes to a fresh folder in the shared
work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators import geometry as geo
from fundscope.session import new_work_dir, stored
from fundscope.sources.tables import Tables


def _vf(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, data_dir)
    return t.vertices, t.faces


def _write(spark: SparkSession, name: str, df: DataFrame, out_dir: str | None) -> str:
    path = f"{out_dir.rstrip('/')}/{name}" if out_dir else new_work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def geometry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mesh: counts, colour and normal flags, bounding box, extents, centre and diagonal."""
    v, f = _vf(spark, data_dir)
    return geo.geometry_stats(v, f)


def weld_vertices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Faces remapped to the surviving vertex of each group of identical coordinates;
    the surviving vertices are written alongside."""
    v, f = _vf(spark, data_dir)
    survivors, faces = geo.weld_vertices(v, f)
    _write(spark, "welded-vertices", survivors, out_dir)
    return faces


def dedup_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faces without cyclic repeats of the same winding."""
    return geo.dedup_faces(Tables(spark, data_dir).faces)


def prune_non_manifold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faces left after dropping the smallest faces of every over-shared edge, in one pass."""
    v, f = _vf(spark, data_dir)
    return geo.prune_non_manifold(v, f)


def prune_non_manifold_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faces left after removing the smallest offending face one at a time until no
    edge has more than two faces."""
    v, f = _vf(spark, data_dir)
    return geo.prune_non_manifold_iterative(v, f)


def vertex_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit vertex normals from the area-weighted sum of adjacent face normals."""
    v, f = _vf(spark, data_dir)
    return geo.vertex_normals(v, f)


def normalize_scale(spark: SparkSession, data_dir: str, target: float = 1.8) -> DataFrame:
    """Every mesh scaled about its box centre so its largest extent equals ``target``."""
    return geo.normalize_scale(Tables(spark, data_dir).vertices, target).select("mesh_id", "vertex_id", "x", "y", "z")


def orient_y_up(spark: SparkSession, data_dir: str, invert: bool = False) -> DataFrame:
    """Every mesh quarter-turned so its tallest axis is Y."""
    return geo.orient_y_up(Tables(spark, data_dir).vertices, invert).select("mesh_id", "vertex_id", "x", "y", "z")


def sample_surface(spark: SparkSession, data_dir: str, n: int = 50000, seed: int = 0) -> DataFrame:
    """Exactly n area-weighted uniform points on every mesh surface of positive area."""
    v, f = _vf(spark, data_dir)
    return geo.sample_surface(v, f, n, seed)


def crop_box(
    spark: SparkSession, data_dir: str, lo=(-1.0, -1.0, -1.0), hi=(1.0, 1.0, 1.0), scale: float = 1.0, out_dir: str | None = None
) -> DataFrame:
    """Faces lying wholly inside an axis-aligned box; the kept vertices are written alongside."""
    v, f = _vf(spark, data_dir)
    kept_v, kept_f = geo.crop_box(v, f, lo, hi, scale)
    _write(spark, "cropped-vertices", kept_v, out_dir)
    return kept_f


def voxelize(spark: SparkSession, data_dir: str, size: float | None = None) -> DataFrame:
    """Occupied voxel cells of each mesh's vertices, with counts and cell centres."""
    return geo.voxelize(Tables(spark, data_dir).vertices, size)


def sample_voxels(spark: SparkSession, data_dir: str, n: int = 3000, seed: int = 0) -> DataFrame:
    """At most n voxel cells per mesh, drawn without replacement with a seed."""
    vox = geo.voxelize(Tables(spark, data_dir).vertices)
    return geo.sample_per_mesh(vox, ["ix", "iy", "iz"], n, seed)


def clip_by_plane(
    spark: SparkSession, data_dir: str, axis: str = "y", keep_left: bool = True, normal=None, point=None, out_dir: str | None = None
) -> DataFrame:
    """Vertices of every mesh cut by a plane (by default across ``axis`` at its box centre),
    renumbered, with recomputed normals; the clipped faces are written alongside."""
    v, f = _vf(spark, data_dir)
    out_v, out_f = geo.clip_by_plane(v, f, axis, keep_left, normal, point)
    _write(spark, "clipped-faces", out_f, out_dir)
    cols = ["mesh_id", "vertex_id", "old_vertex_id", "x", "y", "z", "r", "g", "b", "nx", "ny", "nz"]
    return out_v.select(*cols)


def axis_gradient(spark: SparkSession, data_dir: str, axis: str = "y") -> DataFrame:
    """Every vertex coloured by its height along an axis, blue at the bottom, red at the top."""
    return geo.axis_gradient(Tables(spark, data_dir).vertices, axis)


def axis_extrema(spark: SparkSession, data_dir: str, axis: str = "y") -> DataFrame:
    """Lowest and highest vertex of every mesh along an axis."""
    return geo.axis_extrema(Tables(spark, data_dir).vertices, axis)


def cleanup(vertices: DataFrame, faces: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Weld, drop duplicate faces, prune non-manifold edges and recompute normals, in
    that order. Meshes lacking vertices or faces are skipped. Returns (cleaned
    vertices with normals, cleaned faces, skipped mesh ids)."""
    present = stored(vertices.select("mesh_id").distinct().join(faces.select("mesh_id").distinct(), "mesh_id"), "whole-meshes")
    v = vertices.join(present, "mesh_id", "left_semi")
    f = faces.join(present, "mesh_id", "left_semi")
    skipped = vertices.select("mesh_id").unionByName(faces.select("mesh_id")).distinct().join(present, "mesh_id", "left_anti")
    wv, wf = geo.weld_vertices(v, f)
    wv, df = stored(wv, "welded-vertices"), stored(geo.dedup_faces(wf), "single-faces")
    pf = stored(geo.prune_non_manifold(wv, df), "pruned-faces")
    normals = geo.vertex_normals(wv, pf)
    base = [c for c in wv.columns if c not in ("nx", "ny", "nz")]
    return wv.select(*base).join(normals, ["mesh_id", "vertex_id"], "left"), pf, skipped


def mesh_cleanup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned faces of every mesh; cleaned vertices with normals and the list of
    skipped empty meshes are written alongside."""
    v, f = _vf(spark, data_dir)
    cv, cf, skipped = cleanup(v, f)
    _write(spark, "cleaned-vertices", cv, out_dir)
    _write(spark, "skipped-meshes", skipped, out_dir)
    return cf.select("mesh_id", "face_id", "v0", "v1", "v2")


def mesh_prepare(
    spark: SparkSession,
    data_dir: str,
    n_points: int = 50000,
    n_voxels: int = 3000,
    seed: int = 0,
    axis: str = "y",
    out_dir: str | None = None,
) -> DataFrame:
    """The whole preparation of every mesh: clean, scale to 1.8, orient Y up, sample
    surface points, voxelise them and draw display voxels, clip at the box centre
    and colour by height. Points and display voxels are written alongside; the
    result is the prepared vertices with colours and normals."""
    v, f = _vf(spark, data_dir)
    cv, cf, _ = cleanup(v, f)
    sv = stored(geo.orient_y_up(geo.normalize_scale(stored(cv, "cleaned-vertices"))), "turned-vertices")
    fp = stored(geo.face_points(sv, cf), "face-points")
    pts = spark.read.parquet(_write(spark, "prepared-points", geo.sample_surface(sv, cf, n_points, seed, fp), out_dir))
    vox = stored(geo.voxelize(pts), "all-voxels")
    _write(spark, "prepared-voxels", geo.sample_per_mesh(vox, ["ix", "iy", "iz"], n_voxels, seed), out_dir)
    clipped_v, _ = geo.clip_by_plane(sv.drop("nx", "ny", "nz"), cf, axis, True, points=fp)
    clipped_v = stored(clipped_v, "clipped-vertices")
    colours = geo.axis_gradient(clipped_v, axis)
    out = clipped_v.drop("r", "g", "b").join(colours, ["mesh_id", "vertex_id"])
    return out.select("mesh_id", "vertex_id", "old_vertex_id", "x", "y", "z", "r", "g", "b", "nx", "ny", "nz")


# ---------------------------------------------------------------- result SQL (DuckDB)

GEOMETRY_STATS_SQL = """
WITH v AS (
  SELECT mesh_id, count(*) AS n_vertices,
         bool_or(r IS NOT NULL AND g IS NOT NULL AND b IS NOT NULL) AS has_colors,
         bool_or(nx IS NOT NULL AND ny IS NOT NULL AND nz IS NOT NULL) AS has_normals,
         min(x) AS min_x, min(y) AS min_y, min(z) AS min_z, max(x) AS max_x, max(y) AS max_y, max(z) AS max_z
  FROM vertices GROUP BY 1
),
f AS (SELECT mesh_id, count(*) AS n_faces FROM faces GROUP BY 1),
j AS (SELECT coalesce(v.mesh_id, f.mesh_id) AS mesh_id, coalesce(n_vertices, 0) AS n_vertices,
             coalesce(n_faces, 0) AS n_faces, coalesce(has_colors, false) AS has_colors,
             coalesce(has_normals, false) AS has_normals, min_x, min_y, min_z, max_x, max_y, max_z
      FROM v FULL JOIN f ON v.mesh_id = f.mesh_id)
SELECT mesh_id, n_vertices, n_faces, has_colors, has_normals, n_vertices = 0 OR n_faces = 0 AS is_empty,
       min_x, min_y, min_z, max_x, max_y, max_z,
       max_x - min_x AS extent_x, max_y - min_y AS extent_y, max_z - min_z AS extent_z,
       (min_x + max_x) / 2 AS center_x, (min_y + max_y) / 2 AS center_y, (min_z + max_z) / 2 AS center_z,
       sqrt((max_x - min_x) ^ 2 + (max_y - min_y) ^ 2 + (max_z - min_z) ^ 2) AS diagonal
FROM j
"""

AXIS_EXTREMA_SQL = """
SELECT mesh_id,
       arg_min(vertex_id, (y, vertex_id)) AS min_vertex_id, arg_min(x, (y, vertex_id)) AS min_x,
       arg_min(y, (y, vertex_id)) AS min_y, arg_min(z, (y, vertex_id)) AS min_z,
       arg_min(vertex_id, (-y, vertex_id)) AS max_vertex_id, arg_min(x, (-y, vertex_id)) AS max_x,
       arg_min(y, (-y, vertex_id)) AS max_y, arg_min(z, (-y, vertex_id)) AS max_z
FROM vertices GROUP BY mesh_id
"""

AXIS_GRADIENT_SQL = """
WITH s AS (SELECT mesh_id, min(y) AS lo, max(y) AS hi FROM vertices GROUP BY 1),
t AS (SELECT v.mesh_id, v.vertex_id, CASE WHEN s.hi - s.lo < 1e-6 THEN 0.0 ELSE (v.y - s.lo) / (s.hi - s.lo) END AS t
      FROM vertices v JOIN s USING (mesh_id))
SELECT mesh_id, vertex_id, t AS r, CAST(0 AS DOUBLE) AS g, 1.0 - t AS b FROM t
"""

NORMALIZE_SCALE_SQL = """
WITH s AS (SELECT mesh_id, (min(x) + max(x)) / 2 AS cx, (min(y) + max(y)) / 2 AS cy, (min(z) + max(z)) / 2 AS cz,
                  greatest(max(x) - min(x), max(y) - min(y), max(z) - min(z)) AS e FROM vertices GROUP BY 1)
SELECT v.mesh_id, v.vertex_id,
       CASE WHEN e <= 0.001 THEN x ELSE cx + (x - cx) * 1.8 / e END AS x,
       CASE WHEN e <= 0.001 THEN y ELSE cy + (y - cy) * 1.8 / e END AS y,
       CASE WHEN e <= 0.001 THEN z ELSE cz + (z - cz) * 1.8 / e END AS z
FROM vertices v JOIN s USING (mesh_id)
"""

DEDUP_FACES_SQL = """
SELECT mesh_id, face_id, v0, v1, v2 FROM faces
QUALIFY row_number() OVER (PARTITION BY mesh_id, least([v0, v1, v2], [v1, v2, v0], [v2, v0, v1]) ORDER BY face_id) = 1
"""

VOXELIZE_SQL = """
WITH s AS (
  SELECT mesh_id, min(x) AS mx, min(y) AS my, min(z) AS mz,
         sqrt((max(x) - min(x)) ^ 2 + (max(y) - min(y)) ^ 2 + (max(z) - min(z)) ^ 2) AS d FROM vertices GROUP BY 1
),
o AS (SELECT mesh_id, CASE WHEN d > 0 THEN d / 120 ELSE 1.0 END AS size FROM s),
p AS (SELECT s.mesh_id, o.size, s.mx - o.size / 2 AS ox, s.my - o.size / 2 AS oy, s.mz - o.size / 2 AS oz
      FROM s JOIN o USING (mesh_id)),
c AS (SELECT v.mesh_id, CAST(floor((v.x - p.ox) / p.size) AS INTEGER) AS ix, CAST(floor((v.y - p.oy) / p.size) AS INTEGER) AS iy,
             CAST(floor((v.z - p.oz) / p.size) AS INTEGER) AS iz, p.size, p.ox, p.oy, p.oz
      FROM vertices v JOIN p USING (mesh_id))
SELECT mesh_id, ix, iy, iz, count(*) AS n_points,
       any_value(ox) + (ix + 0.5) * any_value(size) AS cx, any_value(oy) + (iy + 0.5) * any_value(size) AS cy,
       any_value(oz) + (iz + 0.5) * any_value(size) AS cz
FROM c GROUP BY mesh_id, ix, iy, iz
"""

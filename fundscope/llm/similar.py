"""Documents linked by the Jaccard similarity of their word shingles, found by joining parity sketches.

A sketch is a row of words. The hash of every shingle picks one word and flips bits in it, so two
sketches differ in at most as many words as there are shingles in only one of the two sets. Sets that are
similar enough have few such shingles; with more words than that, some words must be equal, and
joining on single words finds every pair. The number of words depends on the size of the sets, so
sketches are made for bands of sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.llm.anchors import mix
from fundscope.llm.files import rows_filtered, shuffles_freed, stored
from fundscope.llm.graph import component_roots
from fundscope.llm.simhash import LOWER
from fundscope.sources.tables import read_table

SHARED = 4  # keys that similar sets have in common, at least
GROUP_SETS = 256  # sets of one bucket that a task compares with each other, or with as many others
BUNDLE_ROWS = 2000  # rows of jobs that a worker takes at once
TURNS = 2  # sketch words are dealt out in so many turns, each of which frees its shuffle files
BITS = 4096  # a set's parity bits where single sets are compared


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run."""
    words = text.translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    hashes = np.full(count, size, np.uint64)
    for k in range(size):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + values[k : k + count])
    return np.unique(hashes)


def most_apart(a, b, percent: int):
    """How many shingles two sets of these sizes can have on one side only, if they are similar enough."""
    return (100 - percent) * (a + b) // (100 + percent)


@lru_cache(4)
def bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(least size, words in a sketch, words that may be left out)`` of every band of set sizes.

    Similar sets have ``SHARED`` equal words more than may be left out. Those are the words that no
    shingle hits; only a set with unusually many of them keeps them all.
    """
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 3 // 2 + 1)
    first = np.array(starts)
    most = most_apart(first[1:] - 1, first[1:] - 1, percent)
    empty = most * np.exp(-first[:-1] * percent / 100 / (most + 1.0))
    spare = np.ceil(empty + 6 * np.sqrt(empty)).astype(np.int64)
    return first[:-1], most + spare + SHARED, spare


def sketch_keys(hashes: np.ndarray, band: int, percent: int) -> np.ndarray:
    """One key for each word of a sketch that can tell something."""
    _, words, spare = (x[band] for x in bands(percent))
    edges = (np.arange(1, words) * (2.0**64 / words)).astype(np.uint64)
    cuts = np.r_[0, np.searchsorted(hashes, edges), len(hashes)]
    parity = np.r_[np.uint64(0), np.bitwise_xor.accumulate(mix(hashes))]
    keys = mix((parity[cuts[1:]] ^ parity[cuts[:-1]]) + mix(np.arange(words, dtype=np.uint64) + np.uint64(band << 44)))
    filled = cuts[1:] > cuts[:-1]
    return keys[filled] if np.count_nonzero(~filled) <= spare else keys


def _sketches(size: int, percent: int):
    firsts = bands(percent)[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, kinds[0] = [], batch.schema.field(0).type
            for doc, key, text in zip(*batch.columns):
                hashes = shingle_set(text.as_py() or b"", size)
                n = len(hashes)
                name = int(xxhash.xxh3_64_intdigest(hashes.tobytes())) - (1 << 63)
                own = int(np.searchsorted(firsts, n, "right")) - 1 if n else -1
                # a set near the top of its band can be similar to one of the next band
                reach = int(np.searchsorted(firsts, 100 * n // percent, "right")) if n else 0
                for band in range(own, max(own + 1, reach)):
                    keys = sketch_keys(hashes, band, percent).view(np.int64) if n else None
                    rows.append((doc.as_py(), key.as_py(), name, n, band, band == own, keys))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.list_(pa.int64())]
    names = ["doc_id", "text_key", "set", "n", "band", "own", "keys"]
    return run


def parity_bits(items: np.ndarray) -> np.ndarray:
    """``BITS`` bits, one of which every item flips. Two sets differ in no more bits than items."""
    odd = np.bincount((items % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(bool))


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(*batch.columns):
                items = shingle_set(text.as_py() or b"", size)
                columns = [pa.array([name.as_py()]), pa.array([items.view(np.int64)], pa.list_(pa.int64())), pa.array([parity_bits(items).tobytes()])]
                yield pa.RecordBatch.from_arrays(columns, ["set", "items", "bits"])

    return run


def _similar(a: Column, b: Column, percent: int) -> Column:
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= percent * (F.size(a) + F.size(b) - both)


def _by_job(table: pa.Table) -> Iterator[pa.Table]:
    table = table.sort_by([("job", "ascending"), ("part", "ascending")])
    keys = np.stack([table["job"].to_numpy(), table["part"].to_numpy()])
    cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
    for start, end in zip([0, *cuts], [*cuts, table.num_rows]):
        yield table.slice(start, end - start)


def _candidates(percent: int):
    """Of many jobs, the sets that have another set close enough by their parity bits, and apart so far.

    A job is named for what is left of it, so that equal ones can be folded.
    """

    def near(job: pa.Table) -> pa.Table:
        roots, sizes, left = (job[c].to_numpy() for c in ("root", "n", "left"))
        bits = np.frombuffer(b"".join(job["bits"].to_pylist()), np.uint64).reshape(len(roots), -1)
        keep = np.zeros(len(roots), bool)
        for i in np.flatnonzero(left):
            apart = np.bitwise_count(bits ^ bits[i]).sum(1, dtype=np.int64)
            close = (apart <= most_apart(sizes, sizes[i], percent)) & (roots != roots[i])
            keep |= close
            keep[i] |= close.any()
        rest = job.filter(pa.array(keep)).select(["left", "set", "root"]).sort_by([("set", "ascending"), ("left", "ascending")])
        name = xxhash.xxh3_64_intdigest(rest["set"].to_numpy().tobytes() + rest["left"].to_numpy().tobytes()) - (1 << 63)
        lead = rest["set"].to_numpy()[:1].repeat(len(rest))
        return rest.add_column(0, "job", pa.array([name] * len(rest), pa.int64())).append_column("lead", pa.array(lead))

    return lambda table: pa.concat_tables(map(near, _by_job(table)))


def _compare(percent: int):
    """Links between the sets of each job, enough to connect all that are similar."""

    def links(job: pa.Table) -> Iterator[tuple[int, int]]:
        names, roots, left = (job[c].to_numpy() for c in ("set", "root", "left"))
        sets = [x.values.to_numpy() for x in job["items"]]
        sizes = np.array([len(x) for x in sets])
        label = np.unique(roots, return_inverse=True)[1]
        for i in np.flatnonzero(left):
            for j in np.flatnonzero(abs(sizes - sizes[i]) <= most_apart(sizes, sizes[i], percent)):
                if label[i] != label[j]:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                        yield names[i], names[j]
                        label[label == label[j]] = label[i]

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        jobs, owner = pc.list_flatten(table["jobs"]).combine_chunks(), pc.list_parent_indices(table["jobs"])
        columns = {name: pc.struct_field(jobs, name) for name in ("job", "part", "left", "root")}
        table = pa.table(columns | {name: table[name].take(owner) for name in ("set", "items")})
        found = [pair for job in _by_job(table) for pair in links(job)]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _jobs(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``(job, part, left, set, root)``: what is left to compare in buckets whose sets aren't all connected yet.

    Buckets with the same sets are compared once. A large bucket only keeps sets that have ``SHARED``
    keys in large buckets: all others have met any similar set in a smaller one too. There, sets outside
    the largest group are dealt out in blocks, and so are all sets; a job compares two blocks.
    """
    named = members.join(roots.withColumnRenamed("node", "set"), "set", "left")
    named = stored(named.select("bucket", "band", "set", F.coalesce("root", "set").alias("root")), "members")
    groups = named.groupBy("bucket", "root").agg(F.min("band").alias("band"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("set")).alias("x"), F.bit_xor(F.xxhash64("set", F.lit(1))).alias("y"))
    buckets = groups.groupBy("bucket").agg(
        F.min("band").alias("band"), F.sum("n").alias("sets"), F.count("*").alias("groups"), F.max(F.struct("n", "root")).alias("main"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")
    )
    # Keys are counted for each band, so large buckets are only folded within theirs.
    crowd = F.when(F.col("sets") > GROUP_SETS, F.col("band")).alias("crowd")
    once = buckets.where("groups > 1 and sets > 2").groupBy("sets", "x", "y", crowd).agg(F.min(F.struct("bucket", "main.root")).alias("first"), F.count("*").alias("copies"))
    once = stored(once.select("first.bucket", F.col("first.root").alias("main"), "sets", "copies"), "buckets")
    unsettled = stored(named.join(once, "bucket"), "unsettled")

    small = unsettled.where(F.col("sets") <= GROUP_SETS)
    small = small.select(F.col("bucket").alias("job"), F.lit(0).cast("long").alias("part"), (F.col("root") != F.col("main")).alias("left"), "set", "root")
    large = unsettled.where(F.col("sets") > GROUP_SETS)
    often = large.groupBy("set", "band").agg(F.sum("copies").alias("times")).where(F.col("times") >= SHARED).select("set", "band")
    large = stored(large.join(often, ["set", "band"]).select("bucket", "set", "root", "main"), "large")

    apart = F.col("root") != F.col("main")
    blocks = large.groupBy("bucket").agg(F.ceil(F.count("*") / GROUP_SETS).alias("blocks"), F.ceil(F.count_if(apart) / GROUP_SETS).alias("strays"))
    large = large.join(blocks.where("strays > 0"), "bucket")
    dealt = lambda rows, own, other: rows.select("bucket", "set", "root", "strays", F.pmod(F.xxhash64("set", F.lit(2)), own).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias("other"))
    job = lambda rows, part, left: rows.select(F.col("bucket").alias("job"), part.alias("part"), F.lit(left).alias("left"), "set", "root")
    lefts = job(dealt(large.where(apart), "strays", "blocks"), F.col("other") * F.col("strays") + F.col("own"), True)
    rights = job(dealt(large, "blocks", "strays"), F.col("own") * F.col("strays") + F.col("other"), False)
    return small.union(lefts).union(rights)


def _more_links(jobs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: links that the jobs find. Parity bits first tell which sets are worth a closer look."""

    bundles = lambda rows: F.lit(1 + rows.count() // BUNDLE_ROWS)
    sketched = jobs.withColumn("bundle", F.pmod(F.xxhash64("job", "part"), bundles(jobs)))
    sketched = sketched.join(sets.select("set", F.size("items").cast("long").alias("n"), "bits"), "set").select("job", "part", "left", "set", "root", "n", "bits", "bundle")
    near = sketched.groupBy("bundle").applyInArrow(_candidates(percent), "job long, left boolean, set long, root long, lead long")
    near = stored(near.distinct().withColumn("part", F.lit(0).cast("long")), "near")

    # Jobs with the same least set have most others in common as well: together, they need each set once.
    shares = near.groupBy("lead").agg((1 + F.floor(F.count("*") / BUNDLE_ROWS)).alias("shares"))
    share = F.pmod(F.xxhash64("job"), F.col("shares"))
    near = near.join(shares, "lead").withColumn("bundle", F.pmod(F.xxhash64("lead", share), bundles(near)))
    near = stored(near.groupBy("bundle", "set").agg(F.collect_list(F.struct("job", "part", "left", "root")).alias("jobs")), "bundles")
    return near.join(sets.select("set", "items"), "set").groupBy("bundle").applyInArrow(_compare(percent), "a long, b long")


def _shared(rows: DataFrame) -> DataFrame:
    """The rows of buckets with more than one set, and the ``least`` set of each; rows are dealt out once."""
    bucket = Window.partitionBy("bucket")
    ends = rows.withColumns({"least": F.min("set").over(bucket), "most": F.max("set").over(bucket)})
    return ends.where("least != most").drop("most")


def _members(words: DataFrame) -> DataFrame:
    """``(bucket, set, band, least)``: the sets that meet others in ``SHARED`` buckets or more, as similar sets do."""
    turns = [words.where(F.pmod("bucket", F.lit(TURNS)) == turn) for turn in range(TURNS)]
    met = reduce(DataFrame.union, [stored(_shared(turn).select("bucket", "set", "band").distinct(), "meetings") for turn in turns])
    often = met.groupBy("set", "band").agg(F.count("*").alias("times")).where(F.col("times") >= SHARED)
    met = stored(met.join(stored(often.select("set", "band"), "often"), ["set", "band"]), "meetings")
    return stored(_shared(met).select("bucket", "set", "band", "least"), "members")


def _linked(docs: DataFrame, shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The sketches of all documents, and ``(node, root)`` for every set that is similar to another one."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    rows = keyed.mapInArrow(_sketches(shingle, percent), f"doc_id {kind}, text_key long, set long, n long, band int, own boolean, keys array<long>")
    rows = stored(rows, "sketches")
    members = _members(rows.where("n > 0").select("set", "band", F.explode("keys").alias("bucket")))
    pairs = members.where("set != least").groupBy(F.col("set").alias("a"), F.col("least").alias("b"), "band").agg(F.count("*").alias("times"))
    # Similar sets that meet less often under the least set share a bucket with a third one; the jobs below compare them.
    pairs = stored(pairs.where(F.col("times") >= SHARED).select("a", "b").distinct(), "pairs")

    wanted = members.select("set").distinct()
    first = F.min(F.struct("text_key", "doc_id")).alias("first")
    places = rows.where("own").select("set", "n", "text_key", "doc_id").join(wanted, "set", "left_semi").groupBy("set", "n").agg(first)
    places = stored(places.select("set", "n", "first.text_key", F.xxhash64("first.doc_id").alias("owner")), "places")
    # One text of each set; repeated rows already stand together after the join.
    place = ["text_key", "owner"]
    texts = keyed.withColumn("owner", F.xxhash64("doc_id")).join(places.where("n > 0"), place).dropDuplicates(place).select("set", "text")
    with rows_filtered(docs.sparkSession):
        sets = stored(texts.mapInArrow(_sets(shingle), "set long, items array<long>, bits binary"), "sets")

    of = lambda c: sets.select(F.col("set").alias(c), F.col("items").alias(f"{c}_items"))
    links = stored(pairs.join(of("a"), "a").join(of("b"), "b").where(_similar(F.col("a_items"), F.col("b_items"), percent)).select("a", "b"), "links")
    roots = component_roots(links)
    jobs = stored(_jobs(members.select("bucket", "band", "set"), roots), "jobs")
    if not jobs.isEmpty():
        roots = component_roots(links.union(stored(_more_links(jobs, sets, percent), "links")))
    return rows, roots


def similar_groups(docs: DataFrame, shingle: int = 4, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: groups of documents with mostly the same word runs.

    Two documents are linked if their sets of ``shingle``-word runs overlap in ``percent`` of their
    union or more, and links are followed to the end; ``component_id`` is the smallest ``doc_id`` of a
    group. Words are compared with A-Z in lower case; a text of fewer words is one run. Null, empty
    and blank texts have no runs and stay alone. Rows without ``doc_id`` belong to groups but never name one
    that has an id.

    Equal sets are folded first. Each bucket of equal sketch words then compares its sets with the
    least of them, which connects groups of near copies at once; only buckets with sets that are still
    apart are compared further. Sets are told apart by 64-bit hashes.
    """
    with shuffles_freed(docs.sparkSession):
        rows, roots = _linked(docs, shingle, percent)

    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id")
    own = rows.where("own")
    sets = own.where("n > 0").groupBy("set").agg(F.min(order).alias("least")).join(roots.withColumnRenamed("node", "set"), "set", "left")
    sets = stored(sets.select("set", "least", F.coalesce("root", "set").alias("root")), "roots")
    groups = stored(sets.groupBy("root").agg(F.min("least").alias("least")), "groups")
    named = stored(sets.select("set", "root").join(groups, "root").select("set", F.col("least.doc_id").alias("component_id")), "components")
    alone = own.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return own.where("n > 0").join(named, "set").select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(alone)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document: links at 85 % of shared 4-word runs."""
    return similar_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))

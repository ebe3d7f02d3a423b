"""Companies over all feeds: their profile, their owners, and how their funding went on."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.keys import company_ref, norm_id
from fundscope.operators.chains import chain_ends
from fundscope.operators.relational import once_per_id
from fundscope.plans.views import derived_founded
from fundscope.session import materialize
from fundscope.sources.tables import Tables


def ultimate_owners_frame(acquisitions: DataFrame) -> DataFrame:
    """Per acquired company: the buyer in its latest deal, and the last buyer up the chain.

    Undated deals count as earliest, ties go to the greatest deal id. Deals of a company with itself
    or without a buyer or target are ignored. Where companies own each other in a circle, the smallest
    id of the circle counts as their owner.
    """
    deals = once_per_id(acquisitions.select("id", "acquired_at", "acquired_object_id", "acquiring_object_id"))
    deals = deals.select("id", "acquired_at", company_ref("acquired_object_id").alias("node"), company_ref("acquiring_object_id").alias("next"))
    deals = deals.where("node != next and node != '' and next != ''")
    owners = materialize(deals.groupBy("node").agg(F.max_by("next", F.struct("acquired_at", "id")).alias("next")))
    ends = chain_ends(owners)
    return owners.join(ends, "node").select(F.col("node").alias("company_id"), F.col("next").alias("direct_owner"), F.col("end").alias("ultimate_owner"), "steps")


def ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who finally owns each acquired company."""
    return ultimate_owners_frame(Tables(spark, data_dir).acquisitions)


def company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company with what all feeds know about it, also without any facts.

    Each feed is folded per company first, and the folded rows meet in one more aggregate, so that no
    fact multiplies another. An investor counts once per company, however often it invested.
    """
    t = Tables(spark, data_dir)
    one = F.lit(1).cast("long")

    def counted(feed: DataFrame, reference: str, name: str) -> DataFrame:
        return once_per_id(feed.select("id", reference)).groupBy(company_ref(reference).alias("company_id")).agg(F.count(one).alias(name))

    rounds = once_per_id(t.funding_rounds.select("id", "object_id", "raised_amount_usd", "funded_at")).groupBy(company_ref("object_id").alias("company_id"))
    investors = t.investments.select(company_ref("funded_object_id").alias("company_id"), norm_id("investor_object_id").alias("investor"))
    facts = [
        rounds.agg(F.count(one).alias("rounds"), F.sum("raised_amount_usd").alias("raised_usd"), F.max("funded_at").alias("last_round_at")),
        investors.where("investor != ''").distinct().groupBy("company_id").agg(F.count(one).alias("investors")),
        counted(t.acquisitions, "acquiring_object_id", "bought"),
        counted(t.acquisitions, "acquired_object_id", "times_bought"),
        counted(t.ipos, "object_id", "ipos"),
        counted(t.offices, "object_id", "offices"),
        counted(t.milestones, "object_id", "milestones"),
        counted(t.relationships, "relationship_object_id", "relationships"),
    ]
    counts = ["rounds", "investors", "bought", "times_bought", "ipos", "offices", "milestones", "relationships"]
    merged = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), facts).groupBy("company_id")
    # every measure comes from one feed, hence from one row per company
    merged = merged.agg(*[F.max(c).alias(c) for c in [*counts, "raised_usd", "last_round_at"]])
    companies = derived_founded(t.objects).where(F.col("id").startswith("c:")).select(F.col("id").alias("company_id"), "name", "country_code", "derived_founded_at")
    filled = {c: F.coalesce(c, F.lit(0)).alias(c) for c in counts}
    return companies.join(merged, "company_id", "left").select(
        "company_id", "name", "country_code", "derived_founded_at", filled["rounds"], "raised_usd", "last_round_at", *[filled[c] for c in counts[1:]]
    )


COMPANY_PROFILE_SQL = """
WITH refs AS (SELECT DISTINCT v, CASE WHEN regexp_full_match(n, '[0-9]+') THEN 'c:' || n ELSE n END AS ref, n FROM (
  SELECT v, lower(regexp_replace(replace(trim(v, ' '), chr(160), ''), '[\\x00-\\x1F\\x7F]', '', 'g')) AS n FROM (
    SELECT object_id AS v FROM funding_rounds UNION SELECT funded_object_id FROM investments UNION SELECT investor_object_id FROM investments
    UNION SELECT acquiring_object_id FROM acquisitions UNION SELECT acquired_object_id FROM acquisitions UNION SELECT object_id FROM ipos
    UNION SELECT object_id FROM offices UNION SELECT object_id FROM milestones UNION SELECT relationship_object_id FROM relationships) WHERE v IS NOT NULL)),
companies AS (SELECT DISTINCT id FROM objects WHERE id LIKE 'c:%')
SELECT c.id AS company_id,
  (SELECT count(DISTINCT f.id) FROM funding_rounds f JOIN refs ON f.object_id = v WHERE ref = c.id) AS rounds,
  (SELECT sum(a) FROM (SELECT DISTINCT f.id, raised_amount_usd AS a, ref FROM funding_rounds f JOIN refs ON f.object_id = v) WHERE ref = c.id) AS raised_usd,
  (SELECT max(funded_at) FROM funding_rounds f JOIN refs ON f.object_id = v WHERE ref = c.id) AS last_round_at,
  (SELECT count(DISTINCT i.n) FROM investments f JOIN refs r ON funded_object_id = r.v JOIN refs i ON investor_object_id = i.v WHERE i.n != '' AND r.ref = c.id) AS investors,
  (SELECT count(DISTINCT f.id) FROM acquisitions f JOIN refs ON acquiring_object_id = v WHERE ref = c.id) AS bought,
  (SELECT count(DISTINCT f.id) FROM acquisitions f JOIN refs ON acquired_object_id = v WHERE ref = c.id) AS times_bought,
  (SELECT count(DISTINCT f.id) FROM ipos f JOIN refs ON object_id = v WHERE ref = c.id) AS ipos,
  (SELECT count(DISTINCT f.id) FROM offices f JOIN refs ON object_id = v WHERE ref = c.id) AS offices,
  (SELECT count(DISTINCT f.id) FROM milestones f JOIN refs ON object_id = v WHERE ref = c.id) AS milestones,
  (SELECT count(DISTINCT f.id) FROM relationships f JOIN refs ON relationship_object_id = v WHERE ref = c.id) AS relationships
FROM companies c
"""


def round_progression_frame(rounds: DataFrame) -> DataFrame:
    """Per year of the first Series A: how many companies reached Series B and C on that day or later, and the average days to B."""
    stage = F.when(F.col("funding_round_type").ilike("series_a"), "a").when(F.col("funding_round_type").ilike("series_b"), "b")
    stage = stage.when(F.col("funding_round_type").ilike("series_c+"), "c")
    known = rounds.where(F.col("funded_at").isNotNull()).select("id", "object_id", "funded_at", stage.alias("stage")).where("stage is not null")
    known = once_per_id(known).select(company_ref("object_id").alias("company"), "stage", "funded_at").where("company != ''")
    first = known.where("stage = 'a'").groupBy("company").agg(F.min("funded_at").alias("a"))
    later = known.where("stage != 'a'").join(first, "company").where("funded_at >= a").groupBy("company")
    later = later.agg(F.min(F.when(F.col("stage") == "b", F.col("funded_at"))).alias("b"), F.max(F.col("stage") == "c").alias("c"))
    reached = F.count("b")
    return (
        first.join(later, "company", "left").groupBy(F.year("a").alias("year"))
        .agg(F.count("*").alias("companies"), reached.alias("reached_b"), F.count_if("c").alias("reached_c"), (reached / F.count("*")).alias("share_b"), F.avg(F.datediff("b", "a")).alias("avg_days_to_b"))
    )


def round_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many companies went on from Series A to B and C, by year."""
    return round_progression_frame(Tables(spark, data_dir).funding_rounds)

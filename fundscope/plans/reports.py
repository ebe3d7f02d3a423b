"""Warehouse reports: rankings, trends and distributions over rounds, deals and objects.

Conventions shared by every report:

- objects are reduced to one current row per ``id`` (``current_objects``);
- feeds whose repeated ids are exact copies are read once per ``id``;
- "either key" matches a reference against ``objects.id`` or ``objects.entity_id``
  through an exploded key column, so the plan is an equi-join;
- facts are aggregated before they are joined to a dimension where the result allows,
  so a hot key is folded map-side instead of landing in one task;
- every sort states its NULL placement and ends in a unique key, so limits are stable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.keys import (
    country_or_unknown,
    first_filled,
    iso_date_only,
    light_key,
    norm_id,
    parse_date_any,
    trim_spaces,
)
from fundscope.operators.relational import current_objects, object_keys, once_per_id, top_n_per_group
from fundscope.plans.views import company_funding_frame, derived_founded, top_investors_frame
from fundscope.sources.tables import Tables

AVG_TYPE = "decimal(28,8)"
SUM_TYPE = "decimal(34,4)"


def _avg(col: str) -> F.Column:
    """Average of a money column, rounded half-up to 8 decimals."""
    return F.round(F.avg(col), 8).cast(AVG_TYPE)


# ---------------------------------------------------------------- simple round statistics


def round_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per funding year (NULL year last): round count and average, least and greatest USD amount."""
    rounds = once_per_id(Tables(spark, data_dir).funding_rounds)
    return (
        rounds.groupBy(F.year("funded_at").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("rounds_cnt"),
            _avg("raised_amount_usd").alias("avg_raised_usd"),
            F.min("raised_amount_usd").alias("min_raised_usd"),
            F.max("raised_amount_usd").alias("max_raised_usd"),
        )
        .orderBy(F.col("year").asc_nulls_last())
    )


def round_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw round type: count and average, least and greatest USD amount; most rounds first."""
    rounds = once_per_id(Tables(spark, data_dir).funding_rounds)
    return (
        rounds.groupBy("funding_round_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            _avg("raised_amount_usd").alias("avg_usd"),
            F.min("raised_amount_usd").alias("min_usd"),
            F.max("raised_amount_usd").alias("max_usd"),
        )
        .orderBy(F.col("n").desc(), F.col("funding_round_type").asc_nulls_last())
    )


def avg_round_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average USD round size per raw round type, largest first."""
    rounds = once_per_id(Tables(spark, data_dir).funding_rounds)
    return (
        rounds.groupBy("funding_round_type")
        .agg(F.count(F.lit(1)).alias("rounds_cnt"), _avg("raised_amount_usd").alias("avg_usd"))
        .orderBy(F.col("avg_usd").desc_nulls_last(), F.col("funding_round_type").asc_nulls_last())
    )


def top_round_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total USD raised per raw round type, largest first."""
    rounds = once_per_id(Tables(spark, data_dir).funding_rounds)
    return (
        rounds.groupBy("funding_round_type")
        .agg(F.sum("raised_amount_usd").alias("raised_usd"))
        .orderBy(F.col("raised_usd").desc_nulls_last(), F.col("funding_round_type").asc_nulls_last())
    )


# ---------------------------------------------------------------- object listings


def recent_objects(
    spark: SparkSession, data_dir: str, country: str | None = "USA", k: int = 20, by: str = "updated_at", columns: list[str] | None = None
) -> DataFrame:
    """The k newest objects by ``updated_at`` or ``created_at``, of one country (exact code) or, with None, of all.

    Returns name, country code and the date unless other ``columns`` are named; ``["*"]`` gives all.
    """
    objs = current_objects(Tables(spark, data_dir).objects)
    if country is not None:
        objs = objs.where(F.col("country_code") == country)
    return objs.orderBy(F.col(by).desc_nulls_first(), F.col("id").asc()).limit(k).select(*(columns or ["name", "country_code", by]))


def top_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k cities (text as given) with the most objects of any type."""
    objs = current_objects(Tables(spark, data_dir).objects)
    return (
        objs.where(F.col("city").isNotNull() & (F.col("city") != ""))
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("companies"))
        .orderBy(F.col("companies").desc(), F.col("city").asc())
        .limit(k)
    )


def youngest_companies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k objects with the latest derived founding dates."""
    objs = derived_founded(Tables(spark, data_dir).objects)
    return (
        objs.where(F.col("derived_founded_at").isNotNull())
        .orderBy(F.col("derived_founded_at").desc(), F.col("id").asc())
        .limit(k)
        .select("name", "derived_founded_at", "country_code")
    )


def missing_founded_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of companies (ids starting 'c:') without a founding date, before and after derivation."""
    objs = derived_founded(Tables(spark, data_dir).objects).where(F.col("id").startswith("c:"))
    n = F.count(F.lit(1))
    return objs.agg(
        n.alias("n"),
        F.try_divide(F.sum(F.col("founded_at").isNull().cast("long")).cast("double"), n).alias("missing_share"),
        F.try_divide(F.sum(F.col("derived_founded_at").isNull().cast("long")).cast("double"), n).alias(
            "missing_after_derivation_share"
        ),
    )


# ---------------------------------------------------------------- funding per company


def top_funded_companies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k objects that raised the most USD, with round count and latest round date."""
    t = Tables(spark, data_dir)
    return top_funded_frame(company_funding_frame(t.objects, t.funding_rounds), k)


def top_funded_frame(funding: DataFrame, k: int) -> DataFrame:
    return (
        funding.orderBy(F.col("total_raised_usd").desc_nulls_last(), F.col("entity_id").asc())
        .limit(k)
        .select("name", "total_raised_usd", "rounds_count", "last_round_at")
    )


def _rounds_by_entity_number(objects: DataFrame, rounds: DataFrame, cols: list[str]) -> DataFrame:
    """Rounds joined to every row of ``objects`` (current ones) whose ``entity_id`` equals the round's
    trimmed ``object_id`` (so c:5, f:5 and p:5 all match '5')."""
    objs = current_objects(objects).select(F.col("entity_id").alias("__k"), *cols)
    r = once_per_id(rounds).withColumn("__k", trim_spaces("object_id"))
    return r.join(objs, "__k").drop("__k")


def latest_rounds(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k latest rounds (undated first) with the funded object's name, by bare entity number."""
    t = Tables(spark, data_dir)
    j = _rounds_by_entity_number(t.objects, t.funding_rounds, [F.col("id").alias("__oid"), "name"])
    return (
        j.orderBy(F.col("funded_at").desc_nulls_first(), F.col("id").asc(), F.col("__oid").asc())
        .limit(k)
        .select("funded_at", "name", "funding_round_type", "raised_amount_usd")
    )


def avg_round_by_country(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Round count and average USD round size per company country, top k by average."""
    t = Tables(spark, data_dir)
    j = _rounds_by_entity_number(t.objects, t.funding_rounds, ["country_code"])
    return (
        j.groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("rounds_cnt"), _avg("raised_amount_usd").alias("avg_raised_usd"))
        .orderBy(F.col("avg_raised_usd").desc_nulls_last(), F.col("country_code").asc_nulls_last())
        .limit(k)
    )


def serial_fundraisers(spark: SparkSession, data_dir: str, more_than: int = 5, k: int = 20) -> DataFrame:
    """Names (namesakes merged) with more than ``more_than`` rounds, by total USD raised."""
    t = Tables(spark, data_dir)
    j = _rounds_by_entity_number(t.objects, t.funding_rounds, ["name"])
    return (
        j.groupBy("name")
        .agg(F.count(F.lit(1)).alias("rounds_cnt"), F.sum("raised_amount_usd").alias("total_raised_usd"))
        .where(F.col("rounds_cnt") > more_than)
        .orderBy(F.col("total_raised_usd").desc_nulls_last(), F.col("name").asc_nulls_last())
        .limit(k)
    )


def _rounds_any_key(objects: DataFrame, rounds: DataFrame, cols: list[str]) -> DataFrame:
    """Rounds joined to every row of ``objects`` (current ones) whose ``id`` or ``entity_id`` equals the
    round's ``object_id`` exactly; an object matching on both counts once."""
    keys = object_keys(objects, cols)
    return rounds.join(keys, rounds["object_id"] == keys["key"]).drop("key")


def country_year_leaders_frame(objects: DataFrame, rounds: DataFrame, since: int = 2005, n: int = 10) -> DataFrame:
    """Per year since ``since``, the ``n`` countries that raised the most USD.

    Dated rounds with a positive amount match objects on either key; the country is
    the object's code or 'UNK'. Per (year, country): deals, raised_usd and their
    ratio. The year filter is a date comparison so it reaches the Parquet scan.
    """
    r = once_per_id(
        rounds.where((F.col("funded_at") >= F.lit(dt.date(since, 1, 1))) & (F.col("raised_amount_usd") > 0))
        .select("id", "object_id", "funded_at", "raised_amount_usd")
    )
    j = _rounds_any_key(current_objects(objects), r, [country_or_unknown("country_code").alias("country")])
    per = j.groupBy(F.year("funded_at").alias("year"), "country").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("raised_amount_usd").alias("raised_usd")
    )
    per = per.withColumn("avg_raised", (F.col("raised_usd") / F.col("deals")).cast("double"))
    top = top_n_per_group(per, ["year"], [F.col("raised_usd").desc(), F.col("country").asc()], n)
    return top.select("year", "country", "deals", "raised_usd", "avg_raised").orderBy(
        F.col("year").asc(), F.col("raised_usd").desc(), F.col("country").asc()
    )


def country_year_leaders(spark: SparkSession, data_dir: str, since: int = 2005, n: int = 10) -> DataFrame:
    """Per year since 2005, the n countries that raised the most, with deal counts and average round."""
    t = Tables(spark, data_dir)
    return country_year_leaders_frame(t.objects, t.funding_rounds, since, n)


def total_raised_by_country(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Total USD raised per company country over all rounds (each round once per country), top k."""
    t = Tables(spark, data_dir)
    r = once_per_id(t.funding_rounds).select("id", "object_id", "raised_amount_usd")
    j = _rounds_any_key(current_objects(t.objects), r, [country_or_unknown("country_code").alias("country")])
    return (
        j.dropDuplicates(["id", "country"])
        .groupBy("country")
        .agg(F.sum("raised_amount_usd").alias("raised_usd"))
        .orderBy(F.col("raised_usd").desc_nulls_last(), F.col("country").asc())
        .limit(k)
    )


def _investment_counts(investments: DataFrame) -> DataFrame:
    """Investments per exact ``funding_round_id``, folded map-side."""
    return investments.groupBy("funding_round_id").agg(F.count(F.lit(1)).alias("__inv"))


def countries_raised(
    spark: SparkSession, data_dir: str, start: str = "2005-01-01", end: str = "2015-12-31", k: int = 10
) -> DataFrame:
    """USD raised per company country in a date range; a round counts once per investment in it.

    Investments are counted per round id first, and the round amount is weighted by
    that count, which equals joining every investment row.
    """
    t = Tables(spark, data_dir)
    r = once_per_id(
        t.funding_rounds.where(F.col("funded_at").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .select("id", "funding_round_id", "object_id", "raised_amount_usd")
    ).join(_investment_counts(t.investments), "funding_round_id")
    j = _rounds_any_key(current_objects(t.objects), r, [country_or_unknown("country_code").alias("country")])
    return (
        j.groupBy("country")
        .agg(F.sum(F.col("raised_amount_usd") * F.col("__inv")).cast(SUM_TYPE).alias("raised_usd"))
        .orderBy(F.col("raised_usd").desc_nulls_first(), F.col("country").asc())
        .limit(k)
    )


def round_sizes_frame(
    objects: DataFrame, rounds: DataFrame, investments: DataFrame, pattern: str = "series_a", country: str = "USA"
) -> DataFrame:
    """Positive round amounts of one round-type pattern and country, one value per
    (round, investment, object) match, for a histogram."""
    r = once_per_id(
        rounds.where(F.col("funding_round_type").ilike(pattern) & (F.col("raised_amount_usd") > 0))
        .select("id", "funding_round_id", "object_id", "raised_amount_usd")
    )
    objs = current_objects(objects).where(F.col("country_code") == country)
    keys = object_keys(objs, [])
    j = r.join(keys, r["object_id"] == keys["key"]).select("funding_round_id", "raised_amount_usd")
    inv = investments.select("funding_round_id")
    return j.join(inv, "funding_round_id").select("raised_amount_usd")


def round_sizes(
    spark: SparkSession, data_dir: str, pattern: str = "series_a", country: str = "USA"
) -> DataFrame:
    """Positive Series A round amounts of US companies, one value per investment in the round."""
    t = Tables(spark, data_dir)
    return round_sizes_frame(t.objects, t.funding_rounds, t.investments, pattern, country)


def funding_vs_acquisitions_frame(objects: DataFrame, rounds: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Per funded object id: positive USD total and times acquired (buyer must exist)."""
    cur = current_objects(objects)
    r = once_per_id(rounds).select("object_id", "raised_amount_usd")
    j = _rounds_any_key(cur, r, [F.col("id").alias("oid"), first_filled("name", "id").alias("company_name")])
    funded = (
        j.groupBy("oid", "company_name")
        .agg(F.sum("raised_amount_usd").alias("total_raised"))
        .where(F.col("total_raised") > 0)
    )
    acq = once_per_id(acquisitions).select("acquiring_object_id", "acquired_object_id")
    acq = acq.join(cur.select(F.col("id").alias("acquiring_object_id")), "acquiring_object_id", "left_semi")
    times = acq.groupBy(F.col("acquired_object_id").alias("oid")).agg(F.count(F.lit(1)).alias("acquisitions_as_target"))
    return funded.join(times, "oid", "left").select(
        "company_name", "total_raised", F.coalesce("acquisitions_as_target", F.lit(0)).cast("bigint").alias("acquisitions_as_target")
    )


def funding_vs_acquisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per funded company: total USD raised and how often it was acquired."""
    t = Tables(spark, data_dir)
    return funding_vs_acquisitions_frame(t.objects, t.funding_rounds, t.acquisitions)


# ---------------------------------------------------------------- investors


def investor_leaderboard(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k investors with the most deals, with display names."""
    t = Tables(spark, data_dir)
    return leaderboard_frame(top_investors_frame(t.investments, t.objects), k)


def leaderboard_frame(investors: DataFrame, k: int) -> DataFrame:
    return investors.orderBy(F.col("deals").desc(), F.col("investor_id").asc_nulls_last()).limit(k)


def investor_type_mix_frame(objects: DataFrame, rounds: DataFrame, investments: DataFrame) -> DataFrame:
    """Deals per investor entity type; an investment counts once per matching round
    and investor object (exact ids). Deals are summed per investor reference before
    the object lookup, so a very active investor is one row at the join."""
    round_ids = once_per_id(rounds).groupBy("funding_round_id").agg(F.count(F.lit(1)).alias("__r"))
    per_investor = (
        investments.select("funding_round_id", "investor_object_id")
        .join(round_ids, "funding_round_id")
        .groupBy("investor_object_id")
        .agg(F.sum("__r").alias("__d"))
    )
    types = current_objects(objects).select(
        F.col("id").alias("investor_object_id"), first_filled("entity_type", F.lit("Unknown")).alias("investor_type")
    )
    return (
        per_investor.join(types, "investor_object_id")
        .groupBy("investor_type")
        .agg(F.sum("__d").cast("bigint").alias("deals"))
        .orderBy(F.col("deals").desc(), F.col("investor_type").asc())
    )


def investor_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals per investor entity type, counting investments whose round and investor exist."""
    t = Tables(spark, data_dir)
    return investor_type_mix_frame(t.objects, t.funding_rounds, t.investments)


def investor_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investments per normalised investor id and funding year."""
    t = Tables(spark, data_dir)
    r = once_per_id(t.funding_rounds).select("funding_round_id", "funded_at")
    j = t.investments.select("funding_round_id", "investor_object_id").join(r, "funding_round_id")
    return (
        j.groupBy(F.year("funded_at").alias("year"), norm_id("investor_object_id").alias("investor_id"))
        .agg(F.count(F.lit(1)).alias("deals"))
        .orderBy(F.col("year").asc_nulls_last(), F.col("deals").desc(), F.col("investor_id").asc_nulls_last())
    )


def top_investors_by_year_frame(objects: DataFrame, rounds: DataFrame, investments: DataFrame, k: int = 5) -> DataFrame:
    """Yearly USD credited to the k raw investor references with the most deals.

    The k leaders are a bounded (k-row) result, so joining them back is a broadcast.
    Each leader is kept only when an object has exactly that id; each is credited
    the whole round.
    """
    r = once_per_id(rounds).select("funding_round_id", "funded_at", "raised_amount_usd")
    j = investments.select("funding_round_id", "investor_object_id").join(r, "funding_round_id")
    leaders = (
        j.groupBy("investor_object_id")
        .agg(F.count(F.lit(1)).alias("__n"))
        .orderBy(F.col("__n").desc(), F.col("investor_object_id").asc_nulls_last())
        .limit(k)
    )
    labels = current_objects(objects).select(
        F.col("id").alias("investor_object_id"), first_filled("name", "id").alias("investor")
    )
    leaders = leaders.join(labels, "investor_object_id").select("investor_object_id", "investor")
    return (
        j.join(F.broadcast(leaders), "investor_object_id")
        .groupBy(F.year("funded_at").alias("year"), "investor")
        .agg(F.sum("raised_amount_usd").alias("raised_usd"))
        .orderBy(F.col("year").asc_nulls_last(), F.col("raised_usd").desc_nulls_first(), F.col("investor").asc())
    )


def top_investors_by_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Yearly USD credited to the k investors with most deals, each credited the whole round."""
    t = Tables(spark, data_dir)
    return top_investors_by_year_frame(t.objects, t.funding_rounds, t.investments, k)


# ---------------------------------------------------------------- acquisitions


def top_acquirers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most active acquirers (label: name, permalink, entity_id), both sides
    matched exactly on the bare entity number; one row per (buyer, target) match.

    Targets only multiply rows, so they are counted per entity number and joined as
    a weight; the buyers join row by row.
    """
    t = Tables(spark, data_dir)
    cur = current_objects(t.objects)
    acq = once_per_id(t.acquisitions).select("acquiring_object_id", "acquired_object_id", "price_amount")
    targets = cur.groupBy(F.col("entity_id").alias("acquired_object_id")).agg(F.count(F.lit(1)).alias("__t"))
    buyers = cur.select(
        F.col("entity_id").alias("acquiring_object_id"),
        first_filled("name", "permalink", "entity_id").alias("buyer"),
    )
    j = acq.join(targets, "acquired_object_id").join(buyers, "acquiring_object_id")
    return (
        j.groupBy("buyer")
        .agg(
            F.sum("__t").cast("bigint").alias("deals"),
            F.sum(F.col("price_amount") * F.col("__t")).cast(SUM_TYPE).alias("total_price"),
        )
        .orderBy(F.col("deals").desc(), F.col("buyer").asc())
        .limit(k)
    )


def top_acquirers_normalized(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most active acquirers matching both sides to object ids after light
    cleaning (references trimmed; NBSP removed and lower-cased on both sides)."""
    t = Tables(spark, data_dir)
    cur = current_objects(t.objects)
    acq = once_per_id(t.acquisitions).select(
        light_key("acquiring_object_id").alias("bk"), light_key("acquired_object_id").alias("tk"), "price_amount"
    )
    targets = cur.groupBy(light_key("id", trim=False).alias("tk")).agg(F.count(F.lit(1)).alias("__t"))
    buyers = cur.select(light_key("id", trim=False).alias("bk"), first_filled("name", "permalink", "id").alias("buyer"))
    j = acq.join(targets, "tk").join(buyers, "bk")
    return (
        j.groupBy("buyer")
        .agg(
            F.sum("__t").cast("bigint").alias("deals"),
            F.sum(F.col("price_amount") * F.col("__t")).cast(SUM_TYPE).alias("total_price"),
        )
        .orderBy(F.col("deals").desc(), F.col("buyer").asc())
        .limit(k)
    )


def top_buyers_frame(objects: DataFrame, acquisitions: DataFrame, k: int = 10) -> DataFrame:
    """The k acquirers with the most deals, both sides matched exactly on the full id."""
    cur = current_objects(objects)
    acq = once_per_id(acquisitions).select("acquiring_object_id", "acquired_object_id")
    acq = acq.join(cur.select(F.col("id").alias("acquired_object_id")), "acquired_object_id", "left_semi")
    buyers = cur.select(F.col("id").alias("acquiring_object_id"), first_filled("name", "id").alias("buyer"))
    return (
        acq.join(buyers, "acquiring_object_id")
        .groupBy("buyer")
        .agg(F.count(F.lit(1)).alias("deals"))
        .orderBy(F.col("deals").desc(), F.col("buyer").asc())
        .limit(k)
    )


def top_buyers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k acquirers with the most deals, both sides matched on the full object id."""
    t = Tables(spark, data_dir)
    return top_buyers_frame(t.objects, t.acquisitions, k)


# ---------------------------------------------------------------- IPOs


def ipo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPOs per listing year and country, the date parsed from any accepted shape."""
    t = Tables(spark, data_dir)
    ipos = (
        once_per_id(t.ipos)
        .select("object_id", parse_date_any("public_at").alias("d"))
        .where(F.col("d").isNotNull())
    )
    objs = current_objects(t.objects).select(F.col("entity_id").alias("object_id"), "country_code")
    return (
        ipos.join(objs, "object_id")
        .groupBy(F.year("d").alias("year"), "country_code")
        .agg(F.count(F.lit(1)).alias("ipo_count"))
        .orderBy(F.col("year").asc(), F.col("ipo_count").desc(), F.col("country_code").asc_nulls_last())
    )


def ipo_proceeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPO count and local-currency proceeds per year and country, ISO-shaped dates only."""
    t = Tables(spark, data_dir)
    ipos = (
        once_per_id(t.ipos)
        .select("object_id", "raised_amount", iso_date_only("public_at").alias("d"), "public_at")
        .where(F.col("public_at").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
    )
    objs = current_objects(t.objects).select(F.col("entity_id").alias("object_id"), "country_code")
    return (
        ipos.join(objs, "object_id")
        .groupBy(F.year("d").alias("year"), "country_code")
        .agg(F.count(F.lit(1)).alias("ipo_count"), F.sum("raised_amount").alias("raised_local_sum"))
        .orderBy(F.col("year").asc(), F.col("ipo_count").desc(), F.col("country_code").asc_nulls_last())
    )


def parse_public_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every IPO row with its listing date parsed from any of the three accepted shapes."""
    ipos = Tables(spark, data_dir).ipos
    return ipos.select("id", "public_at", parse_date_any("public_at").alias("public_date"))


def preview_tables(spark: SparkSession, data_dir: str, table: str = "objects", n: int = 10) -> DataFrame:
    """Up to n rows of a warehouse table for a quick look (a sampling limit is the feature)."""
    return Tables(spark, data_dir).table(table).limit(n)


# ---------------------------------------------------------------- result SQL (DuckDB)
#
# Plain-SQL statements of what several reports return, over the raw tables registered
# under their names. They use the OR join and window functions directly, so they check
# the DataFrame forms (exploded keys, pre-aggregation, two-phase reduction) independently.

OBJECT_COLUMNS = (
    "id, entity_type, entity_id, parent_id, name, normalized_name, permalink, category_code, status, founded_at, "
    "closed_at, domain, homepage_url, twitter_username, logo_url, logo_width, logo_height, short_description, "
    "description, overview, tag_list, country_code, state_code, city, region, first_investment_at, "
    "last_investment_at, investment_rounds, invested_companies, first_funding_at, last_funding_at, funding_rounds, "
    "funding_total_usd, first_milestone_at, last_milestone_at, milestones, relationships, created_by, created_at, "
    "updated_at"
)

CURRENT_OBJECTS_SQL = (
    "SELECT * FROM objects QUALIFY row_number() OVER (PARTITION BY id ORDER BY "
    "coalesce(updated_at, TIMESTAMP '1900-01-01') DESC, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in OBJECT_COLUMNS.split(", "))
    + ") = 1"
)

ROUNDS_ONCE_SQL = "SELECT * FROM funding_rounds QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1"

COUNTRY_YEAR_LEADERS_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}), r AS ({ROUNDS_ONCE_SQL}),
j AS (
  SELECT CAST(year(r.funded_at) AS INTEGER) AS year,
         coalesce(nullif(o.country_code, ''), 'UNK') AS country, r.raised_amount_usd
  FROM r JOIN o ON (r.object_id = o.id OR r.object_id = o.entity_id)
  WHERE r.funded_at IS NOT NULL AND year(r.funded_at) >= 2005
    AND r.raised_amount_usd IS NOT NULL AND r.raised_amount_usd > 0
),
g AS (
  SELECT year, country, count(*) AS deals, CAST(sum(raised_amount_usd) AS DECIMAL(34,4)) AS raised_usd,
         CAST(sum(raised_amount_usd) / count(*) AS DOUBLE) AS avg_raised
  FROM j GROUP BY year, country
)
SELECT year, country, deals, raised_usd, avg_raised FROM g
QUALIFY row_number() OVER (PARTITION BY year ORDER BY raised_usd DESC, country ASC) <= 10
ORDER BY year, raised_usd DESC, country
"""

RAISED_BY_YEAR_SQL = f"""
WITH r AS ({ROUNDS_ONCE_SQL})
SELECT CAST(year(funded_at) AS INTEGER) AS year, CAST(sum(raised_amount_usd) AS DECIMAL(34,4)) AS raised_usd
FROM r GROUP BY 1 ORDER BY 1 NULLS LAST
"""

ROUND_STATS_BY_TYPE_SQL = f"""
WITH r AS ({ROUNDS_ONCE_SQL})
SELECT funding_round_type, count(*) AS n,
       CAST(round(avg(raised_amount_usd), 8) AS DECIMAL(28,8)) AS avg_usd,
       min(raised_amount_usd) AS min_usd, max(raised_amount_usd) AS max_usd
FROM r GROUP BY 1 ORDER BY n DESC, funding_round_type NULLS LAST
"""

COMPANY_FUNDING_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}), r AS ({ROUNDS_ONCE_SQL})
SELECT o.id AS entity_id, any_value(o.name) AS name, any_value(o.country_code) AS country_code,
       CAST(sum(r.raised_amount_usd) AS DECIMAL(34,4)) AS total_raised_usd, count(*) AS rounds_count, max(r.funded_at) AS last_round_at
FROM r JOIN o
  ON lower(replace(trim(r.object_id, ' '), chr(160), '')) = lower(replace(trim(o.id, ' '), chr(160), ''))
GROUP BY o.id
"""

NORM_ID_DUCKDB = "lower(regexp_replace(replace(trim({x}, ' '), chr(160), ''), '[\\x00-\\x1F\\x7F]', '', 'g'))"

TOP_INVESTORS_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}),
named AS (
  SELECT id, entity_id, coalesce(nullif(trim(name, ' '), ''), nullif(trim(permalink, ' '), ''),
         nullif(trim(normalized_name, ' '), ''), nullif(trim(domain, ' '), '')) AS dn
  FROM o
),
d AS (
  SELECT {NORM_ID_DUCKDB.format(x="investor_object_id")} AS investor_id, count(*) AS deals
  FROM investments GROUP BY 1
),
by_id AS (SELECT {NORM_ID_DUCKDB.format(x="id")} AS k, arg_min(dn, id) AS nm FROM named WHERE dn IS NOT NULL GROUP BY 1),
by_num AS (SELECT trim(entity_id, ' ') AS k, arg_min(dn, id) AS nm FROM named WHERE dn IS NOT NULL GROUP BY 1)
SELECT d.investor_id,
       coalesce(a.nm, b.nm,
         CASE left(d.investor_id, 1)
           WHEN 'f' THEN 'Financial org ' || split_part(d.investor_id, ':', 2)
           WHEN 'c' THEN 'Company ' || split_part(d.investor_id, ':', 2)
           WHEN 'p' THEN 'Person ' || split_part(d.investor_id, ':', 2)
           ELSE d.investor_id END) AS investor_name,
       d.deals
FROM d LEFT JOIN by_id a ON a.k = d.investor_id
       LEFT JOIN by_num b ON b.k = split_part(d.investor_id, ':', 2)
"""

COUNTRIES_RAISED_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}), r AS ({ROUNDS_ONCE_SQL})
SELECT coalesce(nullif(o.country_code, ''), 'UNK') AS country, CAST(sum(r.raised_amount_usd) AS DECIMAL(34,4)) AS raised_usd
FROM r JOIN investments i ON i.funding_round_id = r.funding_round_id
       JOIN o ON (r.object_id = o.id OR r.object_id = o.entity_id)
WHERE r.funded_at BETWEEN DATE '2005-01-01' AND DATE '2015-12-31'
GROUP BY 1 ORDER BY raised_usd DESC NULLS FIRST, country LIMIT 10
"""

TOP_ACQUIRERS_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}),
a AS (SELECT * FROM acquisitions QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT coalesce(nullif(b.name, ''), nullif(b.permalink, ''), b.entity_id) AS buyer,
       count(*) AS deals, CAST(sum(a.price_amount) AS DECIMAL(34,4)) AS total_price
FROM a JOIN o b ON b.entity_id = a.acquiring_object_id
       JOIN o t ON t.entity_id = a.acquired_object_id
GROUP BY 1 ORDER BY deals DESC, buyer LIMIT 20
"""

IPO_COUNTS_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}),
i AS (SELECT object_id, trim(public_at, ' ') AS s FROM ipos QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
d AS (
  SELECT object_id, coalesce(
    CASE WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
         THEN try_strptime(left(s, 10), '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(s, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(s, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(s, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_strptime(s, '%Y/%m/%d') END
  ) AS dt FROM i
)
SELECT CAST(year(d.dt) AS INTEGER) AS year, o.country_code, count(*) AS ipo_count
FROM d JOIN o ON o.entity_id = d.object_id
WHERE d.dt IS NOT NULL
GROUP BY 1, 2 ORDER BY year, ipo_count DESC, country_code NULLS LAST
"""

INVESTOR_TYPE_MIX_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}), r AS ({ROUNDS_ONCE_SQL})
SELECT coalesce(nullif(o.entity_type, ''), 'Unknown') AS investor_type, count(*) AS deals
FROM investments i JOIN r ON r.funding_round_id = i.funding_round_id
     JOIN o ON o.id = i.investor_object_id
GROUP BY 1 ORDER BY deals DESC, investor_type
"""

TOTAL_RAISED_BY_COUNTRY_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}), r AS ({ROUNDS_ONCE_SQL}),
j AS (
  SELECT DISTINCT r.id, coalesce(nullif(o.country_code, ''), 'UNK') AS country, r.raised_amount_usd
  FROM r JOIN o ON (r.object_id = o.id OR r.object_id = o.entity_id)
)
SELECT country, CAST(sum(raised_amount_usd) AS DECIMAL(34,4)) AS raised_usd FROM j
GROUP BY 1 ORDER BY raised_usd DESC NULLS LAST, country LIMIT 20
"""

LATEST_ROUNDS_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}), r AS ({ROUNDS_ONCE_SQL})
SELECT r.funded_at, o.name, r.funding_round_type, r.raised_amount_usd
FROM r JOIN o ON o.entity_id = trim(r.object_id, ' ')
ORDER BY r.funded_at DESC NULLS FIRST, r.id, o.id LIMIT 20
"""

ROUND_STATS_BY_YEAR_SQL = f"""
WITH r AS ({ROUNDS_ONCE_SQL})
SELECT CAST(year(funded_at) AS INTEGER) AS year, count(*) AS rounds_cnt,
       CAST(round(avg(raised_amount_usd), 8) AS DECIMAL(28,8)) AS avg_raised_usd,
       min(raised_amount_usd) AS min_raised_usd, max(raised_amount_usd) AS max_raised_usd
FROM r GROUP BY 1 ORDER BY 1 NULLS LAST
"""

AVG_ROUND_BY_TYPE_SQL = f"""
WITH r AS ({ROUNDS_ONCE_SQL})
SELECT funding_round_type, count(*) AS rounds_cnt,
       CAST(round(avg(raised_amount_usd), 8) AS DECIMAL(28,8)) AS avg_usd
FROM r GROUP BY 1 ORDER BY avg_usd DESC NULLS LAST, funding_round_type NULLS LAST
"""

TOP_ROUND_TYPES_SQL = f"""
WITH r AS ({ROUNDS_ONCE_SQL})
SELECT funding_round_type, CAST(sum(raised_amount_usd) AS DECIMAL(34,4)) AS raised_usd
FROM r GROUP BY 1 ORDER BY raised_usd DESC NULLS LAST, funding_round_type NULLS LAST
"""

RECENT_OBJECTS_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL})
SELECT name, country_code, updated_at FROM o WHERE country_code = 'USA'
ORDER BY updated_at DESC NULLS FIRST, id LIMIT 20
"""

TOP_CITIES_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL})
SELECT city, count(*) AS companies FROM o WHERE city IS NOT NULL AND city <> ''
GROUP BY city ORDER BY companies DESC, city LIMIT 10
"""

DERIVED_FOUNDED_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL})
SELECT *, coalesce(founded_at, least(
    nullif(first_milestone_at, DATE '1900-01-01'),
    nullif(first_funding_at, DATE '1900-01-01'),
    nullif(CAST(created_at AS DATE), DATE '1900-01-01'))) AS derived_founded_at
FROM o
"""

YOUNGEST_COMPANIES_SQL = f"""
WITH d AS ({DERIVED_FOUNDED_SQL})
SELECT name, derived_founded_at, country_code FROM d WHERE derived_founded_at IS NOT NULL
ORDER BY derived_founded_at DESC, id LIMIT 20
"""

MISSING_FOUNDED_SHARE_SQL = f"""
WITH d AS ({DERIVED_FOUNDED_SQL})
SELECT count(*) AS n,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE founded_at IS NULL) AS DOUBLE) / count(*) END AS missing_share,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE derived_founded_at IS NULL) AS DOUBLE) / count(*) END
         AS missing_after_derivation_share
FROM d WHERE starts_with(id, 'c:')
"""

AVG_ROUND_BY_COUNTRY_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}), r AS ({ROUNDS_ONCE_SQL})
SELECT o.country_code, count(*) AS rounds_cnt,
       CAST(round(avg(r.raised_amount_usd), 8) AS DECIMAL(28,8)) AS avg_raised_usd
FROM r JOIN o ON o.entity_id = trim(r.object_id, ' ')
GROUP BY 1 ORDER BY avg_raised_usd DESC NULLS LAST, country_code NULLS LAST LIMIT 20
"""

SERIAL_FUNDRAISERS_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}), r AS ({ROUNDS_ONCE_SQL})
SELECT o.name, count(*) AS rounds_cnt, CAST(sum(r.raised_amount_usd) AS DECIMAL(34,4)) AS total_raised_usd
FROM r JOIN o ON o.entity_id = trim(r.object_id, ' ')
GROUP BY o.name HAVING count(*) > 5
ORDER BY total_raised_usd DESC NULLS LAST, o.name NULLS LAST LIMIT 20
"""

TOP_BUYERS_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}),
a AS (SELECT * FROM acquisitions QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT coalesce(nullif(b.name, ''), b.id) AS buyer, count(*) AS deals
FROM a JOIN o b ON b.id = a.acquiring_object_id JOIN o t ON t.id = a.acquired_object_id
GROUP BY 1 ORDER BY deals DESC, buyer LIMIT 10
"""

TOP_ACQUIRERS_NORMALIZED_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}),
a AS (SELECT * FROM acquisitions QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT coalesce(nullif(b.name, ''), nullif(b.permalink, ''), b.id) AS buyer,
       count(*) AS deals, CAST(sum(a.price_amount) AS DECIMAL(34,4)) AS total_price
FROM a JOIN o b ON lower(replace(b.id, chr(160), '')) = lower(replace(trim(a.acquiring_object_id, ' '), chr(160), ''))
       JOIN o t ON lower(replace(t.id, chr(160), '')) = lower(replace(trim(a.acquired_object_id, ' '), chr(160), ''))
GROUP BY 1 ORDER BY deals DESC, buyer LIMIT 20
"""

IPO_PROCEEDS_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}),
i AS (SELECT * FROM ipos QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT CAST(year(CAST(i.public_at AS DATE)) AS INTEGER) AS year, o.country_code, count(*) AS ipo_count,
       CAST(sum(i.raised_amount) AS DECIMAL(34,4)) AS raised_local_sum
FROM i JOIN o ON o.entity_id = i.object_id
WHERE regexp_full_match(i.public_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
GROUP BY 1, 2 ORDER BY year, ipo_count DESC, country_code NULLS LAST
"""

FUNDING_VS_ACQUISITIONS_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}), r AS ({ROUNDS_ONCE_SQL}),
a AS (SELECT * FROM acquisitions QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
f AS (
  SELECT o.id, coalesce(nullif(any_value(o.name), ''), o.id) AS company_name, sum(r.raised_amount_usd) AS total_raised
  FROM r JOIN o ON (r.object_id = o.id OR r.object_id = o.entity_id)
  GROUP BY o.id HAVING sum(r.raised_amount_usd) > 0
),
t AS (
  SELECT a.acquired_object_id AS id, count(*) AS n FROM a
  WHERE EXISTS (SELECT 1 FROM o WHERE o.id = a.acquiring_object_id) GROUP BY 1
)
SELECT f.company_name, CAST(f.total_raised AS DECIMAL(34,4)) AS total_raised, coalesce(t.n, 0) AS acquisitions_as_target
FROM f LEFT JOIN t ON t.id = f.id
"""

INVESTOR_ACTIVITY_BY_YEAR_SQL = f"""
WITH r AS ({ROUNDS_ONCE_SQL})
SELECT CAST(year(r.funded_at) AS INTEGER) AS year, {NORM_ID_DUCKDB.format(x="i.investor_object_id")} AS investor_id,
       count(*) AS deals
FROM investments i JOIN r ON r.funding_round_id = i.funding_round_id
GROUP BY 1, 2 ORDER BY year NULLS LAST, deals DESC, investor_id NULLS LAST
"""

TOP_INVESTORS_BY_YEAR_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}), r AS ({ROUNDS_ONCE_SQL}),
j AS (SELECT i.investor_object_id, r.funded_at, r.raised_amount_usd
      FROM investments i JOIN r ON r.funding_round_id = i.funding_round_id),
top AS (SELECT investor_object_id FROM j GROUP BY 1 ORDER BY count(*) DESC, investor_object_id NULLS LAST LIMIT 5)
SELECT CAST(year(j.funded_at) AS INTEGER) AS year, coalesce(nullif(o.name, ''), o.id) AS investor,
       CAST(sum(j.raised_amount_usd) AS DECIMAL(34,4)) AS raised_usd
FROM j JOIN top ON top.investor_object_id = j.investor_object_id
       JOIN o ON o.id = j.investor_object_id
GROUP BY 1, 2 ORDER BY year NULLS LAST, raised_usd DESC NULLS FIRST, investor
"""

ROUND_SIZES_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}), r AS ({ROUNDS_ONCE_SQL})
SELECT r.raised_amount_usd
FROM r JOIN investments i ON i.funding_round_id = r.funding_round_id
       JOIN o ON (r.object_id = o.id OR r.object_id = o.entity_id)
WHERE r.funding_round_type ILIKE 'series_a' AND r.raised_amount_usd > 0 AND o.country_code = 'USA'
"""

TOP_FUNDED_COMPANIES_SQL = f"""
WITH c AS ({COMPANY_FUNDING_SQL})
SELECT name, total_raised_usd, rounds_count, last_round_at FROM c
ORDER BY total_raised_usd DESC NULLS LAST, entity_id LIMIT 20
"""

INVESTOR_LEADERBOARD_SQL = f"""
WITH t AS ({TOP_INVESTORS_SQL})
SELECT investor_id, investor_name, deals FROM t ORDER BY deals DESC, investor_id NULLS LAST LIMIT 20
"""

PARSE_PUBLIC_DATES_SQL = """
WITH i AS (SELECT id, public_at, trim(public_at, ' ') AS s FROM ipos)
SELECT id, public_at, CAST(coalesce(
    CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN try_strptime(left(s, 10), '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(s, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(s, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(s, '%Y/%m/%d') END
  ) AS DATE) AS public_date
FROM i
"""

INVESTOR_TYPE_SHARE_SQL = f"""
WITH m AS ({INVESTOR_TYPE_MIX_SQL})
SELECT investor_type, deals, 100.0 * deals / sum(deals) OVER () AS share_pct FROM m
ORDER BY deals DESC, investor_type
"""

"""CSV staging reads, typed casts, and single-file CSV exports.

Reading keeps the warehouse dump conventions: columns are taken by position (header
names ignored), an unquoted empty field is NULL while a quoted empty field is '',
doubled quotes escape, fields may span lines, and padding is kept. A malformed line
fails the read. Writing mirrors them for exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _joined(lines: str, order: str) -> Column:
    """The texts of a group in their order, with a line break between them."""
    found = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), F.col(lines).alias("text"))))
    return F.array_join(F.transform(found, lambda x: x["text"]), "\n")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``(record)``: every record of CSV files but each file's first one, the header, as text.

    A file is read by many tasks, one for each chunk that Spark splits it into. A line starts a record if
    an even number of quotes stands before it in its file; the quotes are counted per chunk first, and
    summed up over the chunks. Records that cross from one chunk into the next are put together at the end.
    Empty lines between records are skipped, and a quoted field that never ends fails the read.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    quotes = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).cast("long")
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    lines = text.select(*place, F.monotonically_increasing_id().alias("at"), "value", quotes.alias("quotes"))

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    chunks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("n"))
    chunks = chunks.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    to_here = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.join(chunks, ["file", "block"])
    lines = lines.withColumn("starts", (F.col("before") + F.sum("quotes").over(to_here) - F.col("quotes")) % 2 == 0)
    lines = lines.where(~F.col("starts") | ~F.col("value").isin("", "\r"))
    lines = lines.withColumn("number", F.count_if("starts").over(to_here))  # 0: the record began in an earlier chunk
    parts = lines.groupBy("file", "block", "number").agg(_joined("value", "at").alias("record"), F.sum("quotes").alias("quotes"))
    parts = parts.withColumn("header", (F.col("block") == 0) & (F.col("number") == 1))

    crossing = (F.col("number") == 0) | (F.col("quotes") % 2 == 1)
    in_file = Window.partitionBy("file").orderBy("block", "number").rowsBetween(Window.unboundedPreceding, 0)
    cut = parts.where(crossing).withColumn("number", F.count_if(F.col("number") > 0).over(in_file))
    cut = cut.groupBy("file", "number").agg(_joined("record", "block").alias("record"), F.sum("quotes").alias("quotes"), F.bool_or("header").alias("header"))
    ended = F.when(F.col("quotes") % 2 == 0, F.col("record")).otherwise(F.raise_error(F.concat(F.lit("a quoted field never ends in "), "file")))
    whole = parts.where(~crossing).select("record", "header").union(cut.select(ended.alias("record"), "header"))
    return whole.where("not header").select(F.regexp_replace("record", "\r$", "").alias("record"))


def read_staging_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All-text DataFrame of a CSV dump, columns by position (one header line per file).

    Large files are read in parallel, also where fields hold line breaks (see ``csv_records``). For that,
    quotes may stand only around fields and, doubled, inside quoted ones.
    """
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    options = {
        "quote": '"',
        "escape": '"',
        "nullValue": "\u0000",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxColumns": str(max(20480, len(columns))),
        "mode": "FAILFAST",
    }
    return csv_records(spark, path).select(F.from_csv("record", schema, options).alias("row")).select("row.*")


def _cast_one(c: Column, name: str, target: T.DataType, strict: bool) -> Column:
    if isinstance(target, T.StringType):
        return c
    filled = F.nullif(c, F.lit(""))
    if isinstance(target, T.DateType):
        casted = F.try_to_date(filled, "yyyy-MM-dd")
    elif isinstance(target, T.BooleanType):
        casted = filled.try_cast("boolean")
    else:
        casted = filled.try_cast(target)
    if not strict:
        return casted
    bad = filled.isNotNull() & casted.isNull()
    msg = F.concat(F.lit(f"cannot cast column {name}: "), filled)
    return F.when(bad, F.raise_error(msg).cast(target)).otherwise(casted)


def cast_columns(df: DataFrame, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Cast an all-text staging copy to ``schema``: '' becomes NULL for every non-text
    column, text columns keep '' and padding. With ``strict`` a non-empty value that
    does not parse fails the job (``raise_error``, no extra pass); otherwise it
    becomes NULL."""
    return df.select(*[_cast_one(F.col(f.name), f.name, f.dataType, strict).alias(f.name) for f in schema.fields])


def csv_writer(df: DataFrame):
    """A CSV writer for exports: UTF-8, header, NULL as an empty unquoted field, '' as a
    quoted empty field, padding kept, quotes doubled, ISO dates."""
    return (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .option("encoding", "UTF-8")
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def export_csv(df: DataFrame, path: str) -> str:
    """Write a bounded, ordered result as exactly one CSV file at ``path``.

    The rows are numbered as they come and written in that order from one partition into a
    scratch folder next to the target, the part file is renamed into place and the scratch folder,
    made here, is removed. Only for bounded results such as top-k reports.
    """
    spark = df.sparkSession
    scratch = path.rstrip("/") + ".parts"
    one = df.withColumn("__at", F.monotonically_increasing_id()).repartition(1).sortWithinPartitions("__at").drop("__at")
    csv_writer(one).mode("errorifexists").csv(scratch)
    fs, sp = _fs(spark, scratch)
    parts = [s.getPath() for s in fs.listStatus(sp) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {scratch}, found {len(parts)}")
    _, target = _fs(spark, path)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move export into {path}")
    fs.delete(sp, True)
    return path

"""Quality rules whose cut-offs follow each language and source.

Every document gets a few measures of its text.  Two plain rules reject very
short and self-repeating texts.  For the rest, the measures of each language
and source are summed up in quantile sketches: counts per logarithmic bucket,
which merge by addition, so small groups borrow the sketch of their language
or of the whole corpus.  A document is rejected when a measure lies far
outside what is usual in its group.

Everything is built from Spark's own functions and runs inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.components import with_rows
from eventlens.session import fresh_dir

BLANK = r"[\x20\x09-\x0D]"
WORD_SIGN = r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Widest accepted distance above and below the median, as a multiple of the
# distance from there to the outer quantile; `slack` is the least distance, for
# groups whose texts are nearly all the same.  One repeated line in three is
# common in short good texts.
REACH = 4.0
OUTER = 0.9
SLACK = {"symbol_share": 0.02, "word_length": 1.0, "line_repeats": 0.35, "echo_share": 0.06}

BUCKET_GROWTH = 1.02
SMALLEST = 1e-4
MIN_GROUP = 200


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def word_list(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.filter(F.split(text, BLANK + "+"), lambda word: word != "")


def repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more."""
    def spread(order: Column) -> Column:
        same = lambda x, i: F.get(order, i - 1)["hash"].eqNullSafe(x["hash"]) | F.get(order, i + 1)["hash"].eqNullSafe(x["hash"])
        return F.sort_array(F.transform(F.filter(order, same), lambda x: x["at"]))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda at, i: F.least(F.coalesce(F.get(places, i + 1) - at, F.lit(REPEAT_WINDOW)),
                                                          F.lit(REPEAT_WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    def count(windows: Column) -> Column:
        order = F.sort_array(F.transform(windows, lambda value, i: F.struct(value.alias("hash"), i.alias("at"))))
        return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("bigint"))
                .otherwise(bind(bind(order, spread), covered)))

    def double(size: int):
        # a run's hash joins those of its halves; each word is shifted by its place
        return lambda hashes: F.transform(hashes, lambda x, i: x.bitwiseXOR(F.shiftleft(F.get(hashes, i + size), size)))

    def windows(hashes: Column) -> Column:
        runs = bind(bind(bind(hashes, double(1)), double(2)), double(4))
        return F.slice(runs, 1, F.size(hashes) - REPEAT_WINDOW + 1)  # without those that pass the end

    return F.when(F.size(words) < REPEAT_WINDOW, F.lit(0).cast("bigint")).otherwise(
        bind(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: bind(windows(hashes), count)))


def echoed_words(words: Column) -> Column:
    """Words equal to the word before."""
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1))).cast("bigint")


def text_measures(text: Column) -> Column:
    """One struct of counts per text; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_SIGN))
    of_lines = bind(lines, lambda all_: F.struct(
        F.size(all_).cast("bigint").alias("n_lines"),
        (F.size(all_) - F.size(F.array_distinct(all_))).cast("bigint").alias("n_dup_lines")))
    of_words = bind(word_list(text), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"), repeated_words(words).alias("n_repeat_words"),
        echoed_words(words).alias("n_echo_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars")))
    return F.struct(
        of_words.alias("words"), of_lines.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("bigint").alias("n_symbols"))


def measured(docs: DataFrame, key: str) -> DataFrame:
    """``key``, ``lang``, ``source`` with the counts and the plain rules' verdict."""
    found = docs.select(key, "lang", "source", text_measures(F.col("text")).alias("m"))
    counts = found.select(key, "lang", "source", "m.words.n_words", "m.words.word_chars", "m.n_symbols",
                          "m.lines.n_dup_lines", "m.words.n_repeat_words", "m.words.n_echo_words", "m.lines.n_lines")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counts.withColumn("base_failed", failed)


def rates() -> dict[str, Column]:
    """The measures that are held against a document's group."""
    return {"symbol_share": F.try_divide(F.col("n_symbols"), F.col("word_chars")),
            "word_length": F.try_divide(F.col("word_chars"), F.col("n_words")),
            "line_repeats": F.try_divide(F.col("n_dup_lines"), F.col("n_lines")),
            "echo_share": F.try_divide(F.col("n_echo_words"), F.col("n_words"))}


def sketches(counts: DataFrame) -> DataFrame:
    """Documents per language, source, measure and bucket (``level`` 0), and the
    same merged per language (1) and over all (2)."""
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), rate.alias("value"))
                                 for name, rate in rates().items())))
    bucket = F.round(F.log(F.greatest(F.col("v.value"), F.lit(SMALLEST))) / F.log(F.lit(BUCKET_GROWTH))).cast("int")
    base = (counts.where(~F.col("base_failed")).select("lang", "source", values.alias("v"))
            .groupBy("lang", "source", "v.measure", bucket.alias("bucket")).agg(F.count("*").alias("n")))
    levels = [base.withColumn("level", F.lit(0))]
    for level, lang in ((1, F.col("lang")), (2, F.lit(None).cast("string"))):
        levels.append(base.groupBy(lang.alias("lang"), "measure", "bucket").agg(F.sum("n").alias("n"))
                      .select("lang", F.lit(None).cast("string").alias("source"), "measure", "bucket", "n",
                              F.lit(level).alias("level")))
    return reduce(DataFrame.unionByName, levels)


def fences(sketch: DataFrame) -> DataFrame:
    """Accepted range of each measure per sketch, from its median and outer quantiles."""
    group = ["level", "lang", "source", "measure"]
    ordered = Window.partitionBy(*group).orderBy("bucket")
    value = F.when(F.col("value") <= SMALLEST * BUCKET_GROWTH, F.lit(0.0)).otherwise(F.col("value"))
    ranked = (sketch.withColumn("upto", F.sum("n").over(ordered))
              .withColumn("total", F.sum("n").over(Window.partitionBy(*group)))
              .withColumn("value", F.pow(F.lit(BUCKET_GROWTH), F.col("bucket"))).withColumn("value", value))
    at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("value")))
    slack = F.create_map(*(F.lit(x) for pair in SLACK.items() for x in pair))[F.col("measure")]
    return (ranked.groupBy(*group).agg(F.max("total").alias("total"), at(1 - OUTER).alias("lower"),
                                       at(0.5).alias("middle"), at(OUTER).alias("upper"))
            .withColumn("low", F.col("middle") - F.greatest(REACH * (F.col("middle") - F.col("lower")), slack))
            .withColumn("high", F.col("middle") + F.greatest(REACH * (F.col("upper") - F.col("middle")), slack))
            .groupBy("level", "lang", "source")
            .agg(F.max("total").alias("total"),
                 F.map_from_entries(F.collect_list(F.struct("measure", F.struct("low", "high")))).alias("range")))


def judge(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts and verdict of every document.

    Columns: doc_id (or ``key``), n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept.  Null and empty texts have no words and
    fail.  A null language or source is a group of its own.  Repeated rows are
    judged each; further columns of ``docs`` are ignored.  An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    stored = fresh_dir(spark, "text-measures")
    measured(docs, key).write.parquet(stored)  # the texts are read and measured once
    counts = spark.read.parquet(stored)
    limits = fences(sketches(counts))
    level = lambda n, *names: limits.where((F.col("level") == n) & ((F.col("total") >= MIN_GROUP) | (n == 2))).select(
        *(F.col(name).alias(f"{name}_{n}") for name in names), F.col("range").alias(f"range_{n}"))
    joined = (counts
              .join(level(0, "lang", "source"), F.col("lang").eqNullSafe(F.col("lang_0"))
                    & F.col("source").eqNullSafe(F.col("source_0")), "left")
              .join(level(1, "lang"), F.col("lang").eqNullSafe(F.col("lang_1")), "left")
              .join(F.broadcast(level(2)), F.lit(True), "left"))  # a single row
    accepted = F.coalesce("range_0", "range_1", "range_2")
    usual = reduce(Column.__and__, (rate.between(accepted[name]["low"], accepted[name]["high"])
                                    for name, rate in rates().items()))
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(True))
    return joined.select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", kept.alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    Each row is judged by its own text, whatever its doc_id.
    """
    rows = with_rows(docs, "judged")
    return rows.join(judge(rows, "__row").where(~F.col("kept")).select("__row"), "__row", "left_anti").drop("__row")

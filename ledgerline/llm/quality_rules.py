"""Quality rules whose limits adapt to each language and source.

Each document gets a few counts, all computed with DataFrame functions inside its own row.
A mergeable quantile sketch per language and source summarises how the counts usually look
there; a document is rejected when it lies far outside. Nothing but the sketches is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared_tables import read_documents, stored

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Measured share -> smallest distance from the middle half that can count as unusual. It
#: keeps sources whose documents are nearly identical from rejecting small deviations.
MEASURES = {"symbols": 0.05, "duplicate_lines": 0.5, "repeated_words": 0.35, "word_length": 2.0}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the word, symbol, line and repetition counts of ``text`` (null: no words).

    ``n_repeat_words`` counts the words covered by three-word windows that occur at least
    twice in the text: windows are sorted by hash inside the row, equal neighbours are
    repeated ones, and overlapping windows count each word once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    df = docs.withColumns({
        "words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN)),
        "lines": F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long")})
    df = df.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "windows": F.when(F.size("words") >= 3, F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"),
                               i.alias("at")))))})
    df = df.withColumn("starts", F.sort_array(F.transform(F.filter(
        "windows", lambda w, i: (w["h"] == F.get("windows", i - 1)["h"]) | (w["h"] == F.get("windows", i + 1)["h"])),
        lambda w: w["at"])))
    covered = F.transform("starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - at, F.lit(3))))
    return (df.withColumn("n_repeat_words", F.coalesce(_total(covered), F.lit(0)).cast("long"))
            .drop("words", "lines", "windows", "starts"))


def base_failed() -> Column:
    """The fixed part: under 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _measures() -> dict[str, Column]:
    share = lambda a, b: (F.col(a) / F.greatest(F.col(b), F.lit(1))).cast("double")
    return {"symbols": share("n_symbols", "word_chars"), "duplicate_lines": share("n_dup_lines", "n_lines"),
            "repeated_words": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words")}


def source_limits(counted: DataFrame, width: float = 6.0) -> DataFrame:
    """Per language and source: the lowest and highest usual value of each measure.

    The limits lie ``width`` interquartile ranges outside the quartiles, and further out the
    fewer documents a source has, as few documents say little about its range: twice as far
    for ten of them. Without any usual document there are no limits.
    """
    # Nulls instead of a filter, which Spark would move to where the counts are worked out.
    usual = {k: F.when(~base_failed(), c).alias(k) for k, c in _measures().items()}
    sketches = (counted.select("lang", "source", *usual.values()).groupBy("lang", "source")
                .agg(F.count("symbols").alias("n"), *[F.kll_sketch_agg_double(k).alias(k) for k in MEASURES]))
    sketches = stored(sketches, "quantile-sketches")
    wider = 1 + 10 / F.greatest("n", F.lit(1))
    limits = []
    for k, least in MEASURES.items():
        own = F.when(F.col("n") > 0, F.col(k))
        low, high = (F.kll_sketch_get_quantile_double(own, F.lit(q)) for q in (0.25, 0.75))
        reach = wider * F.greatest(width * (high - low), F.lit(least))
        limits += [(low - reach).alias(f"low_{k}"), (high + reach).alias(f"high_{k}")]
    return sketches.select("lang", "source", *limits)


def judge(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """Add base_failed and kept to rows that have their counts."""
    limits = limits.withColumnsRenamed({"lang": "limit_lang", "source": "limit_source"})
    joined = counted.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang"))
                          & F.col("source").eqNullSafe(F.col("limit_source")), "left")
    unusual = F.lit(False)
    for k, c in _measures().items():
        unusual = unusual | F.coalesce(~c.between(F.col(f"low_{k}"), F.col(f"high_{k}")), F.lit(False))
    # A sum, not a conjunction: Spark would move a part on the counts alone below the join, as a
    # filter that works the counts out again for every use.
    faults = base_failed().cast("int") + unusual.cast("int")
    return (joined.withColumn("base_failed", base_failed())
            .withColumn("kept", faults == 0)
            .drop(*limits.columns))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their own columns only.

    Null and empty texts fail (no words). Null languages and sources form groups of their
    own. Repeated rows are judged alike. An empty table stays empty. Columns that share a
    name with a count are kept as they are.
    """
    counted = with_counts(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                                      "text", "lang", "source"))
    counts = counted.select("lang", "source", "n_lines", *COUNTS)
    return judge(counted, source_limits(counts)).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the counts, whether the fixed part fails it, and whether it is kept."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    counted = stored(with_counts(docs).drop("text"), "quality-counts")
    return judge(counted, source_limits(counted)).select("doc_id", *COUNTS, "base_failed", "kept")

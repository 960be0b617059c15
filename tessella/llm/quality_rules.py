"""Quality rules whose cutoffs come with a guarantee: in every stratum, few good documents are rejected.

A rule says "reject when this measure is above its cutoff".  One part of the labelled documents
proposes cutoffs of growing strictness; the other part, the holdout, tests each proposal.  Its
false rejections must be so few that, if the true rate were above the allowed risk, so
few would hardly ever occur (an exact binomial bound).  The error probability is divided by the
number of proposals tested (Bonferroni), so that the guarantee holds for all strata at once,
whichever proposals are then chosen.  Everything here is built-in Spark functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessella.llm.batches import stored
from tessella.session import read_table

_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 8


def _joined_hashes(hashes: Column, step: int) -> Column:
    """Hashes of stretches twice as long: each with the one ``step`` places on."""
    n = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, step + 1, n), lambda a, b: F.xxhash64(a, b))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts (bigint) for quality rules; columns of these names are replaced, and null texts have no words.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: characters out of ``#*$%&|<>``; ``n_lines``: lines with
    a word; ``n_dup_lines``: those equal to an earlier line; ``n_repeat_words``: words in stretches of eight that
    occur at least twice in the text, the first one included (compared by 64-bit hashes).
    """
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in names)).alias("row"),
        F.array_remove(F.split(whole, _SPACE), "").alias("words"), lines.alias("lines"),
        F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"))
    rows = rows.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("windows"))
    for step in (1, 2, 4):  # stretches of 2, 4 and 8 words
        rows = rows.withColumn("windows", _joined_hashes(F.col("windows"), step))
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("placed", F.when(repeats, placed))
    same = lambda i, x: F.coalesce(F.get("placed", i)["hash"] == x["hash"], F.lit(False))
    starts = F.array_sort(F.transform(F.filter("placed", lambda x, i: same(i - 1, x) | same(i + 1, x)), lambda x: x["at"]))
    # Overlapping stretches count each word once.
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), lambda seen, at: F.struct(
        (seen["words"] + at + _WINDOW - F.greatest(at, seen["end"])).alias("words"), (at + _WINDOW).alias("end")), lambda seen: seen["words"])
    return rows.select(
        "row.*", F.size("words").cast("bigint").alias("n_words"), F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols", F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The probability of at most ``k`` events in ``n`` trials of probability ``p``; 1 where ``k`` reaches the expected number.

    Terms are carried as logarithms, so that they do not vanish for large ``n``.
    """
    odds = p / (1 - p)
    start = F.struct((n * F.log(F.lit(1 - p))).alias("log_term"), F.lit(0.0).alias("total"))
    step = lambda seen, i: F.struct((seen["log_term"] + F.log((n - i) / (i + 1) * odds)).alias("log_term"),
                                    (seen["total"] + F.exp(seen["log_term"])).alias("total"))
    return F.when(k >= n * p, 1.0).otherwise(F.aggregate(F.sequence(F.lit(0).cast("bigint"), k.cast("bigint")), start, step, lambda seen: seen["total"]))


def _above(measures: list[str]) -> Column:
    """Whether any measure is above its cutoff; a null cutoff or measure rejects nothing."""
    return reduce(Column.__or__, (F.coalesce(F.col(f"`{m}`") > F.col("cutoffs")[m], F.lit(False)) for m in measures), F.lit(False))


def certified_cutoffs(labelled: DataFrame, stratum: str, measures: list[str], risk: float = 0.02, doubt: float = 0.05,
                      tails: tuple[float, ...] = (0.0005, 0.001, 0.002, 0.005)) -> DataFrame:
    """``stratum`` and ``cutoffs`` (one per measure) for each stratum in which a proposal passes the test.

    ``labelled`` holds ``good`` (boolean), ``tested`` (boolean: the row belongs to the holdout), the stratum and the
    measures.  Each tail proposes, per measure, the value that this share of good documents exceeds; a measure is left
    out where fewer than a tenth of the bad documents exceed it.  With probability 1 - ``doubt``, no returned
    proposal rejects more than ``risk`` of a stratum's good documents.  Of those that pass, the one that catches the
    most bad documents is chosen, then the mildest.  Too few labels give no cutoffs, hence no rejections.
    """
    good, quantiles = F.col("good"), [1 - t for t in tails]
    proposals = labelled.where("not tested").groupBy(stratum).agg(*(
        F.struct(F.percentile_approx(F.when(good, F.col(f"`{m}`")), quantiles, 10_000).alias("good"),
                 F.percentile_approx(F.when(~good, F.col(f"`{m}`")), 0.9).alias("bad")).alias(m) for m in measures))
    cutoff = lambda m, i: F.when(F.col(m)["bad"] > F.col(m)["good"][i], F.col(m)["good"][i]).alias(m)
    proposals = stored(proposals.select(stratum, F.posexplode(F.array(*(F.struct(*(cutoff(m, i) for m in measures)) for i in range(len(tails))))).alias("tail", "cutoffs")), "cutoffs")
    tests = max(1, proposals.count())
    rejected = _above(measures)
    tried = labelled.where("tested").join(proposals, stratum).groupBy(stratum, "tail").agg(
        F.first("cutoffs").alias("cutoffs"), F.count_if(good).alias("n"), F.count_if(good & rejected).alias("lost"), F.count_if(~good & rejected).alias("caught"))
    passed = tried.where(binomial_tail(F.col("lost"), F.col("n"), risk) <= doubt / tests)
    return passed.groupBy(stratum).agg(F.max_by("cutoffs", F.struct("caught", -F.col("lost"), -F.col("tail"))).alias("cutoffs"))


def judge_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang", label: str = "quality",
                  risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """``doc_id``, the counts of ``text_measures``, ``base_failed`` and ``kept`` for every document.

    Documents with fewer than 20 words, or with more than 30 % of their words in repeated stretches, fail at once.  The
    others are judged by symbols and characters per word and by their shares of repeated lines and words, with
    cutoffs that ``certified_cutoffs`` finds per stratum; null strata count as ``und``.  Labels are 1 (good) or 0, others
    and those without an id are left out.  Every count is made once, however many labels there are.
    """
    ratio = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    rules = {"symbols": ratio("n_symbols", "n_words"), "word_length": ratio("word_chars", "n_words"),
             "repeated_lines": ratio("n_dup_lines", "n_lines"), "repeated_words": ratio("n_repeat_words", "n_words")}
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{stratum}`").cast("string"), F.lit("und")).alias("stratum"), F.col(f"`{text}`").alias("text"))
    rows = stored(text_measures(rows).drop("text").withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))), "measures")
    measured = rows.withColumns(rules)
    marks = labels.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{label}`").cast("int").alias("mark")).where("mark in (0, 1)").distinct()
    labelled = measured.where("not base_failed").join(marks, "doc_id").select(
        "stratum", *rules, (F.col("mark") == 1).alias("good"), (F.pmod(F.xxhash64("doc_id"), F.lit(4)) > 0).alias("tested"))
    cutoffs = stored(certified_cutoffs(labelled, "stratum", list(rules), risk, doubt), "cutoffs")
    judged = measured.join(cutoffs, "stratum", "left")  # a small stored table: Spark sees its size and joins without a shuffle
    return judged.select(*(c for c in rows.columns if c != "stratum"), (~F.col("base_failed") & ~_above(list(rules))).alias("kept"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the quality rules on every document, with cutoffs per language."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")

"""Character-level corpus of paper abstracts: vocabulary, training chunks and an n-gram model.

Every non-null abstract is one document of code points, taken unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.functions.columns import code_points
from tessella.operators.sampling import fixed_batches
from tessella.session import ensure_checkpoint_dir, read_table

CHUNK = 101
BATCH = 64
ORDER = 4
GENERATE = 500
# Largest vocabulary encoded through a dense alphabet: code points 1 .. 0xD7FF
# (U+0000 means "delete" to ``translate``, and surrogates are not characters).
DENSE_ALPHABET = 0xD7FF


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "papers").where(F.col("abstract").isNotNull())
            .select("paper_id", F.col("abstract").alias("text")))


def char_vocabulary_of(texts: DataFrame) -> DataFrame:
    """Distinct characters in code-point order, with ids from zero.

    Each document contributes its distinct characters (deduplicated in the
    task that reads it); the global distinct set is bounded by the size of
    Unicode, so numbering it in one ordered window is safe.
    """
    chars = texts.select(F.explode(F.array_distinct(code_points("text"))).alias("char")).distinct()
    return chars.select("char", (F.row_number().over(Window.orderBy("char")) - 1).cast("int").alias("id"))


def char_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct characters of the abstracts with ids from zero."""
    return char_vocabulary_of(corpus(spark, data_dir))


def encode(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``ids``: each character's vocabulary id, in order.

    The vocabulary is collected (it is bounded by the size of Unicode and, for
    text, small).  When it fits a dense alphabet, every character is translated
    to the code point one above its id and read back as a number, all inside one
    expression.  Larger vocabularies take the general path: characters are
    exploded with their positions, joined to the broadcast vocabulary and
    gathered back per document.
    """
    vocab = [r.char for r in vocabulary.orderBy("id").collect()]
    if len(vocab) <= DENSE_ALPHABET:
        dense = F.translate("text", "".join(vocab), "".join(chr(i + 1) for i in range(len(vocab))))
        return texts.withColumn("ids", F.transform(code_points(dense), lambda c: F.ascii(c) - 1))
    chars = texts.select("paper_id", F.posexplode(code_points("text")).alias("pos", "char"))
    ids = (chars.join(F.broadcast(vocabulary), "char", "inner").groupBy("paper_id")
           .agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_p"))
           .select("paper_id", F.transform("_p", lambda x: x["id"]).alias("ids")))
    return texts.join(ids, "paper_id", "left").withColumn(
        "ids", F.coalesce("ids", F.array().cast("array<int>")))


def training_pairs(encoded: DataFrame, length: int = CHUNK) -> DataFrame:
    """Non-overlapping chunks of ``length`` ids from each document's start (remainder
    dropped); input is a chunk without its last id, target without its first."""
    n = (F.size("ids") / F.lit(length)).cast("int")
    chunks = (encoded.where(n > 0)
              .select("paper_id", "ids", F.explode(F.sequence(F.lit(0), n - 1)).alias("chunk")))
    piece = F.slice("ids", F.col("chunk") * length + 1, length)
    return chunks.select("paper_id", "chunk", F.slice(piece, 1, length - 1).alias("input"),
                         F.slice(piece, 2, length - 1).alias("target"))


def char_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded 101-character chunks as (input, next-character target) sequences."""
    texts = corpus(spark, data_dir)
    return training_pairs(encode(texts, char_vocabulary_of(texts)))


def char_training_batches(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Chunks in a seeded shuffled order, in batches of 64; the last partial batch is dropped."""
    chunks = (F.length("text") / F.lit(CHUNK)).cast("int")
    pairs = corpus(spark, data_dir).where(chunks > 0).select("paper_id", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"))
    return fixed_batches(pairs, BATCH, seed, ["paper_id", "chunk"])


def next_char_counts(texts: DataFrame, k: int = ORDER) -> DataFrame:
    """(context, next, count, probability) over every position i >= k of every document.

    Pairs never cross documents.  Each document is split into code points once;
    the k context characters and the next one are k + 1 shifted slices of that
    array zipped together, so building the pairs is linear in the document
    length.  Counts are partially aggregated before the shuffle; the
    probability divides by the context total with a window over the (small) set
    of next characters of each context.
    """
    cps = code_points("text")
    docs = texts.select(cps.alias("cps")).where(F.size("cps") > k)
    m = F.size("cps") - F.lit(k)
    shifted_slices = [F.slice("cps", j + 1, m).alias(f"c{j}") for j in range(k + 1)]
    pairs = (docs.select(F.explode(F.arrays_zip(*shifted_slices)).alias("z"))
             .select(F.concat(*[F.col(f"z.c{j}") for j in range(k)]).alias("context"),
                     F.col(f"z.c{k}").alias("next")))
    counts = pairs.groupBy("context", "next").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("probability",
                             F.col("count") / F.sum("count").over(Window.partitionBy("context")))


def char_next_model(spark: SparkSession, data_dir: str, k: int = ORDER) -> DataFrame:
    """Next-character counts and probabilities given the previous ``k`` characters."""
    return next_char_counts(corpus(spark, data_dir), k)


# Contexts that a join may send to all tasks, each with a text of up to ``steps`` characters.
SMALL_LEVEL = 20_000


def _follow(walks: DataFrame, at: str, level: DataFrame) -> DataFrame:
    """Left-join walks, by the context ``at`` they have reached, with a level's ``next_*`` columns.

    Greedy text soon runs into a few loops, so many walks stand at the same contexts.  Only the contexts reached are
    looked up; while these are few, they go to the walks, which stay where they are.
    """
    reached = walks.select(F.col(at).alias("context")).distinct()
    needed = level.join(reached, "context", "left_semi").select(*(F.col(c).alias(f"next_{c}") for c in level.columns)).checkpoint()
    return walks.join(F.broadcast(needed) if needed.count() <= SMALL_LEVEL else needed, F.col(at) == F.col("next_context"), "left")


def generate(prompts: DataFrame, model: DataFrame, k: int = ORDER, steps: int = GENERATE) -> DataFrame:
    """Greedy continuation of every prompt for up to ``steps`` characters.

    Each step appends the most frequent next character of the last ``k``
    characters (ties by smallest code point) and stops at an unseen context.
    Because the choice depends only on the context, the walk is a function on
    contexts: level j of a doubling table holds, for every context, the text
    produced by 2^j steps and the context reached.  Level j+1 joins level j with
    itself, and a prompt advances by the levels of the binary digits of
    ``steps`` - about 2 log2(steps) joins instead of ``steps`` rounds.  Each
    level is checkpointed so plans stay small.
    """
    spark = prompts.sparkSession
    ensure_checkpoint_dir(spark)
    best = (model.groupBy("context")
            .agg(F.min_by("next", F.struct(-F.col("count"), F.col("next"))).alias("seg")))
    level = best.select("context", "seg",
                        F.substring(F.concat("context", "seg"), 2, k).alias("end"),
                        F.lit(True).alias("full")).checkpoint()
    ended = F.concat(F.lit("." * k), "prompt")
    state = prompts.select(
        "prompt", F.col("prompt").alias("text"),
        F.when(F.length("prompt") >= k, F.expr(f"substring(prompt, -{k}, {k})")).otherwise(ended).alias("ctx"),
        (F.length("prompt") >= k).alias("active"))
    j = 0
    remaining = steps
    while remaining:
        if remaining & 1:
            go = F.col("active") & F.col("next_seg").isNotNull()
            state = _follow(state, "ctx", level).select(
                "prompt",
                F.when(go, F.concat("text", "next_seg")).otherwise(F.col("text")).alias("text"),
                # Walks that have ended keep apart from each other: their prompts are not contexts.
                F.when(go & F.col("next_full"), F.col("next_end")).otherwise(ended).alias("ctx"),
                (go & F.col("next_full")).alias("active")).checkpoint()
        remaining >>= 1
        j += 1
        if remaining:
            more = F.col("full") & F.col("next_seg").isNotNull()
            level = _follow(level, "end", level).select(
                "context",
                F.when(more, F.concat("seg", "next_seg")).otherwise(F.col("seg")).alias("seg"),
                F.when(more, F.col("next_end")).otherwise(F.col("end")).alias("end"),
                (more & F.col("next_full")).alias("full")).checkpoint()
    return state.select("prompt", "text",
                        (F.length("text") - F.length("prompt")).cast("int").alias("generated"))


def char_generate_text(spark: SparkSession, data_dir: str, k: int = ORDER, steps: int = GENERATE) -> DataFrame:
    """Greedy 500-character continuations, one per distinct paper title as the prompt."""
    texts = corpus(spark, data_dir)
    prompts = (read_table(spark, data_dir, "papers").where(F.col("title").isNotNull())
               .select(F.col("title").alias("prompt")).distinct())
    return generate(prompts, next_char_counts(texts, k), k, steps)


CHAR_VOCABULARY_SQL = """
WITH c AS (SELECT DISTINCT unnest(regexp_extract_all(abstract, '(?s)(.)', 1)) AS char
           FROM papers WHERE abstract IS NOT NULL)
SELECT char, CAST(row_number() OVER (ORDER BY char) - 1 AS INTEGER) AS id FROM c
"""

CHAR_NEXT_MODEL_SQL = """
WITH p AS (
  SELECT substr(abstract, i - 4, 4) AS context, substr(abstract, i, 1) AS next
  FROM (SELECT abstract, unnest(range(5, length(abstract) + 1)) AS i FROM papers
        WHERE abstract IS NOT NULL AND length(abstract) > 4)),
c AS (SELECT context, next, count(*) AS count FROM p GROUP BY context, next)
SELECT context, next, count, count / sum(count) OVER (PARTITION BY context) AS probability FROM c
"""

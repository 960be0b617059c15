"""Film catalogue warehouse: staged loads into partitioned and bucketed tables.

Source records are tab-separated text fields: ``\\N`` marks a null, lists are
comma-joined, booleans are ``0``/``1``.  Each load declares an all-text staging
table, copies the source rows into it (the source files stay where they are),
then inserts typed rows *by column name* into the laid-out table:

* titles are partitioned by ``titleType``; a ``REBALANCE`` hint lets adaptive
  execution split the dominant type across tasks instead of writing it from one;
* ratings are hashed into 5 buckets on ``averageRating``;
* people are hashed into 10 buckets on ``birthYear``;
* episodes are partitioned by season, alternative titles by whether they are the
  original one, and credits by job; crews are hashed into 10 buckets on their writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.functions.columns import null_if_marker, parse_decimal, parse_int
from tessella.session import new_name, new_workspace, read_table
from tessella.operators import facets
from tessella.sources import warehouse

NULL_MARKER = "\\N"

TITLE_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()), T.StructField("titleType", T.StringType()),
    T.StructField("primaryTitle", T.StringType()), T.StructField("originalTitle", T.StringType()),
    T.StructField("isAdult", T.BooleanType()), T.StructField("startYear", T.StringType()),
    T.StructField("endYear", T.StringType()), T.StructField("runtimeMinutes", T.FloatType()),
    T.StructField("genres", T.ArrayType(T.StringType()))])
RATING_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()), T.StructField("averageRating", T.FloatType()),
    T.StructField("numVotes", T.IntegerType())])
NAME_SCHEMA = T.StructType([
    T.StructField("nconst", T.StringType()), T.StructField("primaryName", T.StringType()),
    T.StructField("birthYear", T.StringType()), T.StructField("deathYear", T.StringType()),
    T.StructField("primaryProfession", T.ArrayType(T.StringType())),
    T.StructField("knownForTitles", T.ArrayType(T.StringType()))])


EPISODE_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()), T.StructField("parentTconst", T.StringType()),
    T.StructField("seasonNumber", T.IntegerType()), T.StructField("episodeNumber", T.IntegerType())])
AKA_SCHEMA = T.StructType([
    T.StructField("titleId", T.StringType()), T.StructField("ordering", T.IntegerType()),
    T.StructField("title", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("language", T.StringType()), T.StructField("types", T.ArrayType(T.StringType())),
    T.StructField("attributes", T.ArrayType(T.StringType())), T.StructField("isOriginalTitle", T.BooleanType())])
CREW_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()), T.StructField("directors", T.ArrayType(T.StringType())),
    T.StructField("writers", T.ArrayType(T.StringType()))])
CREDIT_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()), T.StructField("ordering", T.IntegerType()),
    T.StructField("nconst", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("job", T.StringType()), T.StructField("characters", T.StringType())])


def type_fields(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Apply a declared schema to text fields.

    ``\\N`` becomes null; arrays split on ','; booleans read ``1``/``0``; numbers
    that do not parse become null; text is copied unchanged.
    """
    cols = []
    for f in schema.fields:
        v = null_if_marker(F.col(f.name), (NULL_MARKER,))
        t = f.dataType
        if isinstance(t, T.ArrayType):
            v = F.split(v, ",")
        elif isinstance(t, T.BooleanType):
            v = F.when(v == "1", F.lit(True)).when(v == "0", F.lit(False))
        elif not isinstance(t, T.StringType):
            v = parse_int(v, t.simpleString()) if isinstance(t, T.IntegralType) else parse_decimal(v, t.simpleString())
        cols.append(v.alias(f.name))
    return raw.select(*cols)


def _stage(spark: SparkSession, data_dir: str, source: str, db: str) -> str:
    raw = read_table(spark, data_dir, source)
    staging = f"{db}.{source}_staging"
    warehouse.create_table(spark, staging, warehouse.all_string_schema(raw.schema))
    warehouse.insert_by_name(raw, staging)
    return staging


def _database(spark: SparkSession, database: str | None) -> str:
    db = database or new_name("films")
    warehouse.create_database(spark, db, new_workspace(spark, "film_warehouse"))
    return db


def film_titles_load(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load titles into a table partitioned by title type; a null type is its own partition."""
    db = _database(spark, database)
    staging = _stage(spark, data_dir, "title_basics", db)
    table = f"{db}.title_basics"
    warehouse.create_table(spark, table, TITLE_SCHEMA, partition_by=["titleType"])
    typed = type_fields(spark.table(staging), TITLE_SCHEMA).hint("rebalance", "titleType")
    warehouse.insert_by_name(typed, table)
    return spark.table(table).select(*TITLE_SCHEMA.fieldNames())


def film_ratings_load(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load ratings into a table hashed into five buckets on the average rating."""
    db = _database(spark, database)
    staging = _stage(spark, data_dir, "title_ratings", db)
    table = f"{db}.title_ratings"
    warehouse.create_table(spark, table, RATING_SCHEMA, bucket_by=["averageRating"], buckets=5)
    warehouse.insert_by_name(type_fields(spark.table(staging), RATING_SCHEMA).hint("rebalance", "averageRating"), table)
    return spark.table(table).select(*RATING_SCHEMA.fieldNames())


def film_names_load(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load people into a table hashed into ten buckets on birth year."""
    db = _database(spark, database)
    staging = _stage(spark, data_dir, "name_basics", db)
    table = f"{db}.name_basics"
    warehouse.create_table(spark, table, NAME_SCHEMA, bucket_by=["birthYear"], buckets=10)
    warehouse.insert_by_name(type_fields(spark.table(staging), NAME_SCHEMA).hint("rebalance", "birthYear"), table)
    return spark.table(table).select(*NAME_SCHEMA.fieldNames())


def catalogue_lines(spark: SparkSession, data_dir: str, file_name: str, fields: list[str]) -> DataFrame:
    """Tab-separated lines of one catalogue file as text fields; missing fields are null, further ones ignored."""
    parts = F.split("line", "\t", -1)
    return (read_table(spark, data_dir, "film_lines").where(F.col("file_name") == file_name)
            .select(*[F.get(parts, i).alias(name) for i, name in enumerate(fields)]))


def typed_lines(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Type the text fields of catalogue lines; whole numbers are read in plain digits only."""
    plain = {f.name: F.when(F.col(f.name).rlike(r"^[0-9]+\z"), F.col(f.name))
             for f in schema.fields if isinstance(f.dataType, T.IntegerType)}
    return type_fields(raw.withColumns(plain), schema)


def _load_lines(spark: SparkSession, data_dir: str, file_name: str, table: str, schema: T.StructType,
                key: str, buckets: int | None = None) -> DataFrame:
    """Load one catalogue file through a staging table into a table partitioned by ``key``, or hashed on it into ``buckets``."""
    raw = catalogue_lines(spark, data_dir, file_name, schema.fieldNames())
    warehouse.create_table(spark, f"{table}_staging", warehouse.all_string_schema(raw.schema))
    warehouse.insert_by_name(raw, f"{table}_staging")
    layout = {"bucket_by": [key], "buckets": buckets} if buckets else {"partition_by": [key]}
    warehouse.create_table(spark, table, schema, **layout)
    typed = typed_lines(spark.table(f"{table}_staging"), schema)
    text_key = not buckets and isinstance(schema[key].dataType, T.StringType)
    if text_key:
        typed = typed.withColumn(key, warehouse.as_partition_text(key))
    warehouse.insert_by_name(typed.hint("rebalance", key), table)
    loaded = spark.table(table)
    return (loaded.withColumn(key, warehouse.from_partition_text(key)) if text_key else loaded).select(*schema.fieldNames())


def film_episodes_load(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load series episodes into a table partitioned by season; a null season is its own partition.

    The number of episodes per season goes to the table ``season_counts`` beside it.
    """
    db = _database(spark, database)
    episodes = _load_lines(spark, data_dir, "title.episode.tsv", f"{db}.title_episode", EPISODE_SCHEMA, "seasonNumber")
    episodes.groupBy("seasonNumber").agg(F.count(F.lit(1)).alias("episodes")).write.format("parquet").saveAsTable(f"{db}.season_counts")
    return episodes


def film_akas_load(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load alternative titles into a table partitioned by whether a title is the original one."""
    return _load_lines(spark, data_dir, "title.akas.tsv", f"{_database(spark, database)}.title_akas", AKA_SCHEMA, "isOriginalTitle")


def film_crew_load(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load directors and writers into a table hashed into ten buckets on the list of writers."""
    return _load_lines(spark, data_dir, "title.crew.tsv", f"{_database(spark, database)}.title_crew", CREW_SCHEMA, "writers", buckets=10)


def film_principals_load(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load credited people into a table partitioned by job; credits without a job are a partition of their own."""
    return _load_lines(spark, data_dir, "title.principals.tsv", f"{_database(spark, database)}.title_principals", CREDIT_SCHEMA, "job")


def filmography(credits: DataFrame, names: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles, active years, mean rating and votes of each person in each credit category.

    A title counts once per person and category.  Credits meet titles and ratings on
    the title id; the sums per person are partial before their shuffle.
    """
    years = titles.select("tconst", parse_int("startYear").alias("year"))
    credited = credits.select("nconst", "category", "tconst").distinct()
    careers = (credited.join(years, "tconst", "left").join(ratings, "tconst", "left").groupBy("nconst", "category")
               .agg(F.count("tconst").alias("titles"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                    F.count("averageRating").alias("rated_titles"), F.avg(F.col("averageRating").cast("double")).alias("rating_avg"),
                    F.coalesce(F.sum(F.col("numVotes").cast("bigint")), F.lit(0).cast("bigint")).alias("votes")))
    people = names.select("nconst", F.col("primaryName").alias("name"))
    return careers.join(people, "nconst", "left").select(
        "nconst", "category", "name", "titles", "first_year", "last_year", "rated_titles", "rating_avg", "votes")


def film_person_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career summary per person and credit category, from the typed film records."""
    credits = typed_lines(catalogue_lines(spark, data_dir, "title.principals.tsv", CREDIT_SCHEMA.fieldNames()), CREDIT_SCHEMA)
    return filmography(credits, *(type_fields(read_table(spark, data_dir, name), schema) for name, schema in (
        ("name_basics", NAME_SCHEMA), ("title_basics", TITLE_SCHEMA), ("title_ratings", RATING_SCHEMA))))


def film_series_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes, rated episodes, mean rating and votes of every season of every series."""
    titles = type_fields(read_table(spark, data_dir, "title_basics"), TITLE_SCHEMA).select(
        F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("series_title"))
    ratings = type_fields(read_table(spark, data_dir, "title_ratings"), RATING_SCHEMA)
    seasons = (film_episodes_load(spark, data_dir).join(ratings, "tconst", "left").groupBy("parentTconst", "seasonNumber")
               .agg(F.count(F.lit(1)).alias("episodes"), F.count("averageRating").alias("rated_episodes"),
                    F.avg("averageRating").alias("rating_avg"),
                    F.coalesce(F.sum(F.col("numVotes").cast("bigint")), F.lit(0)).alias("votes")))
    return seasons.join(titles, "parentTconst", "left").select(
        "parentTconst", "seasonNumber", "series_title", "episodes", "rated_episodes", "rating_avg", "votes")


def film_titles_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per type, read back from the partitioned title table."""
    titles = film_titles_load(spark, data_dir)
    return titles.groupBy("titleType").agg(F.count(F.lit(1)).alias("titles"))


def people_born_after(names: DataFrame, year: int) -> DataFrame:
    """People whose text birth year, read as a number, is greater than ``year``."""
    return (names.where(parse_decimal("birthYear") > F.lit(year))
            .select("nconst", "primaryName", "birthYear"))


def film_people_born_after(spark: SparkSession, data_dir: str, year: int = 1970) -> DataFrame:
    """People born after ``year``, from the typed person records."""
    return people_born_after(type_fields(read_table(spark, data_dir, "name_basics"), NAME_SCHEMA), year)


def genre_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated titles, mean rating and total votes per genre.

    Titles and ratings are joined on ``tconst`` first (a shuffle join on both
    sides at scale, since both grow), each title is then counted once per
    distinct genre, and the per-genre sums are partially aggregated before the
    final shuffle, so a dominant genre costs no more than any other.
    """
    rated = titles.select("tconst", "genres").join(ratings, "tconst", "inner")
    per_genre = rated.select(F.explode(F.array_distinct("genres")).alias("genre"),
                             "averageRating", "numVotes")
    return per_genre.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg(F.col("averageRating").cast("double")).alias("rating_avg"),
        F.sum(F.col("numVotes").cast("bigint")).alias("votes"))


def film_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-genre rated titles, mean rating and votes over typed titles and ratings."""
    titles = type_fields(read_table(spark, data_dir, "title_basics"), TITLE_SCHEMA)
    ratings = type_fields(read_table(spark, data_dir, "title_ratings"), RATING_SCHEMA)
    return genre_ratings(titles, ratings)


def film_top_rated_titles(spark: SparkSession, data_dir: str, min_votes: int = 10, k: int = 10) -> DataFrame:
    """The ``k`` best-rated titles with at least ``min_votes`` votes.

    Ties break by more votes, then title id.  The vote filter runs on the
    rating table before the join, and the ranking is a distributed top-k.
    """
    titles = type_fields(read_table(spark, data_dir, "title_basics"), TITLE_SCHEMA)
    ratings = type_fields(read_table(spark, data_dir, "title_ratings"), RATING_SCHEMA)
    rated = ratings.where(F.col("numVotes") >= F.lit(min_votes)).join(
        titles.select("tconst", "primaryTitle", "titleType", "startYear"), "tconst", "inner")
    return (rated.orderBy(F.col("averageRating").desc(), F.col("numVotes").desc(), F.col("tconst")).limit(k)
            .select("tconst", "primaryTitle", "titleType", "startYear", "averageRating", "numVotes"))


def film_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and upper tail of the votes per rated title, to set thresholds for rankings."""
    ratings = type_fields(read_table(spark, data_dir, "title_ratings"), RATING_SCHEMA)
    return facets.exact_quantiles(ratings, "numVotes", [0.25, 0.5, 0.75, 0.95, 0.99])


FILM_VOTE_QUANTILES_SQL = r"""
WITH v AS (SELECT TRY_CAST(nullif(numVotes, '\N') AS DOUBLE) AS votes FROM title_ratings),
q AS (SELECT quantile_cont(votes, [0.25, 0.5, 0.75, 0.95, 0.99]) AS q FROM v)
SELECT unnest([0.25, 0.5, 0.75, 0.95, 0.99]::DOUBLE[]) AS fraction, unnest(q) AS value FROM q
"""

FILM_TITLES_LOAD_SQL = r"""
SELECT tconst, nullif(titleType, '\N') AS titleType, nullif(primaryTitle, '\N') AS primaryTitle,
  nullif(originalTitle, '\N') AS originalTitle,
  CASE isAdult WHEN '1' THEN true WHEN '0' THEN false END AS isAdult,
  nullif(startYear, '\N') AS startYear, nullif(endYear, '\N') AS endYear,
  TRY_CAST(nullif(runtimeMinutes, '\N') AS FLOAT) AS runtimeMinutes,
  string_split(nullif(genres, '\N'), ',') AS genres
FROM title_basics
"""

FILM_RATINGS_LOAD_SQL = r"""
SELECT nullif(tconst, '\N') AS tconst, TRY_CAST(nullif(averageRating, '\N') AS FLOAT) AS averageRating,
  TRY_CAST(nullif(numVotes, '\N') AS INTEGER) AS numVotes
FROM title_ratings
"""

FILM_NAMES_LOAD_SQL = r"""
SELECT nullif(nconst, '\N') AS nconst, nullif(primaryName, '\N') AS primaryName,
  nullif(birthYear, '\N') AS birthYear, nullif(deathYear, '\N') AS deathYear,
  string_split(nullif(primaryProfession, '\N'), ',') AS primaryProfession,
  string_split(nullif(knownForTitles, '\N'), ',') AS knownForTitles
FROM name_basics
"""

FILM_TITLES_PER_TYPE_SQL = r"""
SELECT nullif(titleType, '\N') AS titleType, count(*) AS titles FROM title_basics GROUP BY 1
"""

FILM_PEOPLE_BORN_AFTER_SQL = r"""
SELECT nconst, primaryName, nullif(birthYear, '\N') AS birthYear FROM name_basics
WHERE TRY_CAST(nullif(birthYear, '\N') AS DOUBLE) > 1970
"""

FILM_GENRE_RATINGS_SQL = r"""
WITH t AS (SELECT tconst, list_distinct(string_split(nullif(genres, '\N'), ',')) AS g FROM title_basics),
r AS (SELECT tconst, TRY_CAST(nullif(averageRating, '\N') AS FLOAT) AS a,
             TRY_CAST(nullif(numVotes, '\N') AS INTEGER) AS v FROM title_ratings),
x AS (SELECT unnest(g) AS genre, a, v FROM t JOIN r USING (tconst))
SELECT genre, count(*) AS titles, avg(CAST(a AS DOUBLE)) AS rating_avg, CAST(sum(v) AS BIGINT) AS votes
FROM x GROUP BY genre
"""

FILM_TOP_RATED_TITLES_SQL = r"""
WITH r AS (SELECT tconst, TRY_CAST(nullif(averageRating, '\N') AS FLOAT) AS averageRating,
                  TRY_CAST(nullif(numVotes, '\N') AS INTEGER) AS numVotes FROM title_ratings),
t AS (SELECT tconst, nullif(primaryTitle, '\N') AS primaryTitle, nullif(titleType, '\N') AS titleType,
             nullif(startYear, '\N') AS startYear FROM title_basics)
SELECT tconst, primaryTitle, titleType, startYear, averageRating, numVotes
FROM r JOIN t USING (tconst) WHERE numVotes >= 10
ORDER BY averageRating DESC, numVotes DESC, tconst LIMIT 10
"""

FILM_EPISODES_LOAD_SQL = r"""
WITH f AS (SELECT string_split(line, chr(9)) AS p FROM film_lines WHERE file_name = 'title.episode.tsv')
SELECT nullif(p[1], '\N') AS tconst, nullif(p[2], '\N') AS parentTconst,
  CASE WHEN regexp_full_match(p[3], '[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS seasonNumber,
  CASE WHEN regexp_full_match(p[4], '[0-9]+') THEN TRY_CAST(p[4] AS INTEGER) END AS episodeNumber FROM f
"""

FILM_SERIES_SEASONS_SQL = "WITH e AS (" + FILM_EPISODES_LOAD_SQL + r"""),
r AS (SELECT tconst, CAST(TRY_CAST(nullif(averageRating, '\N') AS FLOAT) AS DOUBLE) AS rating,
             TRY_CAST(nullif(numVotes, '\N') AS INTEGER) AS votes FROM title_ratings),
s AS (SELECT parentTconst, seasonNumber, count(*) AS episodes, count(rating) AS rated_episodes, avg(rating) AS rating_avg,
             CAST(coalesce(sum(votes), 0) AS BIGINT) AS votes FROM e LEFT JOIN r USING (tconst) GROUP BY 1, 2)
SELECT s.parentTconst, seasonNumber, nullif(t.primaryTitle, '\N') AS series_title, episodes, rated_episodes, rating_avg, votes
FROM s LEFT JOIN title_basics t ON t.tconst = s.parentTconst
"""

FILM_AKAS_LOAD_SQL = r"""
WITH f AS (SELECT string_split(line, chr(9)) AS p FROM film_lines WHERE file_name = 'title.akas.tsv')
SELECT nullif(p[1], '\N') AS titleId, CASE WHEN regexp_full_match(p[2], '[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS ordering,
  nullif(p[3], '\N') AS title, nullif(p[4], '\N') AS region, nullif(p[5], '\N') AS language,
  string_split(nullif(p[6], '\N'), ',') AS types, string_split(nullif(p[7], '\N'), ',') AS attributes,
  CASE p[8] WHEN '1' THEN true WHEN '0' THEN false END AS isOriginalTitle FROM f
"""

FILM_CREW_LOAD_SQL = r"""
WITH f AS (SELECT string_split(line, chr(9)) AS p FROM film_lines WHERE file_name = 'title.crew.tsv')
SELECT nullif(p[1], '\N') AS tconst, string_split(nullif(p[2], '\N'), ',') AS directors,
  string_split(nullif(p[3], '\N'), ',') AS writers FROM f
"""

FILM_PRINCIPALS_LOAD_SQL = r"""
WITH f AS (SELECT string_split(line, chr(9)) AS p FROM film_lines WHERE file_name = 'title.principals.tsv')
SELECT nullif(p[1], '\N') AS tconst, CASE WHEN regexp_full_match(p[2], '[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS ordering,
  nullif(p[3], '\N') AS nconst, nullif(p[4], '\N') AS category, nullif(p[5], '\N') AS job, nullif(p[6], '\N') AS characters FROM f
"""

FILM_PERSON_FILMOGRAPHY_SQL = "WITH c AS (SELECT DISTINCT nconst, category, tconst FROM (" + FILM_PRINCIPALS_LOAD_SQL + r""")),
t AS (SELECT tconst, TRY_CAST(nullif(startYear, '\N') AS INTEGER) AS year FROM title_basics),
r AS (SELECT tconst, CAST(TRY_CAST(nullif(averageRating, '\N') AS FLOAT) AS DOUBLE) AS rating,
             TRY_CAST(nullif(numVotes, '\N') AS INTEGER) AS votes FROM title_ratings),
s AS (SELECT nconst, category, count(tconst) AS titles, min(year) AS first_year, max(year) AS last_year, count(rating) AS rated_titles,
             avg(rating) AS rating_avg, CAST(coalesce(sum(votes), 0) AS BIGINT) AS votes
      FROM c LEFT JOIN t USING (tconst) LEFT JOIN r USING (tconst) GROUP BY 1, 2)
SELECT s.nconst, category, nullif(n.primaryName, '\N') AS name, titles, first_year, last_year, rated_titles, rating_avg, votes
FROM s LEFT JOIN name_basics n ON n.nconst = s.nconst
"""

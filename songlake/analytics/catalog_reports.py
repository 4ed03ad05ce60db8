"""Reports on the song catalog: release years, per-artist summaries, name spellings and
conflicting records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.operators import connected_components
from songlake.plans import star
from songlake.sources.tables import read_inputs


def catalog_year_distribution(songs: DataFrame) -> DataFrame:
    """Per year value of the songs dimension (0 and NULL kept as their own values): distinct
    song ids, records and mean non-NULL duration."""
    return songs.groupBy("year").agg(
        F.count_distinct("song_id").alias("songs"),
        F.count(F.lit(1)).alias("records"),
        F.avg("duration").alias("avg_duration"),
    )


def artist_catalog_stats(songs_by_id: DataFrame) -> DataFrame:
    """Per artist of the one-row-per-song table: songs, mean duration and the span of known
    release years (years above 0)."""
    known_year = F.when(F.col("year") > 0, F.col("year"))
    return songs_by_id.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("songs"),
        F.avg("duration").alias("avg_duration"),
        F.min(known_year).alias("first_year"),
        F.max(known_year).alias("last_year"),
    )


def artist_name_variants(song_raw: DataFrame) -> DataFrame:
    """Artist ids that appear under two or more distinct names, with the sorted names."""
    names = (
        song_raw.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
        .select("artist_id", "artist_name")
        .distinct()
        .groupBy("artist_id")
        .agg(F.array_sort(F.collect_list("artist_name")).alias("names"))
    )
    return names.select(
        "artist_id", F.size("names").cast("long").alias("name_count"), "names"
    ).where(F.col("name_count") >= 2)


CONFLICT_FIELDS = ["title", "artist_id", "year", "duration"]


def catalog_conflict_report(song_raw: DataFrame) -> DataFrame:
    """Song ids whose records disagree: the number of distinct versions and the fields that
    take two or more values among them (NULL counts as a value)."""
    versions = song_raw.where(F.col("song_id").isNotNull()).select("song_id", *CONFLICT_FIELDS).distinct()

    def n_values(c: str):
        return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))

    per_song = versions.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("versions"), *[n_values(c).alias(f"_n_{c}") for c in CONFLICT_FIELDS]
    )
    fields = F.filter(
        F.array(*[F.when(F.col(f"_n_{c}") >= 2, F.lit(c)) for c in CONFLICT_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return per_song.where(F.col("versions") >= 2).select("song_id", "versions", fields.alias("fields"))


# --- jobs --------------------------------------------------------------------------------


def canonical_song_ids(song_raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each song id with the smallest id of the same song (``canonical_id``) and how many ids that
    song has. Ids belong together if any of their lookup rows agree in title and artist name, but for
    case and outer blanks, and in duration; and such links chain.

    All ids of one such text are linked to the smallest of them, so a text with many ids gives no
    more links than ids."""
    text = [F.lower(F.trim("title")).alias("title"), F.lower(F.trim("artist_name")).alias("artist_name"), "duration"]
    named = lookup.select("song_id", *text).dropna().distinct()
    same = ["title", "artist_name", "duration"]
    hubs = named.groupBy(*same).agg(F.min("song_id").alias("hub"), F.count("*").alias("ids")).where("ids > 1")
    links = named.join(hubs, same).where("song_id != hub").select(F.col("song_id").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(links).withColumnsRenamed({"node": "song_id", "component": "canonical_id"})
    sizes = groups.groupBy("canonical_id").agg(F.count("*").alias("group_size"))
    found = song_raw.select("song_id").distinct().join(groups.join(sizes, "canonical_id"), "song_id", "left")
    return found.select("song_id", F.coalesce("canonical_id", "song_id").alias("canonical_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))


def catalog_year_distribution_job(spark, data_dir: str) -> DataFrame:
    """Catalog profile by release year."""
    return catalog_year_distribution(star.songs_dimension(read_inputs(spark, data_dir)[1]))


def artist_catalog_stats_job(spark, data_dir: str) -> DataFrame:
    """Per-artist catalog summary."""
    songs = star.songs_dimension(read_inputs(spark, data_dir)[1])
    return artist_catalog_stats(star.songs_unique_by_id(songs))


def artist_name_variants_job(spark, data_dir: str) -> DataFrame:
    """Artist ids with several name spellings."""
    return artist_name_variants(read_inputs(spark, data_dir)[1])


def catalog_conflict_report_job(spark, data_dir: str) -> DataFrame:
    """Song ids whose records disagree."""
    return catalog_conflict_report(read_inputs(spark, data_dir)[1])


def canonical_song_ids_job(spark, data_dir: str) -> DataFrame:
    """One canonical id for every song id of the catalog."""
    catalog = read_inputs(spark, data_dir)[1]
    return canonical_song_ids(catalog, star.build_lookup(catalog))

"""Catalogue profiles: playlists, unsold tracks and per-genre statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.sources.tables import Store


def playlist_summary(store: Store) -> DataFrame:
    """Per playlist: entries, distinct known tracks, their play time and units sold.

    Units are summed per track before meeting the playlist entries, so a track
    that sits on many playlists is aggregated once.
    """
    entries = store.playlist_track.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("entries"))
    units = (store.invoice_line.distinct().groupBy("track_id")
             .agg(F.sum("quantity").alias("units")))
    tracks = (store.track.select("track_id", "milliseconds")
              .join(units, "track_id", "left"))
    members = (store.playlist_track.select("playlist_id", "track_id").distinct()
               .join(tracks, "track_id")
               .groupBy("playlist_id").agg(
                   F.count(F.lit(1)).alias("tracks"),
                   (F.sum("milliseconds").cast("double") / 60000.0).alias("minutes"),
                   F.sum("units").alias("units_sold")))
    return (store.playlist.select("playlist_id", "name")
            .join(entries, "playlist_id", "left")
            .join(members, "playlist_id", "left")
            .select("playlist_id", "name",
                    F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
                    F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"),
                    "minutes", F.col("units_sold").cast("bigint")))


def unsold_tracks(store: Store) -> DataFrame:
    sold = store.invoice_line.where(F.col("track_id").isNotNull()).select("track_id").distinct()
    return (store.track.join(sold, "track_id", "left_anti")
            .join(store.album.select("album_id", F.col("title").alias("album_title")),
                  "album_id", "left")
            .select("track_id", "name", "album_title", "unit_price"))


def genre_catalog_stats(store: Store) -> DataFrame:
    per_genre = store.track.groupBy("genre_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("tracks"),
        (F.avg("milliseconds") / 1000.0).alias("avg_seconds"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"))
    return (F.broadcast(store.genre.select("genre_id", "name"))
            .join(per_genre, "genre_id")
            .select("genre_id", "name", "tracks", "avg_seconds", "total_bytes",
                    "min_price", "max_price"))


# Jobs over a data folder: (spark, data_dir) -> DataFrame.

def playlist_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return playlist_summary(Store(spark, data_dir))


def unsold_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unsold_tracks(Store(spark, data_dir))


def genre_catalog_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_catalog_stats(Store(spark, data_dir))


# Reference SQL (DuckDB dialect) over views named like the store tables.

PLAYLIST_SUMMARY_SQL = """
WITH e AS (SELECT playlist_id, COUNT(*) AS entries FROM playlist_track GROUP BY playlist_id),
u AS (SELECT track_id, SUM(quantity) AS units FROM (SELECT DISTINCT * FROM invoice_line)
      GROUP BY track_id),
m AS (
  SELECT pt.playlist_id, COUNT(*) AS tracks, SUM(t.milliseconds) / 60000.0 AS minutes,
    SUM(u.units) AS units_sold
  FROM (SELECT DISTINCT playlist_id, track_id FROM playlist_track) pt
  JOIN track t ON pt.track_id = t.track_id
  LEFT JOIN u ON u.track_id = t.track_id
  GROUP BY pt.playlist_id)
SELECT p.playlist_id, p.name, CAST(coalesce(e.entries, 0) AS BIGINT) AS entries,
  CAST(coalesce(m.tracks, 0) AS BIGINT) AS tracks, CAST(m.minutes AS DOUBLE) AS minutes,
  CAST(m.units_sold AS BIGINT) AS units_sold
FROM playlist p LEFT JOIN e ON e.playlist_id = p.playlist_id
LEFT JOIN m ON m.playlist_id = p.playlist_id"""

UNSOLD_TRACKS_SQL = """
SELECT t.track_id, t.name, a.title AS album_title, t.unit_price
FROM track t LEFT JOIN album a ON t.album_id = a.album_id
WHERE NOT EXISTS (SELECT 1 FROM invoice_line l WHERE l.track_id = t.track_id)"""

GENRE_CATALOG_STATS_SQL = """
SELECT g.genre_id, g.name, CAST(COUNT(*) AS BIGINT) AS tracks,
  AVG(t.milliseconds) / 1000.0 AS avg_seconds, CAST(SUM(t.bytes) AS BIGINT) AS total_bytes,
  MIN(t.unit_price) AS min_price, MAX(t.unit_price) AS max_price
FROM genre g JOIN track t ON g.genre_id = t.genre_id
GROUP BY g.genre_id, g.name"""

"""Batch jobs on the map indexes: geo typing, summaries, grid cells, reindexing and the map sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import geo
from ..session import new_workspace, prepare
from ..sinks.document_index import DocumentIndex
from ..sources.tables import LOCATION_DOCS, read_table
from .topic_jobs import incidents


def location_docs(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, LOCATION_DOCS)


def geo_points(spark: SparkSession, folder: str) -> DataFrame:
    return geo.geo_points(location_docs(spark, folder))


def index_overview(spark: SparkSession, folder: str) -> DataFrame:
    return geo.index_overview(location_docs(spark, folder))


def index_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the map indexes, on the page where a search for all of them would show it."""
    return geo.index_pages(location_docs(spark, folder))


def index_map_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Grid cells of the points in the geo-typed index the map is drawn from."""
    points = geo.geo_points(location_docs(spark, folder)).where(F.col("index_name") == F.lit(geo.GEO_INDEX))
    return geo.map_cells(points, "lat", "lon")


def reindex_geo_points(spark: SparkSession, folder: str) -> DataFrame:
    """Copy valid points of index ``location`` into the geo-typed index under their ids.

    Documents the geo typing refuses are written to a refused table with the
    index they came from. Returns the geo index's content: doc_id, lat, lon.
    """
    work = new_workspace(spark, "reindex-geo-points")
    typed = geo.typed_points(location_docs(spark, folder))
    typed.where(~F.col("is_point")).select("doc_id", "index_name").write.parquet(f"{work}/refused")
    target = DocumentIndex(spark, f"{work}/{geo.GEO_INDEX}", geo.GEO_INDEX)
    points = typed.where("is_point").select("doc_id", "index_name", "lat", "lon")
    # The geo index as it stands keeps only documents that pass its typing.
    target.write_batch(points.where(F.col("index_name") == geo.GEO_INDEX).drop("index_name"), 0)
    target.write_batch(points.where(F.col("index_name") == geo.MAP_INDEX).drop("index_name"), 1)
    return target.read().select("doc_id", "lat", "lon")


def geo_index_write(spark: SparkSession, folder: str) -> DataFrame:
    """Index one location document per decoded incident, id from the message identity."""
    work = new_workspace(spark, "geo-index-write")
    docs = geo.geo_documents(incidents(spark, folder)).withColumn(
        "doc_id", geo.document_id(F.col("partition"), F.col("offset"))
    )
    index = DocumentIndex(spark, f"{work}/{geo.MAP_INDEX}", geo.MAP_INDEX)
    index.write_batch(docs, 0)
    index.write_bulk_files(0)
    return index.read().select("partition", "offset", "index_name", "document")

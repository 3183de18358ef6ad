"""The map branch: coordinates, index documents, geographic points and grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.formatting import json_double, json_object
from ..functions.parsing import json_value, whole_json
from ..session import checkpoint_root
from .ordering import number_rows

CELLS_PER_DEGREE = 100
MAP_INDEX = "location"
GEO_INDEX = "locationv2"
PAGE_SIZE = 10
HOTSPOT_LEVEL = 2.576  # standard deviations that chance exceeds once in a hundred times, to either side


def project_location(incidents: DataFrame) -> DataFrame:
    """partition, offset, lat, lon: coordinates as decoded, nulls kept, no range check."""
    return incidents.select("partition", "offset", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def location_document(lat: Column, lon: Column) -> Column:
    """``{"location":{"lat":A,"lon":B}}`` with plain numbers and explicit nulls."""
    return json_object([("location", json_object([("lat", json_double(lat)), ("lon", json_double(lon))]))])


def geo_documents(incidents: DataFrame) -> DataFrame:
    """partition, offset, document: one map-index document per incident."""
    return incidents.select(
        "partition", "offset", location_document(F.col("latitude"), F.col("longitude")).alias("document")
    )


def document_id(partition: Column, offset: Column) -> Column:
    """A document id from a message's identity, so rewriting a message replaces its document."""
    return F.concat(F.lit("crime-"), partition.cast("string"), F.lit("-"), offset.cast("string"))


def valid_point(lat: Column, lon: Column) -> Column:
    """Both coordinates present and within [-90, 90] and [-180, 180]."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def _json_number_at(v: Column, path: str) -> Column:
    t = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    is_number = (t == F.lit("BIGINT")) | (t == F.lit("DOUBLE")) | t.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, path, "double"))


def parse_point_document(source: Column) -> tuple[Column, Column]:
    """(lat, lon) from ``{"location":{"lat":…,"lon":…}}`` text; null unless each is a JSON number."""
    v = json_value(whole_json(source), source, "variant")
    return _json_number_at(v, "$.location.lat"), _json_number_at(v, "$.location.lon")


def typed_points(docs: DataFrame) -> DataFrame:
    """Index documents with their parsed coordinates and whether they form a valid geographic point.

    Columns: doc_id, index_name, lat, lon, is_point.
    """
    lat, lon = parse_point_document(F.col("source"))
    return docs.select("doc_id", "index_name", lat.alias("lat"), lon.alias("lon")).withColumn(
        "is_point", valid_point(F.col("lat"), F.col("lon"))
    )


def geo_points(docs: DataFrame) -> DataFrame:
    """doc_id, index_name, lat, lon of the documents that are complete, in-range points."""
    return typed_points(docs).where("is_point").drop("is_point")


def index_overview(docs: DataFrame) -> DataFrame:
    """Per index: doc_count and with_point, how many documents are valid geographic points."""
    return (
        typed_points(docs)
        .groupBy("index_name")
        .agg(F.count(F.lit(1)).alias("doc_count"), F.count_if(F.col("is_point")).alias("with_point"))
    )


def index_pages(docs: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Each index's documents in order of doc_id, cut into pages: index_name, page, position (both from 1), doc_id, source."""
    numbered = number_rows(docs.select("index_name", "doc_id", "source"), ["index_name", "doc_id"], "at").checkpoint()
    first = numbered.groupBy("index_name").agg(F.min("at").alias("first"))
    place = F.col("at") - F.col("first")
    page, position = F.floor(place / size) + 1, (place % size + 1).cast("int")
    return numbered.join(first, "index_name").select("index_name", page.alias("page"), position.alias("position"), "doc_id", "source")


def page_after(docs: DataFrame, index_name: str, last_seen: str | None = None, size: int = PAGE_SIZE) -> DataFrame:
    """The page of an index that follows the document `last_seen`, or the first one: doc_id and source.

    Only documents beyond that id are read, and each task keeps no more than a page of them.
    """
    later = docs.where(F.col("index_name") == F.lit(index_name))
    if last_seen is not None:
        later = later.where(F.col("doc_id") > F.lit(last_seen))
    return later.orderBy("doc_id").limit(size).select("doc_id", "source")


def map_cells(points: DataFrame, lat: str = "latitude", lon: str = "longitude", per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """lat_cell, lon_cell, total_crimes: valid points per grid cell of 1/``per_degree`` degree."""
    keep = points.where(valid_point(F.col(lat), F.col(lon)))
    return keep.groupBy(
        F.floor(F.col(lat) * per_degree).cast("bigint").alias("lat_cell"),
        F.floor(F.col(lon) * per_degree).cast("bigint").alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("total_crimes"))


def map_hotspots(cells: DataFrame, level: float = HOTSPOT_LEVEL) -> DataFrame:
    """Cells of ``map_cells`` around which incidents lie closer together than chance explains.

    Columns: lat_cell, lon_cell, total_crimes, local_crimes (of the cell and the listed ones of the 8 around it) and
    score, the Getis-Ord statistic: how many standard deviations local_crimes lies above what as many cells picked
    at random would hold. Only scores above ``level`` are returned. Cells are not joined across the 180th meridian.
    """
    checkpoint_root(cells.sparkSession)
    cells = cells.checkpoint()
    count = F.col("total_crimes").cast("decimal(19,0)")
    n, total, squares = cells.agg(F.count(F.lit(1)), F.sum(count), F.sum(count * count)).first()
    # Whole numbers up to here, so the spread is the same however the cells are dealt over tasks.
    n, total, squares = int(n), int(total or 0), int(squares or 0)
    mean, spread = total / max(n, 1), math.sqrt(n * squares - total * total) / max(n, 1)
    steps = F.array(*[F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    own = (F.col("step.lat") == 0) & (F.col("step.lon") == 0)
    near = (
        cells.withColumn("step", F.explode(steps))
        .groupBy((F.col("lat_cell") + F.col("step.lat")).alias("lat_cell"), (F.col("lon_cell") + F.col("step.lon")).alias("lon_cell"))
        .agg(F.max(F.when(own, F.col("total_crimes"))).alias("total_crimes"), F.sum("total_crimes").alias("local_crimes"), F.count(F.lit(1)).alias("k"))
        .where(F.col("total_crimes").isNotNull())
    )
    chance = F.lit(spread) * F.sqrt((n * F.col("k") - F.col("k") * F.col("k")) / F.lit(max(n - 1, 1)))
    scored = near.where(chance > 0).withColumn("score", (F.col("local_crimes") - F.lit(mean) * F.col("k")) / chance)
    return scored.where(F.col("score") > level).drop("k")

"""Build vector tiles and PMTiles archives from the building and boundary tables."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth import storage, tables
from plinth.functions.names import extract_country_code
from plinth.functions.tiles import MAX_ZOOM, TILE
from plinth.kernels.crs import MERCATOR
from plinth.operators import tile_encoding, tiling
from plinth.operators.features import reproject, usable
from plinth.operators.thinning import MAX_TILE_BYTES, MAX_TILE_FEATURES, squares_for
from plinth.operators.tile_fitting import TileContent
from plinth.operators.vector_tiles import tile_features
from plinth.operators.zoom_plan import (
    BUILDINGS,
    LAST_BOUNDARY_ZOOM,
    explode_zooms,
    fit_max_zooms_to_budget,
    with_band,
    compute_zoom_bands,
)
from plinth.plans.conversion import read_converted
from plinth.plans.inputs import load_zoom_bands
from plinth.session import (
    resolve_output_folder,
    repartition_if_small,
    stored,
    stored_with,
)
from plinth.sources.geoparquet import PLAIN_ENCODING, read_dataset, write_dataset
from plinth.sources.outputs import (
    list_finished_files,
    filter_pending_rows,
    with_placeholders,
)
from plinth.sources.pmtiles import (
    describe_features,
    in_archive_order,
    read_tiles,
    write_archives,
)

# Zoom range in which every country shows buildings.
BUILDING_ZOOMS = (LAST_BOUNDARY_ZOOM + 1, MAX_ZOOM)
BUILDING_CONTENT = TileContent(tables.ATTRIBUTE_COLUMNS)
ARCHIVE_PER_COUNTRY = "{country}.pmtiles"
ARCHIVE_PER_LAYER = "{country}/{layer}.pmtiles"

_COUNTRY_TILE_KEYS = ["country", *TILE]
_LOSS_COLUMNS = ("n_shapes", "n_merged", "n_dropped")


class Tileset(NamedTuple):
    """Materialized ``tiles`` by country and layer, their layer ``descriptions``, and the thinned tile count."""

    tiles: DataFrame
    descriptions: DataFrame
    n_thinned: int = 0

    @classmethod
    def of(cls, features: DataFrame, content: TileContent) -> "Tileset":
        """Build a tileset from the output of ``prepare_for_tiling``, covering each feature's zoom band."""
        features = usable(features)
        tiles = tile_encoding.build_tiles(features, ["country"], content)
        tiles, metrics = stored_with(
            tiles, n_thinned=F.expr("count_if(n_features < n_shapes)")
        )
        return cls(
            tiles,
            describe_features(features, ["country"], content.attributes),
            metrics["n_thinned"],
        )

    @classmethod
    def read(cls, archives: DataFrame) -> "Tileset":
        decoded = read_tiles(archives.select("country", "file_name", "path"), "gzipped")
        # An archive without layers reports global bounds, which must not expand the map's bounds.
        return cls(decoded.all_rows(), decoded.files.filter("size(vector_layers) > 0"))

    @classmethod
    def union(cls, tilesets: Sequence["Tileset"]) -> "Tileset":
        tiles, descriptions, n_thinned = zip(*tilesets)
        union_all = partial(
            reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
        )
        return cls(union_all(tiles), union_all(descriptions), sum(n_thinned))

    @property
    def filled_tiles(self) -> DataFrame:
        return (
            self.tiles.filter("n_features IS DISTINCT FROM 0")
            if "n_features" in self.tiles.columns
            else self.tiles
        )

    def write(self, root: str, template: str, report_path: str | None = None) -> None:
        """Publish one archive per output path generated by the template.

        Counts for tiles with merged or dropped shapes are written to ``report_path`` (default ``root/_thinned``).
        """
        report_path = report_path or f"{root}/_thinned"
        if self.n_thinned or storage.exists(report_path):
            thinned = self.tiles.filter("n_features < n_shapes").select(
                "country", "layer", *TILE, *_LOSS_COLUMNS
            )
            thinned = with_placeholders(
                thinned, self.descriptions.select("country", "layer")
            )
            write_dataset(
                thinned,
                report_path,
                "country={country}/layer={layer}",
                encoding=PLAIN_ENCODING,
            )
        write_archives(
            in_archive_order(self.filled_tiles, template),
            self.descriptions,
            root,
            template,
        )


def boundary_tile_content(
    attributes: Sequence[str], id_columns: Sequence[str]
) -> TileContent:
    """Return boundary tile settings with no size limits, since dropping or merging a unit leaves a gap in the map."""
    return TileContent(
        attributes, id_columns, max_features=None, max_bytes=None, large_shapes=True
    )


def prepare_for_tiling(
    features: DataFrame,
    layer: Column,
    bands: DataFrame,
    replace_condition: str | None = None,
) -> DataFrame:
    """Materialize the features that have a zoom band in Web Mercator, with the columns required for tiling.

    ``replace_condition`` is a SQL predicate for footprints that may be replaced by a square at zooms where they are tiny.
    """
    banded = with_band(features, layer, bands)
    if replace_condition is None:
        return stored(reproject(banded, MERCATOR, "metre_key"))
    projected = reproject(
        banded, MERCATOR, "metre_key", "lonlat_centre", "source_area", "mercator_area"
    )
    projected = tile_encoding.with_stand_ins(
        projected, F.when(F.expr(replace_condition), F.col("mercator_area"))
    )
    return stored(projected.drop("source_area", "mercator_area"))


def tile_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each footprint to its tiles at the building zooms, simplifying it and snapping it to the tile grid."""
    footprints = reproject(
        repartition_if_small(
            tables.buildings(spark, data_dir).select("fid", "geometry")
        ),
        MERCATOR,
    )
    return tiling.cut(explode_zooms(footprints, *BUILDING_ZOOMS), ["wkt", "area"])


def repair_tile_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid clipped polygons for each layer's zoom band. ``repaired`` flags those that were invalid.

    ``feature_id`` is the fid of a building or the id of a boundary.
    """
    bands = load_zoom_bands(spark, data_dir)
    output_columns = ["repaired", "n_polygons", "area", "wkt"]

    def clip_to_tiles(
        features: DataFrame, id_column: str, layer: Column, large_shapes: bool
    ) -> DataFrame:
        features_by_zoom = explode_zooms(
            reproject(with_band(repartition_if_small(features), layer, bands), MERCATOR)
        )
        return tiling.cut(
            features_by_zoom.select(
                "layer", F.col(id_column).alias("feature_id"), "z", "geometry", "bbox"
            ),
            output_columns,
            large_shapes,
        )

    buildings = clip_to_tiles(
        tables.buildings(spark, data_dir), "fid", F.lit(BUILDINGS), large_shapes=False
    )
    return buildings.union(
        clip_to_tiles(
            tables.boundaries(spark, data_dir),
            "boundary_id",
            F.col("admin_level"),
            large_shapes=True,
        )
    )


def build_tiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Publish one building tile archive per country, skipping completed archives, and return all published tiles."""
    root = f"{resolve_output_folder(spark, output)}/archives"
    bands = filter_pending_rows(
        load_zoom_bands(spark, data_dir), root, ARCHIVE_PER_COUNTRY, overwrite
    )
    buildings = prepare_for_tiling(
        repartition_if_small(tables.buildings(spark, data_dir)), F.lit(BUILDINGS), bands
    )
    Tileset.of(buildings, BUILDING_CONTENT).write(root, ARCHIVE_PER_COUNTRY)
    return _read_published_tiles(spark, root, "data")


def generalise_tileset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_features: int = MAX_TILE_FEATURES,
    max_bytes: int = MAX_TILE_BYTES,
    overwrite: bool = False,
) -> DataFrame:
    """Publish generalised building tiles that preserve built-up areas at low zooms, and return per-tile counts.

    Tiny footprints are replaced by squares, and buildings in dense tiles are merged before any are dropped.
    The counts are also written to ``output/counts``.
    """
    output = resolve_output_folder(spark, output)
    bands = filter_pending_rows(
        load_zoom_bands(spark, data_dir),
        f"{output}/archives",
        ARCHIVE_PER_COUNTRY,
        overwrite,
    )
    buildings = prepare_for_tiling(
        repartition_if_small(tables.buildings(spark, data_dir)),
        F.lit(BUILDINGS),
        bands,
        "source_area > 0",
    )
    tileset = Tileset.of(
        buildings,
        replace(
            BUILDING_CONTENT,
            max_features=max_features,
            max_bytes=max_bytes,
            stand_ins=True,
        ),
    )
    candidates = tiling.explode_to_tiles(explode_zooms(buildings)).withColumn(
        "share", tile_encoding.replaced_share()
    )
    counts = candidates.groupBy(*_COUNTRY_TILE_KEYS).agg(
        F.count("*").alias("n_input"),
        F.count("share").alias("n_tiny"),
        squares_for("sum(share)").alias("n_squares"),
    )
    counts = counts.join(
        tileset.tiles.select(*_COUNTRY_TILE_KEYS, *_LOSS_COLUMNS),
        _COUNTRY_TILE_KEYS,
        "left",
    ).fillna(0)
    return _write_with_counts(tileset, counts, output, "gzipped")


def tile_converted_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_zoom: int = BUILDING_ZOOMS[0],
    max_zoom: int | None = None,
    budget: int = MAX_TILE_FEATURES,
    overwrite: bool = False,
) -> DataFrame:
    """Tile the FlatGeobuf and GeoParquet files into one archive per country, and return tiles with candidate counts.

    If ``max_zoom`` is omitted, it is estimated per country from building spacing and then increased
    until no tile has more than ``budget`` candidates, so that the max zoom needs no thinning.
    """
    output = resolve_output_folder(spark, output)
    files = tables.load(spark, data_dir, "converted_files").withColumn(
        "country", extract_country_code("file_name")
    )
    decoded = read_converted(
        filter_pending_rows(files, f"{output}/archives", ARCHIVE_PER_COUNTRY, overwrite)
    )
    features = reproject(
        decoded.reporting(f"{output}/broken").rows, MERCATOR, "metre_key", "metre_cell"
    )
    features = stored(usable(features))
    if max_zoom is None:
        zooms = fit_max_zooms_to_budget(features, min_zoom, budget)
    else:
        zooms = features.selectExpr(
            "country", "int(NULL) AS guessed_zoom", f"{max_zoom} AS max_zoom"
        ).distinct()
    bands = zooms.withColumns({"layer": F.lit(BUILDINGS), "min_zoom": F.lit(min_zoom)})
    features = with_band(
        features, F.lit(BUILDINGS), bands.filter("min_zoom <= max_zoom")
    )
    tileset = Tileset.of(
        features,
        TileContent(
            tables.ATTRIBUTE_COLUMNS, ("file_id", "feature_no"), max_features=budget
        ),
    )
    counts = tiling.explode_to_tiles(explode_zooms(features)).groupBy(
        *_COUNTRY_TILE_KEYS, "guessed_zoom", "max_zoom"
    )
    return _write_with_counts(
        tileset, counts.agg(F.count("*").alias("n_input")), output, "data"
    )


def boundary_tiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Publish one archive per country and displayed admin level, and return each unit's published tile features."""
    root = f"{resolve_output_folder(spark, output)}/archives"
    boundaries = tables.boundaries(spark, data_dir)
    bands = filter_pending_rows(
        compute_zoom_bands(boundaries), root, ARCHIVE_PER_LAYER, overwrite
    )
    labelled = boundaries.withColumnsRenamed(
        {"shape_name": "shapeName", "shape_iso": "shapeISO"}
    )
    content = boundary_tile_content(
        ["shapeName", "shapeISO", "boundary_id"], ["boundary_id"]
    )
    Tileset.of(
        prepare_for_tiling(labelled, F.col("admin_level"), bands), content
    ).write(root, ARCHIVE_PER_LAYER)
    tiles = read_tiles(
        list_finished_files(spark, root).select("file_name", "path"), "data"
    ).all_rows()
    decoded_features = tile_features(
        tiles.select(*TILE, "data"), "boundary_id bigint, shapeName string"
    )
    return decoded_features.selectExpr(
        "boundary_id", *TILE, "layer", "shapeName AS shape_name", "area"
    )


def _write_with_counts(
    tileset: Tileset, counts: DataFrame, output: str, data_column: str
) -> DataFrame:
    """Publish the per-tile counts and then the archives, and read both back, including output from earlier runs."""
    write_dataset(
        counts, f"{output}/counts", "country={country}", encoding=PLAIN_ENCODING
    )
    tileset.write(f"{output}/archives", ARCHIVE_PER_COUNTRY)
    spark = counts.sparkSession
    tiles = _read_published_tiles(spark, f"{output}/archives", data_column).drop(
        "tile_id"
    )
    counts = read_dataset(spark, f"{output}/counts", counts.schema.toNullable())
    return counts.join(tiles, _COUNTRY_TILE_KEYS, "left").fillna({"n_features": 0})


def _read_published_tiles(
    spark: SparkSession, root: str, data_column: str
) -> DataFrame:
    archives = list_finished_files(spark, root, "country string").select(
        "country", "file_name", "path"
    )
    tiles = read_tiles(archives, data_column, "layers").all_rows()
    return tiles.selectExpr(
        *_COUNTRY_TILE_KEYS,
        "tile_id",
        "layers[0].n_features AS n_features",
        f"{data_column} AS data",
    )

"""Diff two releases of the buildings dataset so that users can download only the changes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth import storage
from plinth.functions.batch import batch_udf
from plinth.kernels.wkb import from_wkb, to_wkb
from plinth.operators.features import clean_geometry
from plinth.session import materialize_for_join
from plinth.sources.geoparquet import read_dataset, write_dataset
from plinth.tables import ATTRIBUTE_COLUMNS

# Columns compared between two versions of a building, keyed by the name reported in ``changed_columns``.
_COMPARED_COLUMNS = {
    "id_source": "id_source",
    "height": "height",
    "age": "age",
    "type": "type",
    "geom": "shape",
}


def diff_releases(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the full rows that turn ``old_df`` into ``new_df``, with ``action`` set to "remove" or "add".

    Rows are compared by country, attributes and geometry, ignoring WKB byte order and type. All unusable
    geometries compare equal. This is a multiset difference, so duplicates are matched one-to-one. Each
    release is scanned twice, and for unchanged rows only the hashes are shuffled.
    """
    value_columns = ["country", *ATTRIBUTE_COLUMNS]
    old_df, new_df = (
        df.select(*value_columns, "geometry", F.lit(sign).alias("sign"))
        for df, sign in ((old_df, -1), (new_df, 1))
    )
    # Adding 0.0 normalizes -0.0 to 0.0.
    content = F.struct(
        *value_columns, F.md5(_plain_shape("geometry")).alias("shape")
    ).withField("height", F.col("height") + 0.0)
    hashed_df = old_df.union(new_df).withColumn(
        "digest", F.unhex(F.md5(F.to_json(content)))
    )
    count_deltas = materialize_for_join(
        hashed_df.groupBy("digest")
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )
    unmatched = (
        hashed_df.join(count_deltas, "digest")
        .filter("sign * surplus > 0")
        .groupBy("digest", "surplus")
    )
    unmatched = unmatched.agg(F.min(F.struct(*value_columns, "geometry")).alias("row"))
    changes = unmatched.selectExpr(
        "if(surplus > 0, 'add', 'remove') AS action",
        "row.*",
        "explode(sequence(1, abs(surplus))) AS n",
    )
    return changes.drop("n").withMetadata(
        "geometry", old_df.schema["geometry"].metadata
    )


def publish_release_diff(
    old_df: DataFrame, new_df: DataFrame, output: str
) -> DataFrame:
    """Publish the release diff partitioned by country and action, and summarize changes per country and building ID."""
    changes = clean_geometry(diff_releases(old_df, new_df))
    root = f"{output}/data"
    with storage.staged(root, replace_depth=0) as staging_dir:
        write_dataset(changes, staging_dir, "country={country}/action={action}")
    changes = read_dataset(old_df.sparkSession, root, changes.schema).withColumn(
        "shape", F.md5(_plain_shape("geometry"))
    )
    side_filters = {"old": F.col("action") == "remove", "new": F.col("action") == "add"}
    buildings = changes.groupBy(
        "country", F.expr("id IS NOT NULL AS has_id"), F.expr("coalesce(id, '') AS id")
    ).agg(
        *(
            F.count_if(condition).alias(f"n_{side}")
            for side, condition in side_filters.items()
        ),
        *(
            F.max(F.when(condition, F.struct(*_COMPARED_COLUMNS.values()))).alias(side)
            for side, condition in side_filters.items()
        ),
    )
    changed_columns_sql = ", ".join(
        f"if(old.{column} <=> new.{column}, NULL, '{name}')"
        for name, column in _COMPARED_COLUMNS.items()
    )
    return buildings.selectExpr(
        "country",
        "has_id",
        "id",
        "CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS change",
        "n_old",
        "n_new",
        f"if(has_id AND n_old = 1 AND n_new = 1, concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
    )


@batch_udf(pa.binary())
def _plain_shape(geometry: pa.Array) -> pa.Array:
    """Re-encode polygons as canonical WKB so that equivalent encodings match. Unusable geometries become null."""
    shapes = from_wkb(geometry).joined(np.ones(len(geometry), np.int64))
    return to_wkb(shapes.moved(shapes.x + 0.0, shapes.y + 0.0))

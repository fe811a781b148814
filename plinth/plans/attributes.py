"""Statistics and styling for building attributes. None of these jobs reads geometry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth import tables
from plinth.functions import style
from plinth.functions.names import is_openly_licensed
from plinth.functions.values import finite_or_null, rollup_key, aggregate_with_total

ATTRIBUTE_SUMMARY_SQL = """
SELECT coalesce(country, '*') AS country, count(*) AS n_buildings,
    count(h) AS n_height, min(h) AS min_height, max(h) AS max_height, avg(h) AS mean_height,
    count(age) AS n_age, min(age) AS min_age, max(age) AS max_age, avg(age) AS mean_age, count(type) AS n_type
FROM (SELECT *, if(isfinite(height), height, NULL) AS h FROM buildings)
GROUP BY ROLLUP (country)
"""


def attribute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute building counts and attribute coverage, range and mean, per country and overall."""
    buildings = tables.load(spark, data_dir, "buildings").withColumn(
        "height", finite_or_null("height")
    )
    agg_funcs = {"n": F.count, "min": F.min, "max": F.max, "mean": F.avg}
    return aggregate_with_total(
        buildings,
        "country",
        F.count("country").alias("n_buildings"),
        *(
            agg_func(column).alias(f"{prefix}_{column}")
            for column in ("height", "age")
            for prefix, agg_func in agg_funcs.items()
        ),
        F.count("type").alias("n_type"),
    )


ATTRIBUTE_HISTOGRAMS_SQL = """
WITH bins AS (
    SELECT country, 'height' AS attribute,
        CASE WHEN height IS NULL OR NOT isfinite(height) THEN 'missing' WHEN height < 0 THEN 'below'
        ELSE (least(floor(height / 10), 4)::INT * 10)::VARCHAR END AS bin
    FROM buildings
    UNION ALL
    SELECT country, 'age', CASE WHEN age IS NULL THEN 'missing' WHEN age < 1945 THEN 'below'
        ELSE (1945 + least((age - 1945) // 20, 4) * 20)::VARCHAR END
    FROM buildings
    UNION ALL
    SELECT country, 'type', CASE WHEN type IS NULL THEN 'missing'
        WHEN type IN ('residential', 'non-residential') THEN type ELSE 'other' END
    FROM buildings
)
SELECT country, attribute, bin, count(*) AS n_buildings,
    count(*) / sum(count(*)) OVER (PARTITION BY country, attribute) AS share
FROM bins GROUP BY country, attribute, bin
"""


def attribute_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country histograms of height, construction year and type, using the map legend's bins."""

    def build_bin_expr(column: str, stops: Sequence[int]) -> str:
        cases = " ".join(
            f"WHEN {column} >= {stop} THEN '{stop}'" for stop in reversed(stops)
        )
        return f"CASE WHEN {column} IS NULL THEN 'missing' {cases} ELSE 'below' END AS {column}"

    bins = (
        tables.load(spark, data_dir, "buildings")
        .withColumn("height", finite_or_null("height"))
        .selectExpr(
            "country",
            build_bin_expr("height", style.HEIGHT_STOPS),
            build_bin_expr("age", style.YEAR_STOPS),
            f"if(type NOT IN {tuple(style.TYPE_COLOURS)}, 'other', coalesce(type, 'missing')) AS type",
        )
    )
    by_bin = bins.unpivot("country", None, "attribute", "bin").groupBy(
        "country", "attribute", "bin"
    )
    share = F.col("n_buildings") / F.sum("n_buildings").over(
        Window.partitionBy("country", "attribute")
    )
    return by_bin.agg(F.count("*").alias("n_buildings")).withColumn("share", share)


def approx_height_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate height quantiles per country and overall, using mergeable sketches with up to 0.1% rank error."""
    heights = (
        tables.load(spark, data_dir, "buildings")
        .select("country", finite_or_null("height").alias("height"))
        .dropna()
    )
    sketch = F.percentile_approx(
        "height", [percentile / 100 for percentile in percentiles], 1000
    )
    aggregated = heights.rollup("country").agg(
        F.count("*").alias("n"), sketch.alias("heights")
    )
    quantiles = aggregated.select(
        rollup_key("country"), "n", F.posexplode("heights").alias("place", "height")
    )
    return quantiles.select(
        "country", F.lit(list(percentiles))[F.col("place")].alias("pct"), "n", "height"
    )


# Covers the three supported map styles and one unknown style.
APPLY_STYLE_SQL = """
WITH placed AS (
    SELECT fid, type, style, if(isfinite(height), height, NULL) AS h, if(style = 'Height', 10, 20) AS step,
        CASE style WHEN 'Height' THEN h WHEN 'Construction year' THEN age::DOUBLE - 1945 END AS value,
        least(greatest(value, 0), 4 * step) AS along, least(floor(along / step), 3)::INT AS k
    FROM buildings, (VALUES ('Height'), ('Construction year'), ('Type'), ('Roof')) styles(style)
)
SELECT fid, style,
    CASE WHEN style = 'Type' AND type = 'residential' THEN '#648FFF'
        WHEN style = 'Type' AND type = 'non-residential' THEN '#FFB000'
        WHEN value IS NULL THEN '#DDDDDD'
        ELSE '#' || array_to_string([
            printf('%02X', floor(c[k + 1] + (c[k + 2] - c[k + 1]) * (along - k * step) / step + 0.5)::INT)
            FOR c IN [[100, 120, 220, 254, 255], [143, 94, 38, 97, 176], [255, 240, 127, 0, 0]]], '')
    END AS colour,
    coalesce(h, 0) AS extrusion
FROM placed
"""


def apply_style(
    spark: SparkSession, data_dir: str, styles: Sequence[str] = ("Height",)
) -> DataFrame:
    """Compute each building's colour and extrusion for each style. Unknown styles fall back to grey."""
    style_colours = F.inline(
        F.array(
            *(
                F.struct(F.lit(name).alias("style"), style.colour(name).alias("colour"))
                for name in styles
            )
        )
    )
    return tables.load(spark, data_dir, "buildings").select(
        "fid", style_colours, style.extrusion().alias("extrusion")
    )


FEATURE_PROPERTIES_SQL = """
WITH shown AS (
    SELECT fid, 'height' AS property, regexp_replace(height::VARCHAR, '[.]0$', '') AS value_text
    FROM buildings WHERE isfinite(height)
    UNION ALL SELECT fid, 'age', age::VARCHAR FROM buildings WHERE age IS NOT NULL
    UNION ALL SELECT fid, 'type', type FROM buildings WHERE type IS NOT NULL
)
SELECT * FROM shown
UNION ALL SELECT fid, '', 'No information.' FROM buildings ANTI JOIN shown USING (fid)
"""


def feature_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line of each building's map popup."""
    buildings = tables.load(spark, data_dir, "buildings")
    return buildings.select(
        "fid",
        F.explode(style.build_popup(buildings, tables.ATTRIBUTE_COLUMNS)).alias(
            "property", "value_text"
        ),
    )


FILTER_LICENCE_SQL = """
SELECT fid, country, source_name, id FROM buildings WHERE NOT contains(source_name, 'OTHER-LICENSE')
"""


def filter_licence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buildings whose licence allows redistribution."""
    buildings = tables.load(spark, data_dir, "buildings")
    return buildings.filter(is_openly_licensed("source_name")).select(
        "fid", "country", "source_name", "id"
    )

"""Inventory of available downloads, files stored by previous runs, and pending conversions."""

from collections.abc import Mapping, Sequence
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth import tables
from plinth.functions.names import extract_country_code, sanitize_name, stem
from plinth.session import resolve_output_folder
from plinth.sources.catalogue import choose_countries, manifest, parse_entries
from plinth.sources.outputs import publish_table

MIB = 1 << 20
FORMATS = ("gpkg", "gpkg.zip", "parquet", "fgb", "pmtiles")
# The (input format, output format) of each stage of the map build.
STAGES = {"flatgeobuf": ("gpkg.zip", "fgb"), "tiles": ("fgb", "pmtiles")}

MANIFEST_SQL = """
WITH entries AS (SELECT entry_no, if(json_valid(entry), entry, NULL)::JSON -> 'gpkg' AS gpkg FROM catalogue)
SELECT split_part(split_part(gpkg ->> 'name', '-', 2), '.', 1) AS code, entry_no, gpkg ->> 'name' AS name,
    gpkg ->> 'download_link' AS download_link, count(*) OVER (PARTITION BY code) AS n_entries
FROM entries
WHERE json_type(gpkg, 'name') = 'VARCHAR' AND contains(name, '-') AND NOT contains(name, 'OTHER-LICENSE')
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY code)
"""


def read_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest download link for each country. Malformed entries are written to ``output/malformed``."""
    catalogue = tables.load(spark, data_dir, "catalogue")
    malformed = parse_entries(catalogue).filter("problem IS NOT NULL")
    publish_table(
        malformed, f"{resolve_output_folder(spark, output)}/malformed", "json"
    )
    return manifest(catalogue)


# Covers two requests (all countries, and a list with duplicate and unknown codes) and two exclusions.
SELECT_COUNTRIES_SQL = f"""
SELECT request, code AS country, download_link, (SELECT count(*) FROM buildings b WHERE b.country = code) AS n_buildings
FROM ({MANIFEST_SQL}), (VALUES ('listed'), ('all')) requests(request)
WHERE code NOT IN ('XBR', 'ZZY')
    AND (request = 'all' OR code IN ('XME', 'XAL', 'XAL', 'XBR', 'XOR', 'QSO', 'xce', 'ZZZ'))
"""


def select_countries(
    spark: SparkSession,
    data_dir: str,
    requests: Mapping[str, Sequence[str] | None] = MappingProxyType({"all": None}),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Return the countries matching each request, with their building counts. A request of None matches all."""
    manifest_df = manifest(tables.load(spark, data_dir, "catalogue"))
    request_dfs = (
        choose_countries(manifest_df, codes, exclude).withColumn("request", F.lit(name))
        for name, codes in requests.items()
    )
    counts = tables.load(spark, data_dir, "buildings").groupBy("country").count()
    selected = reduce(DataFrame.union, request_dfs).join(counts, "country", "left")
    return selected.selectExpr(
        "request", "country", "download_link", "coalesce(count, 0) AS n_buildings"
    )


SOURCE_KEYS_SQL = r"""
SELECT file_name, if(contains(file_name, '-'), split_part(split_part(file_name, '-', 2), '.', 1), NULL) AS code,
    regexp_replace(code, '[^\pL\pN_-]', '_', 'g') AS safe_code,
    repeat('.', length(file_name) - length(ltrim(file_name, '.'))) || split_part(ltrim(file_name, '.'), '.', 1) AS stem,
    count(DISTINCT run_id) AS n_runs
FROM stored_files GROUP BY file_name
"""


def source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country code, sanitized folder name, dataset stem and distinct run count for each file name."""
    file_names = (
        tables.load(spark, data_dir, "stored_files")
        .groupBy("file_name")
        .agg(F.countDistinct("run_id").alias("n_runs"))
    )
    code = extract_country_code("file_name")
    return file_names.select(
        "file_name",
        code.alias("code"),
        sanitize_name(code).alias("safe_code"),
        stem("file_name").alias("stem"),
        "n_runs",
    )


_FILE_STATES_SQL = """
SELECT *, split_part(file_name, '.', 1) AS stem FROM stored_files
QUALIFY row_number() OVER (PARTITION BY run_id, file_name ORDER BY listed_at DESC, listing_id DESC) = 1
"""


def get_latest_file_states(listings: DataFrame) -> DataFrame:
    """Return the ``stem`` and the latest ``size_bytes`` and ``finished`` for each run and file name."""
    latest_state = F.max_by(
        F.struct("size_bytes", "finished"), F.struct("listed_at", "listing_id")
    ).alias("last")
    files = listings.groupBy("run_id", "file_name").agg(latest_state)
    return files.select(
        "run_id",
        "file_name",
        F.substring_index("file_name", ".", 1).alias("stem"),
        "last.*",
    )


def with_size_savings(sizes: DataFrame, dataset_keys: Sequence[str]) -> DataFrame:
    """Replace ``size_bytes`` with ``size_mib`` and the percentage saved relative to the dataset's plain GeoPackage."""
    gpkg_size = F.max(F.expr("if(format = 'gpkg', size_bytes, NULL)")).over(
        Window.partitionBy(*dataset_keys)
    )
    size = F.col("size_bytes")
    pct_smaller = F.try_divide(100.0 * (gpkg_size - size), gpkg_size)
    return sizes.withColumns({"size_mib": size / MIB, "pct_smaller": pct_smaller}).drop(
        "size_bytes"
    )


STORAGE_REPORT_SQL = f"""
WITH sizes AS (
    SELECT run_id, stem, format, count(*) AS n_files, sum(size_bytes) AS size
    FROM ({_FILE_STATES_SQL}) JOIN unnest({list(FORMATS)}) formats(format) ON suffix(file_name, '.' || format)
    WHERE finished AND size_bytes IS NOT NULL GROUP BY ALL
)
SELECT s.run_id, s.stem, s.format, s.n_files, s.size / 1048576 AS size_mib,
    100 * (base.size - s.size) / nullif(base.size, 0) AS pct_smaller
FROM sizes s LEFT JOIN sizes base ON base.run_id = s.run_id AND base.stem = s.stem AND base.format = 'gpkg'
"""


def storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each stored dataset by format, with savings relative to plain GeoPackage."""
    file_format = F.coalesce(
        *(
            F.expr(f"if(endswith(file_name, '.{name}'), '{name}', NULL)")
            for name in FORMATS
        )
    )
    files = get_latest_file_states(
        tables.load(spark, data_dir, "stored_files")
    ).withColumn("format", file_format)
    finished_files = files.filter(
        "finished AND size_bytes IS NOT NULL AND format IS NOT NULL"
    )
    datasets = finished_files.groupBy("run_id", "stem", "format")
    sizes = datasets.agg(
        F.count("*").alias("n_files"), F.sum("size_bytes").alias("size_bytes")
    )
    return with_size_savings(sizes, ["run_id", "stem"])


PENDING_PARTITIONS_SQL = f"""
WITH files AS ({_FILE_STATES_SQL})
SELECT i.run_id, i.stem, stage, if(o.file_name IS NULL, 'missing', 'unfinished') AS reason, i.size_bytes AS input_bytes
FROM files i
JOIN (VALUES ('flatgeobuf', '.gpkg.zip', '.fgb'), ('tiles', '.fgb', '.pmtiles')) stages(stage, reads, writes)
    ON i.file_name = i.stem || reads
LEFT JOIN files o ON o.run_id = i.run_id AND o.file_name = i.stem || writes
WHERE i.finished AND o.finished IS NOT TRUE
"""


def pending_partitions(
    spark: SparkSession, data_dir: str, overwrite: bool = False
) -> DataFrame:
    """Return the pending conversions for a restarted run. With ``overwrite``, return all whose input is finished."""
    files = get_latest_file_states(tables.load(spark, data_dir, "stored_files"))
    formats = sorted({name for stage in STAGES.values() for name in stage})
    state_exprs = (
        F.expr(
            f"max(if(file_name = stem || '.{name}', struct(finished, size_bytes), NULL)) AS `{name}`"
        )
        for name in formats
    )
    stack_args = ", ".join(
        f"'{stage}', `{source}`, `{target}`"
        for stage, (source, target) in STAGES.items()
    )
    conversions = files.groupBy("run_id", "stem").agg(*state_exprs)
    conversions = conversions.selectExpr(
        "run_id",
        "stem",
        f"stack({len(STAGES)}, {stack_args}) AS (stage, source, target)",
    )
    reason = "CASE WHEN target IS NULL THEN 'missing' WHEN target.finished THEN 'overwrite' ELSE 'unfinished' END"
    conversions = conversions.filter("source.finished").selectExpr(
        "run_id",
        "stem",
        "stage",
        f"{reason} AS reason",
        "source.size_bytes AS input_bytes",
    )
    return conversions if overwrite else conversions.filter("reason != 'overwrite'")

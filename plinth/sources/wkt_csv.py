"""Read and write semicolon-delimited CSV with the geometry as WKT in the last column."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plinth import storage
from plinth.operators.features import with_measures

_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Values may contain line breaks, so the files are not splittable. Keep each small enough for a single read task.
_ROWS_PER_FILE = 1_000_000


def write_csv(features: DataFrame, root: str) -> StructType:
    """Write and publish the features as CSV, and return the schema needed to read them back."""
    df = with_measures(features, "wkt").drop("geometry", "bbox")
    with storage.staged(root, replace_depth=0) as staging_folder:
        df.write.mode("append").options(
            maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS
        ).csv(staging_folder)
    return df.schema


def read_csv(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """Read CSV files, parsing an empty field as null and ``""`` as the empty string."""
    # Spark reads any value equal to nullValue as null, quoted or not, so use a sentinel that never occurs in the data.
    options = {
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
        **_CSV_OPTIONS,
    }
    return spark.read.schema(schema).options(**options).csv(storage.normalized(root))

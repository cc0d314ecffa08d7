"""Read and write the landing folder: JSON Lines with fetch ID, page number, landing time and response body.

Bodies are stored as raw text, exactly as received, because they may have arbitrary content. The JSON
envelope comes from the downloader, so a malformed line fails the job instead of silently dropping a page.
"""

from pyspark.sql import DataFrame, SparkSession

from awardlens.schema import FETCH_PAGES

# By default the JSON reader rejects strings, and therefore response bodies, longer than 20 million characters.
OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "maxStringLen": 2**31 - 1,
}
# Gzip files are not splittable, so keep each one small.
_COMPRESSION = {"compression": "gzip", "maxRecordsPerFile": 10_000}


def land_pages(pages: DataFrame, folder: str, compressed: bool = False) -> None:
    """Append pages to the landing folder. Readers handle both plain and ``compressed`` files."""
    options = OPTIONS | _COMPRESSION if compressed else OPTIONS
    pages.select(*FETCH_PAGES.names).write.mode("append").options(**options).json(
        folder
    )


def read_pages(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read all pages, including duplicates, from the landing folder or a list of its files."""
    return spark.read.schema(FETCH_PAGES).options(**OPTIONS).json(path)


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the path (``file``) and ``size`` of each file under the landing folder without opening any."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.selectExpr(
        "_metadata.file_path AS file", "_metadata.file_size AS size"
    )

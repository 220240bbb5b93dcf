"""Schemas and reader for the corpus tables, stored as `<name>.parquet` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from rowgate.sources import filesystem

CORPUS_COLUMNS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from `data_dir` with its predefined schema."""
    path = filesystem.join(str(data_dir), f"{table_name}.parquet")
    return spark.read.schema(CORPUS_COLUMNS[table_name]).parquet(path)

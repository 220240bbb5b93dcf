"""Five-stage pipeline that builds a training corpus from raw documents.

Each stage takes `(spark, docs, sf_dir)` and returns rows with the columns of `docs`. Its result
is written to the shared checkpoint folder as Parquet, and read back as the next stage's input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm import recipe
from rowgate.llm.decontamination import mark_contamination
from rowgate.llm.near_dedup import drop_near_duplicates
from rowgate.llm.source_mixing import mix_sources
from rowgate.llm.substring_dedup import cut_repeated_passages
from rowgate.llm.tables import read_corpus_table
from rowgate.llm.toxicity import score_toxicity
from rowgate.llm.words import NOT_SPACE
from rowgate.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model of `sf_dir`. Null text is treated as empty."""
    scored = score_toxicity(_pack_rows(docs), recipe.toxicity_model(spark, sf_dir))
    return scored.filter(F.col("score") < recipe.DECISION_THRESHOLD).select("row.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster.

    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and update `n_chars` on changed rows.

    A document is dropped only if the removal leaves it with no words. Documents with no duplicate
    passages, including those with null text, pass through unchanged.
    """
    unchanged = F.size("passages") == 0
    row = F.col("row")
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    updated = row.withField("text", F.col("text")).withField("n_chars", n_chars)
    deduped = cut_repeated_passages(_pack_rows(docs)).filter(
        unchanged | F.col("text").rlike(NOT_SPACE)
    )
    return deduped.select(
        F.when(unchanged, row).otherwise(updated).alias("row")
    ).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5%. Documents with no words are kept."""
    marked = mark_contamination(
        _pack_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return marked.filter(~F.col("contaminated")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by mixture weight, up to three copies each. Drop those with no words."""
    return mix_sources(docs, recipe.word_count("text"), recipe.MIXTURE)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a `row` struct so that columns added by operators cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))

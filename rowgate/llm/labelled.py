"""Sample labelled documents for classifier training."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.workspace import materialize


class Holdout(NamedTuple):
    """Holdout split of the documents where `crc32(str(doc_id)) % modulus == remainder`."""

    modulus: int
    remainder: int

    def held_out(self) -> Column:
        """Whether the row is held out. A null id yields null, which also excludes it from training."""
        return F.crc32(F.col("doc_id").cast("string")) % self.modulus == self.remainder

    def training(self, df: DataFrame) -> DataFrame:
        """Return the rows in the training split."""
        return df.filter(~self.held_out())


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return up to `max_examples` documents, sampled by id hash, with a `label` column.

    Multiple labels for a document are averaged, and null labels are ignored. Documents are
    deduplicated by id. `documents` must not have a column named `label`.
    """
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("double")).alias("label"))
        .dropna()
    )
    matched_labels = mean_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = documents.join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = (
        examples.groupBy("doc_id")
        .agg(F.min(F.struct("*")).alias("row"))
        .select("row.*")
    )
    return materialize(deduplicated, "examples")

"""Production operator settings shared by the predefined jobs and the corpus pipeline."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rowgate.llm.labelled import Holdout
from rowgate.llm.source_mixing import Mixture
from rowgate.llm.tables import read_corpus_table
from rowgate.llm.toxicity import ToxicityModel, fit_toxicity_model
from rowgate.llm.urls import ALLOW, BLOCK, SiteRule
from rowgate.llm.words import NOT_SPACE

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3
QUALITY_HOLDOUT = Holdout(modulus=5, remainder=0)
LANGUAGE_HOLDOUT = Holdout(modulus=10, remainder=0)
TOXICITY_HOLDOUT = Holdout(modulus=4, remainder=2)

# Hard limits: shorter or more repetitive texts are rejected regardless of the quality rule votes.
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

MIXTURE = Mixture(weights=(5, 2, 1), total_share=1.0, max_copies=3)

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)
# Hostname keywords that label a page as unwanted: gambling, adult content, drugs, ads and fraud.
UNWANTED_HOST_WORDS = """
    ads adserver adult bet bets betting casino cialis escort gambling malware payday phishing pills
    poker porn slots spam viagra warez xxx
""".split()


def word_count(text: Column | str) -> Column:
    """Return the number of whitespace-separated words in `text`, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{NOT_SPACE}+")), F.lit(0)).cast(
        "long"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the training split of the labelled documents in `data_dir`."""
    labels = TOXICITY_HOLDOUT.training(read_corpus_table(spark, data_dir, "labels"))
    return fit_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)

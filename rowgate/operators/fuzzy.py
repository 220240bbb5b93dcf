"""Fuzzy-match values to codes by edit distance, without a cross join.

If a code is split into `k + 1` segments, any string within `k` edits contains at least one segment
unchanged, near its original position (Li et al., "Pass-Join", 2011). An equi-join on segments
therefore finds every true match.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.functions.text import ascii_upper
from rowgate.operators.skew import lookup


def fuzzy_join_codes(
    values_df: DataFrame, codes_df: DataFrame, max_edits: int
) -> DataFrame:
    """Join each `value` to the row of `codes_df` with the closest `code` within `max_edits` edits.

    Matching ignores ASCII case. Ties are broken by exact match first, then by lowest code.
    """
    num_segments = max_edits + 1
    index_df = codes_df.select(
        "*",
        ascii_upper("code").alias("folded_code"),
        F.length("code").alias("length"),
        F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("piece_no"),
    ).withColumn("piece", _extract_segment("folded_code", num_segments, F.lit(0)))
    probes_df = (
        values_df.select("value", ascii_upper("value").alias("folded_value"))
        .select("*", F.inline(F.array(*_alignments(max_edits))))
        .withColumn("length", F.length("value") - F.col("growth"))
        .withColumn(
            "piece", _extract_segment("folded_value", num_segments, F.col("shift"))
        )
    )
    edit_distance = F.levenshtein("folded_value", "folded_code")
    sort_key = F.struct(edit_distance, F.col("code") != F.col("value"), "code")
    return (
        lookup(probes_df, index_df, ["length", "piece_no", "piece"], ["value"], "inner")
        .filter(edit_distance <= max_edits)
        .groupBy("value")
        .agg(F.min_by(F.struct(*codes_df.columns), sort_key).alias("nearest"))
        .select("value", "nearest.*")
    )


def _extract_segment(text_col: str, num_segments: int, shift: Column) -> Column:
    """Extract the substring at segment `piece_no` of a code of size `length`, offset by `shift`."""
    start = F.floor(F.col("length") * F.col("piece_no") / num_segments)
    end = F.floor(F.col("length") * (F.col("piece_no") + 1) / num_segments)
    return F.substring(
        text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
    )


def _alignments(max_edits: int) -> Iterator[Column]:
    """Yield the candidate segment offsets for each length difference (value minus code)."""
    for length_diff in range(-max_edits, max_edits + 1):
        for segment_index in range(max_edits + 1):
            for shift in range(-segment_index, segment_index + 1):
                if abs(length_diff - shift) <= max_edits - segment_index:
                    fields = {
                        "growth": length_diff,
                        "piece_no": segment_index,
                        "shift": shift,
                    }
                    yield F.struct(
                        *(F.lit(value).alias(name) for name, value in fields.items())
                    )

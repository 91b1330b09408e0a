"""Find near-duplicate models by comparing their local behaviour."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from statefold.functions.digests import digest, set_digest
from statefold.model import Lts
from statefold.operators.successions import consecutive_labels
from statefold.plans.checkpoints import materialize
from statefold.plans.joins import many_to_many_join, skew_join
from statefold.plans.ordering import number_rows


def similar_models(models: Lts, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Return ``left_file, right_file, similarity`` for each pair of models with similarity of at least ``threshold``.

    A model's profile is its set of ``consecutive_labels``, and similarity is the Jaccard index of two profiles.
    The result is exact. Profiles are deduplicated before the similarity join, so duplicates only add output rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], got {threshold}")
    tokens = materialize(
        consecutive_labels(models).select(
            "file_id", digest("first", "second").alias("token")
        )
    ).frame
    file_profiles = materialize(
        tokens.groupBy("file_id").agg(
            set_digest("token").alias("profile"), count("*").alias("size")
        )
    ).frame
    representatives = file_profiles.groupBy("profile", "size").agg(
        F.min("file_id").alias("file_id")
    )
    profile_tokens = skew_join(tokens, representatives, ["file_id"]).drop("file_id")

    similar_profiles = _set_similarity_join(profile_tokens, threshold).union(
        representatives.selectExpr("profile", "profile", "1d")
    )
    pairs_with_file_a = materialize(
        skew_join(
            file_profiles.selectExpr("profile AS a", "file_id AS file_a"),
            similar_profiles,
            ["a"],
        )
    ).frame
    matches = many_to_many_join(
        pairs_with_file_a,
        file_profiles.selectExpr("profile AS b", "file_id AS file_b"),
        ["b"],
    )
    return matches.where("a != b OR file_a < file_b").selectExpr(
        "least(file_a, file_b) AS left_file",
        "greatest(file_a, file_b) AS right_file",
        "similarity",
    )


def _set_similarity_join(profile_tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join distinct sets, given as ``profile, size, token`` rows, and return ``a, b, similarity``.

    Uses prefix filtering: with tokens sorted by ascending frequency, two similar sets must share a token in
    their prefixes. This keeps frequent tokens from generating candidate pairs, and only candidates are compared in full.
    """
    frequencies = profile_tokens.groupBy("token").agg(count("*").alias("frequency"))
    ranked = number_rows(
        skew_join(profile_tokens, frequencies, ["token"]),
        ["frequency", "token"],
        "rank",
        within=["profile"],
    )
    shared_tokens = materialize(
        ranked.where("frequency > 1").selectExpr(
            "token", "profile", "size", "size - rank AS rest"
        )
    ).frame

    # The overlap is at most ``rest`` at the first shared token, and must reach t / (1 + t) of the combined size,
    # where t is the threshold.
    num = threshold.numerator
    denom = threshold.denominator
    smaller_prefixes = shared_tokens.where(
        f"rest * {num + denom} >= size * {2 * num}"
    ).toDF("token", "a", "size_a", "rest_a")
    larger_prefixes = shared_tokens.where(f"rest * {denom} >= size * {num}").toDF(
        "token", "b", "size_b", "rest_b"
    )
    candidates = (
        many_to_many_join(larger_prefixes, smaller_prefixes, ["token"])
        .where("size_a < size_b OR (size_a = size_b AND a < b)")
        .where(f"least(rest_a, rest_b) * {num + denom} >= (size_a + size_b) * {num}")
        .selectExpr("a", "b", "size_a + size_b AS sizes")
        .distinct()
    )
    candidate_tokens = skew_join(
        candidates, shared_tokens.selectExpr("profile AS a", "token"), ["a"]
    )
    return (
        skew_join(
            candidate_tokens,
            shared_tokens.selectExpr("profile AS b", "token"),
            ["b", "token"],
            "left_semi",
        )
        .groupBy("a", "b", "sizes")
        .agg(count("*").alias("overlap"))
        .where(f"overlap * {num + denom} >= sizes * {num}")
        .selectExpr("a", "b", "overlap / (sizes - overlap) AS similarity")
    )

"""Fuzzy matching for duplicates that exact name and avatar matching misses."""

from pyspark.sql import DataFrame, SparkSession

from clientloom.operators import picture_matching
from clientloom.operators.identity import resolve_identities
from clientloom.operators.jpeg import find_cross_format_duplicates
from clientloom.operators.lookalikes import find_similar_image_groups
from clientloom.operators.shared_records import customers_with_common_records
from clientloom.operators.similar_names import names_one_edit_apart
from clientloom.plans.duplicates import read_avatar_inputs
from clientloom.plans.scoring import read_scoring_inputs
from clientloom.sources.collections import read_collection


def duplicate_groups_dominance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group same-name customers by pixel-wise dominance, to audit merges based on that test.

    The test is asymmetric: no pixel in one image is brighter than in the other. Tools that subtract
    8-bit images and check for zero apply it implicitly, so a black image matches any image of the
    same size. ``identical`` distinguishes true matches from these false positives.
    """
    return picture_matching.dominance_groups(*read_avatar_inputs(spark, input_dir))


def near_identical_pictures(
    spark: SparkSession, input_dir: str, tolerance: int = 8
) -> DataFrame:
    """Find all pairs of avatar images that differ only by noise of at most ``tolerance``."""
    files = read_collection(spark, input_dir, "avatar_files")
    return picture_matching.find_near_duplicate_images(files, tolerance)


def resized_avatar_matches(
    spark: SparkSession, input_dir: str, min_similarity: float = 0.98
) -> DataFrame:
    """Group same-name customers whose avatars are the same image at a different size or brightness.

    Returns one row per member, with the group's minimum id as ``leader_id`` and the ``similarity``
    of the member's image match. Groups of identical images are excluded.
    """
    return find_similar_image_groups(
        *read_avatar_inputs(spark, input_dir), min_similarity
    )


def mixed_format_avatars(
    spark: SparkSession, input_dir: str, tolerance: int = 12
) -> DataFrame:
    """Group same-name customers by avatar across PNG and JPEG formats.

    Returns every merge candidate with its avatar's ``format`` and size (null if unreadable), and a
    ``leader_id`` if it has duplicates. A JPEG also matches its source image if their thumbnails
    differ by at most ``tolerance``.
    """
    return find_cross_format_duplicates(
        *read_avatar_inputs(spark, input_dir), tolerance
    )


def similar_name_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find all pairs of customer names at edit distance 1, and count the customers per name."""
    return names_one_edit_apart(read_collection(spark, input_dir, "customers"))


def customers_sharing_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find likely duplicate customers by overlap in their linked records, without using avatars."""
    return customers_with_common_records(*read_scoring_inputs(spark, input_dir))


def identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve customer identities by transitive matches on address, phone, or name and avatar."""
    return resolve_identities(read_collection(spark, input_dir, "customers"))

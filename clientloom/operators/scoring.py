"""Customer scoring based on populated profile fields and linked deals, tickets and tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientloom.functions.values import first_matching_label, has_entries, has_text

# Points per populated profile field, and the field labels used in a result's display name.
PROFILE_POINTS = {
    "visitorContactInfo": 1,
    "firstName": 5,
    "lastName": 5,
    "primaryEmail": 5,
    "primaryPhone": 5,
}
PROFILE_LABELS = {
    "visitorContactInfo": "Visitor contact info: ",
    "firstName": "First name: ",
    "lastName": "Last name: ",
    "primaryEmail": "Primary email: ",
    "primaryPhone": "Primary phone: ",
}
# Points per link by record type, and the columns that hold the link counts.
LINK_POINTS = {"deal": 50, "ticket": 30, "task": 20}
LINK_TOTALS = {"deal": "totalDeals", "ticket": "totalTickets", "task": "totalTasks"}
TOTALS = list(LINK_TOTALS.values())


def with_profile(customers: DataFrame) -> DataFrame:
    """Add ``profile_points`` and a ``filled`` struct with one flag per profile field.

    Call this before a join to avoid shuffling string columns that are not needed downstream.
    """
    checks = dict.fromkeys(PROFILE_POINTS, has_text) | {
        "visitorContactInfo": has_entries
    }
    filled = F.struct(*(check(field).alias(field) for field, check in checks.items()))
    points = " + ".join(
        f"if(filled.{field}, {n}L, 0)" for field, n in PROFILE_POINTS.items()
    )
    return customers.withColumn("filled", filled).withColumn(
        "profile_points", F.expr(points)
    )


def is_filled(field: str) -> Column:
    """Return whether a profile field is populated. Requires :func:`with_profile` columns."""
    return F.col(f"filled.{field}")


def link_points() -> Column:
    """Return a row's link points as the weighted sum of its link totals."""
    return F.expr(
        " + ".join(f"{n} * {LINK_TOTALS[kind]}" for kind, n in LINK_POINTS.items())
    )


def profile_score_as_int() -> Column:
    """Cast ``profileScore`` to the CRM's 32-bit integer type, returning null on overflow."""
    return F.col("profileScore").try_cast("int").alias("profileScore")


def is_scored() -> Column:
    """Return whether a customer is eligible for scoring. A stored score <= 0 opts out."""
    return F.expr("profileScore IS NULL OR profileScore > 0")


def score_changed() -> Column:
    """Return whether the recomputed ``score`` should replace the stored one. Never null."""
    return is_scored() & F.expr("score > 0 AND score IS DISTINCT FROM profileScore")


def customer_links(links: DataFrame) -> DataFrame:
    """Filter to links whose ``mainTypeId`` is a non-null customer id."""
    return links.filter("mainType = 'customer' AND mainTypeId IS NOT NULL")


def scoring_links(links: DataFrame) -> DataFrame:
    """Filter to links that contribute to a customer's score."""
    return customer_links(links).filter(F.col("relType").isin(*LINK_POINTS))


def link_totals(links: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count linked deals, tickets and tasks per customer ``mainTypeId``."""
    totals = (
        F.sum(F.when(F.col("relType") == kind, weight).otherwise(0)).alias(total)
        for kind, total in LINK_TOTALS.items()
    )
    return customer_links(links).groupBy("mainTypeId").agg(*totals)


def with_scores(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Add each customer's profile flags, link totals and ``score``.

    Links are aggregated to one row per customer first, so a hot customer cannot skew the join.
    """
    totals = link_totals(scoring_links(links)).withColumnRenamed("mainTypeId", "_id")
    joined = with_profile(customers).join(totals, "_id", "left").fillna(0, TOTALS)
    return joined.withColumn("score", F.col("profile_points") + link_points())


def rescore_customers(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Return the customers with an updated ``profileScore`` and a ``changed`` flag."""
    return (
        with_scores(customers, links)
        .withColumn("changed", score_changed())
        .withColumn("profileScore", F.expr("if(changed, score, profileScore)"))
        .select(*customers.columns, "changed")
    )


def changed_scores(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Return the scores to save, each with a display ``name`` and an ``explanation``.

    The explanation keeps the legacy CRM format, in which ``totalDeals`` is computed from the
    ticket count. Use :func:`score_factors` for a breakdown that sums to the score.
    """
    display_values = {field: F.col(field) for field in PROFILE_LABELS}
    display_values["visitorContactInfo"] = F.to_json("visitorContactInfo")
    name_parts = (
        F.when(is_filled(field), F.concat(F.lit(label), display_values[field]))
        for field, label in PROFILE_LABELS.items()
    )
    points = {
        field: F.when(is_filled(field), value)
        for field, value in PROFILE_POINTS.items()
    }
    points["totalTasks"] = F.col("totalTasks") * LINK_POINTS["task"]
    points["totalTickets"] = F.col("totalTickets") * LINK_POINTS["ticket"]
    points["totalDeals"] = F.col("totalTickets") * LINK_POINTS["deal"]
    entries = (
        F.concat(F.lit(f"{factor}:+"), n.cast("string")) for factor, n in points.items()
    )
    return (
        with_scores(customers, links)
        .filter(score_changed())
        .select(
            "_id",
            F.concat_ws("", *name_parts).alias("name"),
            "score",
            F.str_to_map(F.concat_ws(",", *entries)).alias("explanation"),
        )
    )


def with_outcome(scored: DataFrame) -> DataFrame:
    """Add an ``outcome`` column that explains why each score is or is not updated."""
    score = F.col("score")
    stored_score = F.col("profileScore")
    outcome = first_matching_label(
        "lowered",
        frozen=stored_score <= 0,
        zero=score == 0,
        unchanged=score == stored_score,
        first=stored_score.isNull(),
        raised=score > stored_score,
    )
    return scored.withColumn("outcome", outcome)


def score_factors(scored: DataFrame) -> DataFrame:
    """Return one row per customer and factor: populated fields and all link totals, even if 0."""

    def to_struct(name: str, units: Column, weight: int) -> Column:
        units = units.cast("bigint")
        return F.struct(
            F.lit(name).alias("factor"),
            units.alias("units"),
            (units * weight).alias("points"),
        )

    factors = [
        to_struct(name, F.when(is_filled(name), 1), n)
        for name, n in PROFILE_POINTS.items()
    ]
    factors += [
        to_struct(name, F.col(name), LINK_POINTS[kind])
        for kind, name in LINK_TOTALS.items()
    ]
    return scored.select("_id", F.inline(F.array(factors))).filter("units IS NOT NULL")


def group_scores(members: DataFrame) -> DataFrame:
    """Compute the score each ``leader_id`` group would have if its scored members were merged."""
    profile = sum(
        F.max(is_filled(field).cast("int")) * n for field, n in PROFILE_POINTS.items()
    )
    return members.groupBy("leader_id").agg(
        F.count("*").alias("members"),
        (profile + F.sum(link_points())).alias("merged_score"),
        F.max(F.when(F.col("_id") == F.col("leader_id"), F.col("score"))).alias(
            "leader_score"
        ),
        F.max("score").alias("best_member_score"),
    )


def link_total_deltas(revisions: DataFrame) -> DataFrame:
    """Compute the change in link totals between the ``before`` and ``after`` link versions."""
    versions = revisions.selectExpr("stack(2, before, -1, after, 1) AS (link, sign)")
    return link_totals(versions.select("link.*", "sign"), weight=F.col("sign"))


def apply_total_deltas(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return updated link totals for the customers in ``deltas``."""
    combined = totals.join(deltas, "mainTypeId", "left_semi").unionByName(deltas)
    return combined.groupBy("mainTypeId").agg(
        *(F.sum(total).alias(total) for total in TOTALS)
    )


def score_changes_from_deltas(
    customers: DataFrame, totals: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Return old and new scores where ``deltas`` changed them, given the updated ``totals``."""
    score_deltas = deltas.select("mainTypeId", link_points().alias("gain")).filter(
        "gain <> 0"
    )
    changed = totals.join(score_deltas, "mainTypeId").withColumnRenamed(
        "mainTypeId", "_id"
    )
    score = F.col("profile_points") + link_points()
    return (
        with_profile(customers)
        .join(changed, "_id")
        .select(
            "_id", (score - F.col("gain")).alias("old_score"), score.alias("new_score")
        )
    )

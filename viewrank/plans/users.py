"""Reports on the user changelog and on enriching page views with user data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from viewrank.operators.accounts import account_groups
from viewrank.operators.totals import sum_columns
from viewrank.operators.users import (
    enrich_views,
    enrich_on_arrival,
    get_latest_user_states,
    build_user_history,
    with_user_as_of_arrival,
)
from viewrank.operators.views import VIEW_COLUMNS
from viewrank.plans.inputs import read_user_records, read_valid_views


def users_latest(spark: SparkSession, topics: str) -> DataFrame:
    """Return the latest record for each user, excluding deleted users."""
    user_records = read_user_records(spark, topics).withColumnRenamed(
        "userid", "profile_userid"
    )
    states = get_latest_user_states(
        user_records, "deleted", "gender", "regionid", "registertime", "profile_userid"
    )
    return states.where("NOT deleted").drop("deleted")


def user_history(spark: SparkSession, topics: str) -> DataFrame:
    """Return user versions with validity intervals (SCD Type 2), for auditing past rankings."""
    return build_user_history(read_user_records(spark, topics))


def linked_accounts(spark: SparkSession, topics: str) -> DataFrame:
    """Group user IDs by person, following direct and transitive links between their latest records."""
    user_records = read_user_records(spark, topics).withColumnRenamed("userid", "names")
    return account_groups(
        get_latest_user_states(user_records, "deleted", "names")
        .where("NOT deleted")
        .drop("deleted")
    )


def enriched_views(spark: SparkSession, topics: str) -> DataFrame:
    """Join each valid view to its user's latest record, dropping views whose user has no gender."""
    user_records = read_user_records(spark, topics).withColumnRenamed(
        "userid", "profile_userid"
    )
    views = enrich_views(
        read_valid_views(spark, topics), user_records, "profile_userid", "regionid"
    )
    return views.select(*VIEW_COLUMNS, "gender", "profile_userid", "regionid")


def enriched_views_as_of(spark: SparkSession, topics: str) -> DataFrame:
    """Join each valid view to the user record as of the view's arrival time, matching a live lookup."""
    views = enrich_on_arrival(
        read_valid_views(spark, topics), read_user_records(spark, topics), "regionid"
    )
    return views.select(*VIEW_COLUMNS, "gender", "regionid", "user_offset")


def discarded_views(spark: SparkSession, topics: str) -> DataFrame:
    """Summarize the views dropped by the user join per user, with the reason and total view time."""
    user_totals = (
        read_valid_views(spark, topics)
        .groupBy("userid")
        .agg(
            count("*").alias("views"),
            *sum_columns("viewtime"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts")
        )
    )
    reason = (
        when(col("deleted").isNull(), "unknown")
        .when(col("deleted"), "deleted")
        .otherwise("no_gender")
    )
    return (
        user_totals.join(
            get_latest_user_states(
                read_user_records(spark, topics), "deleted", "gender"
            ),
            "userid",
            "left",
        )
        .where(col("gender").isNull())
        .select(
            "userid", reason.alias("reason"), "views", "viewtime", "first_ts", "last_ts"
        )
    )


def gender_restatement(spark: SparkSession, topics: str) -> DataFrame:
    """Aggregate views by the user's gender at arrival and current gender, to compare backfill with live results."""
    user_records = read_user_records(spark, topics)
    return (
        with_user_as_of_arrival(read_valid_views(spark, topics), user_records, "gender")
        .groupBy("userid", col("user.gender").alias("gender_then"))
        .agg(count("*").alias("views"), *sum_columns("viewtime"))
        .join(get_latest_user_states(user_records, "gender"), "userid", "left")
        .groupBy("gender_then", col("gender").alias("gender_now"))
        .agg(*sum_columns("views", "viewtime"), count("*").alias("distinctusers"))
    )

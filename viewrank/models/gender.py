"""A multinomial naive Bayes model that predicts gender from the site sections a viewer visits.

The model is a sparse table with one row per section and label, so it scales to many sections. Label
cardinality must be low, because every viewer is scored against every label.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    exp,
    expr,
    inline,
    lit,
    log,
    log1p,
    struct,
)

from viewrank.operators.lookup import lookup_join
from viewrank.operators.totals import sum_columns
from viewrank.operators.views import page_section
from viewrank.storage import materialize

# Pseudocount, in units of interest, that smooths each label's section distribution towards the site-wide one.
SMOOTHING = 50.0


def section_interest(views: DataFrame) -> DataFrame:
    """Compute each viewer's ``interest`` per section as log1p of distinct pages, so that crawlers do not dominate."""
    page_count = count_distinct("pageid")
    return views.groupBy("userid", page_section().alias("section")).agg(
        log1p(page_count).alias("interest")
    )


@dataclass(frozen=True)
class GenderModel:
    """Holds each label's ``prior``, and each section's log-likelihood as its ``lift`` plus the label's ``dilution``.

    This keeps ``evidence`` sparse: a section never observed with a label has a lift of 0 and needs no row.
    """

    labels: DataFrame
    evidence: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame) -> "GenderModel":
        """Fit the model on :func:`section_interest` rows with an added ``label`` column."""
        user_count = count_distinct("userid").alias("users")
        labels = materialize(
            labelled.groupBy("label").agg(user_count, *sum_columns("interest"))
        )
        section_label_totals = materialize(
            labelled.groupBy("section", "label").agg(*sum_columns("interest"))
        )
        total_users, total_interest = labels.agg(
            F.sum("users"), F.sum("interest")
        ).first()

        section_share = (
            F.sum("interest").over(Window.partitionBy("section")) / total_interest
        )
        lift = log1p(col("interest") / (SMOOTHING * section_share))
        log_norm = log(SMOOTHING / (col("interest") + SMOOTHING))
        return cls(
            labels=labels.select(
                "label",
                (col("users") / total_users).alias("prior"),
                log_norm.alias("dilution"),
            ),
            evidence=section_label_totals.select(
                "section", "label", lift.alias("lift")
            ),
        )

    def predict(self, interests: DataFrame) -> DataFrame:
        """Return each viewer's ``predicted`` label, with its posterior probability as ``confidence``.

        Sections not seen in training are ignored, so a viewer with only such sections gets the most frequent
        label and its prior.
        """
        interests = interests.select("userid", "section", "interest")
        known_sections = self.evidence.select(
            "section", lit(True).alias("is_known")
        ).distinct()
        viewers = (
            lookup_join(interests, known_sections, ["section"], "left")
            .groupBy("userid")
            .agg(expr("sum(if(is_known, interest, 0)) AS interest"))
        )
        weighted_lifts = (
            lookup_join(interests, self.evidence, ["section"])
            .groupBy("userid", "label")
            .agg(F.sum(col("interest") * col("lift")).alias("support"))
        )
        all_labels = self.labels.agg(collect_list(struct("*"))).scalar()
        viewer_window = Window.partitionBy("userid")
        top_labels = (
            viewers.withColumn("labels", all_labels)
            .select("userid", "interest", inline("labels"))
            .join(weighted_lifts, ["userid", "label"], "left")
            .withColumn(
                "log_odds",
                expr("ln(prior) + coalesce(support, 0) + interest * dilution"),
            )
            .withColumn(
                "odds", exp(col("log_odds") - F.max("log_odds").over(viewer_window))
            )
            .groupBy("userid")
            .agg(
                F.max(struct("odds", "label"))["label"].alias("label"),
                (1 / F.sum("odds")).alias("probability"),
            )
        )
        predictions = viewers.join(top_labels, "userid", "left")
        return predictions.selectExpr(
            "userid", "label AS predicted", "coalesce(probability, 0D) AS confidence"
        )

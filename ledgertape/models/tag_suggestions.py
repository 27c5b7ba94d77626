"""Train a classifier on analyst reviews to predict which unmapped tags represent a filer's total revenue.

The tag name alone is not enough: the same tag can be total revenue for one filer and segment revenue for another.
The features therefore also compare the tag's annual amounts with the filer's other revenue figures for the same years.
"""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    split,
    try_divide,
    when,
    zeroifnull,
)

from ledgertape.defaults import REVENUE
from ledgertape.operators.documents import (
    ANNUAL_FORM,
    document_tags,
    explode_entries,
    is_annual,
)
from ledgertape.operators.foreign import FOREIGN_FORMS
from ledgertape.operators.reconcile import is_revenue_like
from ledgertape.sources.folders import materialize

logger = logging.getLogger(__name__)

# Hold out one in every N filers, with all of its tags, for evaluation.
HOLD_OUT_EVERY = 5
_SHARE_FEATURES = (
    "has_amounts",
    "fills_gap",
    "matches_mapped",
    "is_largest",
    "share_of_largest",
)
_WORD_BUCKETS = 1024
# Fixed L2 penalty, whose relative weight decreases as the number of reviews grows.
_REGULARIZATION = 1.0


def revenue_tag_suggestions(
    documents: DataFrame, tag_map: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Score each filer's unmapped revenue-like tags with the probability that they represent total revenue.

    Logs the error on held-out reviews, as a warning if the model does not beat a constant baseline.
    """
    candidates = materialize(_build_candidate_features(documents, tag_map))
    scores = _score_candidates(
        candidates,
        materialize(_label_candidates(candidates.filter(~col("held_out")), reviews)),
    )
    metrics = suggestion_error(scores, reviews).first()
    should_warn = (
        metrics.n_held_out > 0 and metrics.model_error >= metrics.baseline_error
    )
    logger.log(
        logging.WARNING if should_warn else logging.INFO,
        "Error of the tag suggestions: %s",
        metrics.asDict(),
    )
    return scores


def suggestion_error(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the held-out mean squared error of the model and of a baseline predicting the training positive rate."""
    held_out = col("held_out")
    label = col("label")

    def weighted_mean(value, condition):
        return try_divide(
            F.sum(when(condition, value * col("votes"))),
            F.sum(when(condition, col("votes"))),
        )

    train_rate = coalesce(weighted_mean(label, ~held_out), lit(0.5))
    held_out_rate = weighted_mean(label, held_out)
    return _label_candidates(scores, reviews).agg(
        zeroifnull(F.sum(when(~held_out, col("votes")))).alias("n_training"),
        zeroifnull(F.sum(when(held_out, col("votes")))).alias("n_held_out"),
        weighted_mean((col("score") - label) ** 2, held_out).alias("model_error"),
        (held_out_rate * (1 - 2 * train_rate) + train_rate**2).alias("baseline_error"),
    )


def _build_candidate_features(documents: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Return one row per candidate ``(cik, tag)``, with each feature averaged over its annual entries."""
    tags = (
        document_tags(documents)
        .join(broadcast(tag_map), "tag", "left")
        .filter(
            when(col("metric").isNull(), is_revenue_like()).otherwise(
                col("metric") == REVENUE
            )
        )
    )
    filer_year_window = Window.partitionBy("cik", "fy_filed_in")
    amount = col("amount")
    mapped_amount = col("mapped")
    max_amount = col("largest")
    entries = (
        explode_entries(tags, keep_empty=True)
        .withColumn(
            "amount",
            when(
                is_annual((ANNUAL_FORM, *FOREIGN_FORMS)),
                F.abs(col("val").cast("double")),
            ),
        )
        # Keep each tag's first row so that tags without annual amounts remain candidates.
        .filter(amount.isNotNull() | (zeroifnull("pos") == 0))
        .withColumns(
            {
                "mapped": F.max(when(col("metric").isNotNull(), amount)).over(
                    filer_year_window
                ),
                "largest": F.max(amount).over(filer_year_window),
            }
        )
    )
    exprs = {
        "has_amounts": lit(True),
        "fills_gap": mapped_amount.isNull(),
        "matches_mapped": F.abs(amount - mapped_amount) <= 0.02 * mapped_amount,
        "is_largest": amount >= 0.98 * max_amount,
        "share_of_largest": try_divide(amount, max_amount),
    }
    features = {
        name: when(amount.isNotNull(), zeroifnull(exprs[name].cast("double")))
        for name in _SHARE_FEATURES
    }
    return (
        entries.filter(col("metric").isNull())
        .groupBy("cik", "tag")
        .agg(*(avg(value).alias(name) for name, value in features.items()))
        .fillna(0.0, list(_SHARE_FEATURES))
        .withColumns(
            {
                "held_out": col("cik") % HOLD_OUT_EVERY == 0,
                "words": split("tag", "(?=[A-Z])"),
            }
        )
    )


def _label_candidates(candidates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join candidates to their review labels, pre-aggregating duplicate reviews into ``votes`` to avoid join skew."""
    labels = reviews.select(
        "cik", "tag", col("is_revenue").cast("double").alias("label")
    ).dropna()
    votes = labels.groupBy("cik", "tag", "label").agg(count("*").alias("votes"))
    return candidates.join(votes, ["cik", "tag"])


def _score_candidates(candidates: DataFrame, training_data: DataFrame) -> DataFrame:
    votes_by_label = dict(training_data.groupBy("label").sum("votes").collect())
    n_reviews = sum(votes_by_label.values())
    if len(votes_by_label) < 2:
        # A classifier needs both classes, so fall back to Laplace's rule of succession.
        scored = candidates
        score = lit((votes_by_label.get(1.0, 0) + 1) / (n_reviews + 2))
    else:
        stages = [
            HashingTF(
                inputCol="words",
                outputCol="word_flags",
                numFeatures=_WORD_BUCKETS,
                binary=True,
            ),
            VectorAssembler(
                inputCols=[*_SHARE_FEATURES, "word_flags"], outputCol="features"
            ),
            LogisticRegression(
                weightCol="votes",
                regParam=_REGULARIZATION / n_reviews,
                standardization=False,
                tol=1e-4,
            ),
        ]
        scored = Pipeline(stages=stages).fit(training_data).transform(candidates)
        score = vector_to_array("probability")[1]
    return scored.select("cik", "tag", "held_out", F.round(score, 6).alias("score"))

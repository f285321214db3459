"""Churn risk: the probability that a paying account has no ARR at the next
month-end, learned from the accounts' own history.

Each (account, month-end) with a positive balance is one example. Features
come from the balance history and the contracted terms behind the balance:

* log of the balance;
* relative change over the last three months;
* contractions in the last six months;
* months since the account first had ARR;
* share of the balance whose line or subscription term ends before the next
  month-end (renewals already booked are separate lines, so a term ending
  without a successor shows up here).

The label is whether the balance is zero at the next month-end. A logistic
regression (Spark ML, trained with distributed gradient aggregation) is fit
on every month-end that has a known next month, and the accounts paying at
the latest month-end are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrcraft.config import DEFAULT_CONFIG, ArrConfig
from arrcraft.functions.columns import month_index
from arrcraft.operators.arr import active_month_rows

FEATURES = ["log_balance", "change_3m", "contractions_6m", "tenure_months", "ending_share"]


def _shift(d, months: int):
    return F.last_day(F.add_months(F.trunc(d, "month"), months))


def churn_features(balances: DataFrame, movements: DataFrame, lines_arr: DataFrame,
                   cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """(account_id, snapshot_date, balance, features..., label) for every
    account-month with a positive balance; label is NULL when the next
    month-end is past the calendar."""
    pos = balances.where(F.col("balance") > 0)
    d = F.col("snapshot_date")
    past = balances.select("account_id", _shift(d, 3).alias("snapshot_date"), F.col("balance").alias("b3"))
    nxt = balances.select("account_id", _shift(d, -1).alias("snapshot_date"), F.col("balance").alias("b_next"))
    contractions = movements.where(F.col("movement_type") == "contraction").select(
        "account_id", "snapshot_date", F.lit(1).alias("c"))
    ends = active_month_rows(lines_arr, cfg, ["account_id", "line_arr", "subscription_end_date", "line_end_date"])
    ending = (
        ends.where(~F.col("policy_excluded"))
        .groupBy("account_id", "snapshot_date")
        .agg(
            F.sum(F.when(F.least("subscription_end_date", "line_end_date") < _shift(d, 1), F.col("line_arr")))
            .alias("ending_arr_soon"),
            F.sum("line_arr").alias("total_arr"),
        )
    )
    w = Window.partitionBy("account_id").orderBy(month_index(d))
    j = (
        pos.join(past, ["account_id", "snapshot_date"], "left")
        .join(nxt, ["account_id", "snapshot_date"], "left")
        .join(contractions, ["account_id", "snapshot_date"], "full")
        .join(ending, ["account_id", "snapshot_date"], "left")
    )
    last = F.lit(cfg.last_month_end).cast("date")
    feats = j.select(
        "account_id", "snapshot_date", "balance",
        F.log1p(F.col("balance").cast("double")).alias("log_balance"),
        ((F.col("balance") - F.coalesce("b3", F.lit(0))).cast("double") / F.col("balance").cast("double"))
        .alias("change_3m"),
        F.coalesce(F.sum(F.coalesce("c", F.lit(0))).over(w.rangeBetween(-5, 0)), F.lit(0)).cast("double")
        .alias("contractions_6m"),
        (month_index(d) - F.min(F.when(F.col("balance") > 0, month_index(d))).over(
            w.rowsBetween(Window.unboundedPreceding, 0))).cast("double").alias("tenure_months"),
        F.coalesce(F.col("ending_arr_soon").cast("double") / F.col("total_arr").cast("double"), F.lit(0.0))
        .alias("ending_share"),
        F.when(_shift(d, 1) > last, F.lit(None))
        .otherwise(F.when(F.coalesce("b_next", F.lit(0)) == 0, 1.0).otherwise(0.0)).alias("label"),
    )
    return feats.where(F.col("balance") > 0)


def _model():
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return MLPipeline(stages=[assembler, lr])


def fit_churn_model(features: DataFrame):
    return _model().fit(features.where(F.col("label").isNotNull()))


def churn_risk_scores(features: DataFrame, score_date=None) -> DataFrame:
    """Fit on every labelled example and score the accounts paying at
    ``score_date`` (default: the latest month-end with a positive balance)."""
    model = fit_churn_model(features)
    if score_date is None:
        latest = features.agg(F.max("snapshot_date").alias("snapshot_date"))
        target = features.join(F.broadcast(latest), "snapshot_date", "left_semi")
    else:
        target = features.where(F.col("snapshot_date") == F.lit(score_date).cast("date"))
    scored = model.transform(target)
    return scored.select(
        "account_id", "snapshot_date", F.col("balance").alias("ending_arr"),
        vector_to_array("probability")[1].alias("churn_probability"),
    )


def held_out_auc(features: DataFrame, holdout_months: int = 12) -> float:
    """Area under the ROC curve on the last ``holdout_months`` labelled
    month-ends, for a model trained on the earlier ones."""
    labelled = features.where(F.col("label").isNotNull())
    cutoff = labelled.agg(F.max("snapshot_date")).first()[0]
    split = F.last_day(F.add_months(F.lit(cutoff).cast("date"), -holdout_months))
    train = labelled.where(F.col("snapshot_date") <= split)
    test = labelled.where(F.col("snapshot_date") > split)
    model = _model().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(test))

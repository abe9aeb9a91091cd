"""Two logistic regression models for prioritising work. Both train on data before a cutoff and score the holdout."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions.names import REPO_COL, is_workflow_path
from workflow_audit.functions.text import ascii_lower
from workflow_audit.functions.times import SECONDS_PER_DAY
from workflow_audit.operators.pull_requests import PR_KEY, get_latest_sightings
from workflow_audit.session import save, create_scratch_dir
from workflow_audit.settings import Mode

NUM_HASH_FEATURES = 2**15
MAX_ITERATIONS = 25
# Partition sums are combined in nondeterministic order. Rounding off the floating-point noise keeps reruns identical.
PROBABILITY_DIGITS = 6


def predict_merge_probability(
    refreshed_ledger: DataFrame, repos: DataFrame, train_cutoff: datetime
) -> DataFrame:
    """Predict the merge probability of pull requests opened since ``train_cutoff`` from their mode and repository."""
    idle_days = (
        F.greatest(F.unix_seconds("checked_at") - F.unix_seconds("pushed_at"), F.lit(0))
        / SECONDS_PER_DAY
    )
    features = F.array(
        F.log1p("stars"),
        F.log1p(F.greatest("size", F.lit(0))),
        F.sqrt(idle_days),
        (F.col("mode") == Mode.PIN.value).cast("double"),
        F.col("archived").cast("double"),
        F.col("fork").cast("double"),
    )
    label = F.when(F.col("status") == "merged", 1).when(F.col("status") == "closed", 0)
    examples = refreshed_ledger.join(repos, REPO_COL).select(
        "pr_url",
        REPO_COL,
        "mode",
        label.alias("label"),
        array_to_vector(features).alias("features"),
        (F.col("created_at") >= F.lit(train_cutoff)).alias("held_out"),
    )
    return _fit_and_score_holdout(examples, "merge_probability", penalty=0.05)


def predict_workflow_change_probability(
    sightings: DataFrame, pr_files: DataFrame, train_cutoff: datetime
) -> DataFrame:
    """Predict the probability that a pull request changes a workflow from its title and author.

    Trains on the pull requests last seen before ``train_cutoff`` whose files are known, and scores all others.
    """
    changes_workflow = is_workflow_path(F.col("filename")).eqNullSafe(True)
    labels = pr_files.groupBy(*PR_KEY).agg(
        F.bool_or(changes_workflow).cast("int").alias("label")
    )
    is_holdout = F.isnull("label") | (F.col("fetched_at") >= F.lit(train_cutoff))
    tokenized = (
        get_latest_sightings(sightings)
        .join(labels, PR_KEY, "left")
        .select(
            *PR_KEY,
            "label",
            _tokenize(F.col("title"), F.col("author")).alias("terms"),
            is_holdout.alias("held_out"),
        )
    )
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    )
    examples = hashing_tf.transform(tokenized).drop("terms")
    return _fit_and_score_holdout(
        examples, "workflow_probability", penalty=0.01, standardize=False
    )


def _tokenize(title: Column, author: Column) -> Column:
    """Split the title into words and punctuation (a slash suggests an action name), and append an author token."""
    tokens = F.regexp_extract_all(
        ascii_lower(F.coalesce(title, F.lit(""))), F.lit(r"\p{L}+|\p{Punct}"), 0
    )
    return F.array_append(tokens, F.concat(F.lit("by "), F.coalesce(author, F.lit(""))))


def _fit_and_score_holdout(
    examples: DataFrame, output_col: str, penalty: float, standardize: bool = True
) -> DataFrame:
    """Fit on labelled training rows and score the holdout. If a class is missing, predict the smoothed base rate."""
    is_training = ~F.col("held_out") & F.isnotnull("label")
    saved = save(
        examples,
        total=F.count_if(is_training),
        positive=F.count_if(is_training & (F.col("label") == 1)),
    )
    train_count = saved.metrics["total"]
    positive_count = saved.metrics["positive"]

    holdout = saved.rows.where("held_out")
    probability = F.lit((positive_count + 1) / (train_count + 2))
    if 0 < positive_count < train_count:
        estimator = LogisticRegression(
            regParam=penalty,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
            standardization=standardize,
        )
        # Save and reload: a freshly fitted model references the session, which cannot be serialized to tasks.
        model_dir = f"{create_scratch_dir(examples.sparkSession, 'model')}/{output_col}"
        estimator.fit(saved.rows.where(is_training)).save(model_dir)
        holdout = LogisticRegressionModel.load(model_dir).transform(holdout)
        probability = vector_to_array(F.col("probability"))[1]
    passthrough_cols = [
        column for column in examples.columns if column not in ("features", "held_out")
    ]
    return holdout.select(
        *passthrough_cols, F.bround(probability, PROBABILITY_DIGITS).alias(output_col)
    )

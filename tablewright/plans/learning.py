"""Text classification job: train on the labelled rows and predict a label for every row."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit, when

from tablewright.operators.text_classifier import TextClassifier, tune_hyperparameters
from tablewright.scratch import stage
from tablewright.session import run_concurrently
from tablewright.sinks.output import OutputFolder


def train_and_predict(
    examples: DataFrame, key: str, text_col: str, output: str
) -> DataFrame:
    """Train on a DataFrame with ``held_out`` and ``label`` columns; return those, the key and ``predicted``.

    Held-out rows are excluded from training and hyperparameter tuning. The ``accuracy`` report records the
    holdout accuracy and the model_path of the saved classifier; each run saves a new one.
    """
    spark = examples.sparkSession
    folder = OutputFolder(spark, output)
    staged_df = stage(examples, "examples").frame
    train_df = staged_df.filter(~col("held_out"))
    classifier = TextClassifier.train(
        train_df,
        text_col,
        "label",
        tune_hyperparameters(train_df, key, text_col, "label"),
    )
    model_path = folder.path("models", str(time.time_ns()))
    predictions, _ = run_concurrently(
        spark,
        lambda: folder.save_report(
            classifier.predict(staged_df, text_col, key, "held_out", "label"),
            "predictions",
        ),
        lambda: classifier.save(model_path),
    )
    holdout_correct = when(
        col("held_out"), (col("predicted") == col("label")).cast("int")
    )
    accuracy = predictions.agg(
        count_if(~col("held_out") & isnotnull("label")).alias("training_rows"),
        count(holdout_correct).alias("held_out_rows"),
        avg(holdout_correct).alias("accuracy"),
        lit(model_path).alias("model_path"),
    )
    folder.save_report(accuracy, "accuracy")
    return predictions

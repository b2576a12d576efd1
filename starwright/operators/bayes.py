"""A naive Bayes text classifier that keeps its vocabulary in a DataFrame to scale to any size."""

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    size,
)

from starwright.functions.numbers import sum_or_zero
from starwright.functions.rules import case_when
from starwright.operators.lookups import Lookup

# Sum scores as decimals so that summation order cannot change the prediction in a near tie.
_SCORE_TYPE = "decimal(18,9)"


class NaiveBayes:
    """A classifier fitted on a token array column and a low-cardinality label column."""

    def __init__(
        self,
        train_df: DataFrame,
        tokens_column: str,
        label_column: str,
        smoothing: float = 0.5,
    ) -> None:
        self._words = tokens_column
        self._smoothing = smoothing
        label_stats = train_df.groupBy(label_column).agg(
            count("*"), F.sum(size(array_distinct(tokens_column)))
        )
        self._labels = sorted(label_stats.collect())
        tokens = train_df.select(
            label_column, explode(array_distinct(tokens_column)).alias("_word")
        )
        counts = array(
            *(count_if(col(label_column) == label) for label, _, _ in self._labels)
        )
        self._vocabulary = Lookup(
            tokens.groupBy("_word").agg(counts.alias("_counts")), "_word"
        )

    def predict(self, df: DataFrame, prediction_column: str) -> DataFrame:
        """Return distinct rows with the token column replaced by the most likely label.

        Out-of-vocabulary tokens are ignored. The prediction is null if the training set was empty.
        """
        columns = df.drop(self._words).columns
        if not self._labels:
            return df.select(
                *columns, lit(None).cast("string").alias(prediction_column)
            ).distinct()
        smoothing_total = self._smoothing * max(self._vocabulary.row_count, 1)
        scores = {}
        for index, (label, document_count, token_count) in enumerate(self._labels):
            log_likelihood = F.log(
                (col("_counts")[index] + self._smoothing)
                / (token_count + smoothing_total)
            )
            scores[label] = sum_or_zero(log_likelihood.cast(_SCORE_TYPE)).cast(
                "double"
            ) + log(document_count)
        max_score = array_max(array(*scores.values()))
        predicted_label = case_when(
            {label: score == max_score for label, score in scores.items()}
        )
        tokens = df.select(
            *columns, explode_outer(array_distinct(self._words)).alias("_word")
        )
        return (
            self._vocabulary.join(tokens, "left")
            .groupBy(*columns)
            .agg(predicted_label.alias(prediction_column))
        )

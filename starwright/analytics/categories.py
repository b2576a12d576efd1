"""Product category classifier trained on labels from the keyword rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, right, split

from starwright.functions.rules import case_when, like_any
from starwright.model.products import STANDARD_RULES, product_attributes
from starwright.operators.bayes import NaiveBayes
from starwright.sources.tables import Inputs
from starwright.storage.scratch import checkpoint


def tokenize_without_keywords(detail_col: str) -> Column:
    """Split a product detail into lowercase words, dropping rule keywords to avoid label leakage."""
    keyword_patterns = [
        f"%{word}%"
        for patterns in STANDARD_RULES.categories.values()
        for pattern in patterns
        for word in pattern.strip("%").split()
    ]
    words = split(lower(detail_col), " ")
    return F.filter(
        words, lambda word: (word != "") & ~like_any(word, keyword_patterns)
    )


def learn_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each product's category from its brand and flavour words.

    Products that the rules leave unclassified get a suggested category. Labelled products whose
    id ends in 0 or 5 are held out as the 'test' split to measure prediction accuracy.
    """
    catalogue = product_attributes(
        Inputs(spark, source_dir)["raw_products"], "detail", "category"
    )
    split_conditions = {
        "unlabelled": col("rule_category") == STANDARD_RULES.other_category,
        "test": right("product_id", lit(1)).isin("0", "5"),
    }
    products = checkpoint(
        catalogue.distinct()
        .withColumnRenamed("category", "rule_category")
        .withColumn("data_role", case_when(split_conditions, "train"))
        .withColumn("words", tokenize_without_keywords("detail"))
    )
    model = NaiveBayes(products.filter("data_role = 'train'"), "words", "rule_category")
    return model.predict(products, "predicted_category")

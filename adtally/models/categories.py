"""Product category classification based on product names."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.joins import lookup
from adtally.runtime.scratch import materialize, temporary_table
from adtally.sources.tables import PRODUCTS
from adtally.sources.warehouse import Warehouse, LocationsLike

_WORD_PATTERN = r"[\p{L}\p{N}]+"

# Feature hashing keeps the model size independent of the vocabulary size.
_NUM_HASH_FEATURES = 1 << 16
_SMOOTHING = 0.1


def sku_category_model(
    spark: SparkSession, where: LocationsLike, test_from: date = date(2024, 5, 15)
) -> DataFrame:
    """Predict each product's category from the words in its names and brands.

    ``known_category`` is the product's most frequently reported category. Naive Bayes is trained on
    labelled products first sold before ``test_from`` (role ``train``), can be evaluated on later
    ones (``test``) and labels the rest (``unlabelled``). If a product has several names, the
    highest-confidence prediction is used.
    """
    sales = Warehouse(spark, where).current(PRODUCTS).dropna(subset="sku")
    text = F.lower(F.concat_ws(" ", "product_name", "brand"))
    listing_stats = sales.groupBy("sku", "category", text.alias("text")).agg(
        F.count("*").alias("rows"), F.min("report_date").alias("first_date")
    )
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0))
    with temporary_table(listing_stats, "listings") as listings:
        tokenized_names = (
            listings.select("sku", "text")
            .distinct()
            .select("sku", words.alias("words"))
        )
        sku_labels = _known_categories(listings, test_from)
        examples = materialize(lookup(tokenized_names, sku_labels, ["sku"]), "names")

    confidence_order = F.struct(-F.col("confidence"), "predicted_category")
    return (
        _classify(examples)
        .groupBy("sku", "role", "known_category")
        .agg(
            F.min_by("predicted_category", confidence_order).alias("predicted_category")
        )
    )


def _known_categories(listings: DataFrame, test_from: date) -> DataFrame:
    frequency_order = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("rows"), "category")
    )
    role = (
        F.when(F.col("known_category").isNull(), "unlabelled")
        .when(F.col("first_date") < F.lit(test_from), "train")
        .otherwise("test")
    )
    return (
        listings.groupBy("sku", "category")
        .agg(F.sum("rows").alias("rows"), F.min("first_date").alias("first_date"))
        .groupBy("sku")
        .agg(
            F.min_by("category", frequency_order).alias("known_category"),
            F.min("first_date").alias("first_date"),
        )
        .select("sku", role.alias("role"), "known_category")
    )


def _classify(examples: DataFrame) -> DataFrame:
    """Add the predicted category and its probability for each product name."""
    train_df = examples.where(F.col("role") == "train")
    if train_df.isEmpty():
        return examples.withColumns(
            {"predicted_category": F.lit(None).cast("string"), "confidence": F.lit(0.0)}
        )
    label_indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(
        train_df
    )
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
    ]
    model = Pipeline(stages=stages).fit(label_indexer.transform(train_df))
    return model.transform(examples).withColumns(
        {
            "predicted_category": F.lit(list(label_indexer.labels))[
                F.col("prediction").cast("int")
            ],
            "confidence": F.array_max(vector_to_array(F.col("probability"))),
        }
    )

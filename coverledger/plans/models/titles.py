"""Predict job titles with a decision list.

Features are the person id, each note field value, and crosses of the most predictive note fields.
Each feature seen in training yields a rule: its most frequent title and a confidence based on how
often that title was correct. Each row gets the title of its highest-confidence matching rule. Rules
are applied with a join, so there is no limit on the number of titles, fields or features.
"""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    desc,
    explode,
    lit,
    min_by,
    struct,
    transform,
    xxhash64,
)

from coverledger.operators.joins import join_lookup
from coverledger.operators.note_fields import (
    explode_fields,
    get_field_value,
    parse_fields,
)
from coverledger.plans.domain import received_before
from coverledger.sources.tables import read_table

# Pseudocount of incorrect predictions added to every rule, so rare features get low confidence.
_SMOOTHING = 2


def learned_title_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    trained_on: date = date(2025, 7, 1),
    combined_fields: int = 3,
) -> DataFrame:
    """Train on earlier rows and return predicted and reported titles for later rows.

    This imputes titles more accurately than backfilling from the next row in the file.
    """
    employees_df = read_table(spark, data_dir, "employees_raw")
    is_training = received_before(trained_on)
    training_df = employees_df.filter(is_training)
    scoring_df = employees_df.filter(~is_training)
    return predict_titles(training_df, scoring_df, combined_fields)


def predict_titles(
    training_df: DataFrame, employees_df: DataFrame, combined_fields: int = 3
) -> DataFrame:
    """Return ``file_pos``, ``title`` and ``predicted_title`` for each row of ``employees_df``.

    A row's existing title does not affect its prediction.
    """
    training_df = training_df.dropna(subset="title")
    field_names = _select_predictive_fields(training_df, combined_fields)
    confidence = col("hits") / (col("rows") + _SMOOTHING)
    rules_df = _most_frequent_titles(
        _hash_features(training_df, field_names), ["clue"]
    ).select("clue", struct(confidence, "title").alias("rule"))
    return (
        join_lookup(_hash_features(employees_df, field_names), rules_df, ["clue"])
        .groupBy("file_pos", "title")
        .agg(F.max("rule")["title"].alias("predicted_title"))
    )


def _select_predictive_fields(training_df: DataFrame, num_fields: int) -> list[str]:
    """Return the names of the note fields that individually predict the most titles correctly.

    One hit per value is subtracted, because a value seen only once is trivially correct.
    """
    fields_df = explode_fields(training_df, "notes", ["title"])
    ranked_fields_df = (
        _most_frequent_titles(fields_df, ["field_name", "field_value"])
        .groupBy("field_name")
        .agg(F.sum(col("hits") - 1).alias("hits"))
        .orderBy(desc("hits"), "field_name")
    )
    return [row.field_name for row in ranked_fields_df.take(num_fields)]


def _hash_features(employees_df: DataFrame, field_names: list[str]) -> DataFrame:
    """Explode each row into its hashed features (``clue``). The empty cross matches every row."""
    subsets = [
        subset
        for size in range(len(field_names) + 1)
        for subset in combinations(field_names, size)
    ]
    feature_crosses = [
        xxhash64(
            lit(index), *[xxhash64(get_field_value("fields", name)) for name in subset]
        )
        for index, subset in enumerate(subsets)
    ]
    field_features = transform(
        "fields", lambda f: xxhash64(f["field_name"], f["field_value"])
    )
    features = array_union(
        array(*feature_crosses, xxhash64(lit(-1), "person_id")), field_features
    )
    return employees_df.withColumn(
        "fields", coalesce(parse_fields("notes"), array())
    ).select("file_pos", "title", explode(features).alias("clue"))


def _most_frequent_titles(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return each key's most frequent ``title``, its count (``hits``) and the total ``rows``."""
    return (
        df.groupBy(*keys, "title")
        .count()
        .groupBy(*keys)
        .agg(
            min_by("title", struct(-col("count"), "title")).alias("title"),
            F.max("count").alias("hits"),
            F.sum("count").alias("rows"),
        )
    )

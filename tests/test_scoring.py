"""Uncertainty, routing and softmax on hand-built rows."""

import math

import pytest
from pyspark.sql import functions as F

from labelloop.functions import scoring
from labelloop.operators.predictions import softmax_prediction


@pytest.mark.parametrize("p, expected", [
    ([1.0, 0.0, 0.0], 0.0), ([1.0], 0.0), ([0.5, 0.5], 1.0), ([0.25] * 4, 1.0), ([], 0.0)])
def test_entropy(spark, p, expected):
    df = spark.createDataFrame([(p,)], "p array<double>")
    got = df.select(scoring.entropy_uncertainty("p").alias("u")).first()["u"]
    assert got == pytest.approx(expected)


def test_entropy_null_vector_is_null(spark):
    df = spark.createDataFrame([(None,)], "p array<double>")
    assert df.select(scoring.entropy_uncertainty("p").alias("u")).first()["u"] is None


@pytest.mark.parametrize("p, expected", [
    ([0.9, 0.05, 0.05], 0.15), ([0.05, 0.9, 0.05], 0.15), ([0.25] * 4, 1.0), ([1.0], 0.0), ([], 0.0)])
def test_margin(spark, p, expected):
    df = spark.createDataFrame([(p,)], "p array<double>")
    assert df.select(scoring.margin_uncertainty("p").alias("u")).first()["u"] == pytest.approx(expected)


@pytest.mark.parametrize("confidence, uncertainty, route", [
    (0.95, 0.0, "auto_accumulate"), (0.96, 0.8, "auto_accumulate"), (0.5, 0.5, "human_review"),
    (0.4, 0.7, "human_review"), (0.7, 0.3, "discard"), (None, 0.3, None), (0.9, None, None),
    (float("nan"), 0.9, None)])
def test_route(spark, confidence, uncertainty, route):
    df = spark.createDataFrame([(confidence, uncertainty)], "c double, u double")
    assert df.select(scoring.route("c", "u").alias("r")).first()["r"] == route


def test_softmax_prediction_names_and_ties(spark):
    rows = [(1, 1, [0.0, 0.0, 0.0]), (2, 1, [1.0, 3.0, 2.0]), (3, 1, [0.0, 0.0, 5.0])]
    df = spark.createDataFrame(rows, "sample_id bigint, round_num int, logits array<double>")
    out = {r["sample_id"]: r for r in softmax_prediction(df, ["a", "b"]).collect()}
    assert out[1]["predicted_class"] == 0 and out[1]["class_name"] == "a"
    assert out[1]["confidence"] == pytest.approx(1 / 3)
    assert out[2]["predicted_class"] == 1 and out[2]["class_name"] == "b"
    z = math.exp(1) + math.exp(3) + math.exp(2)
    assert out[2]["probabilities"] == pytest.approx([math.exp(1) / z, math.exp(3) / z, math.exp(2) / z])
    assert out[3]["class_name"] is None

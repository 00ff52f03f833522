"""Top-k and greedy diverse selection."""

from labelloop.functions.topk import top_k_distinct
from labelloop.operators.predictions import select_diverse, select_uncertain


def test_top_k_orders_by_score_then_id(spark):
    rows = [(1, 0.5), (2, 0.9), (3, 0.7), (3, 0.7), (4, None), (5, 0.7)]
    df = spark.createDataFrame(rows, "pred_id bigint, uncertainty_score double")
    got = [(r["rank"], r["pred_id"]) for r in select_uncertain(df, budget=4).orderBy("rank").collect()]
    assert got == [(1, 2), (2, 3), (3, 5), (4, 1)]


def test_budget_zero_gives_nothing(spark):
    df = spark.createDataFrame([(1, 0.5)], "pred_id bigint, uncertainty_score double")
    assert select_uncertain(df, budget=0).count() == 0


def _pool(spark):
    return spark.createDataFrame([(i, u) for i, u in enumerate([0.9, 0.89, 0.88, 0.5, 0.1])],
                                 "pred_id bigint, u double")


def test_diverse_low_weight_is_top_k(spark):
    got = [r["pred_id"] for r in select_diverse(_pool(spark), 3, 0.3).orderBy("pick_order").collect()]
    assert got == [0, 1, 2]


def test_diverse_high_weight_spreads_out(spark):
    got = [r["pred_id"] for r in select_diverse(_pool(spark), 3, 0.7).orderBy("pick_order").collect()]
    assert got == [0, 4, 3]


def test_diverse_flat_scores_take_lowest_ids(spark):
    df = spark.createDataFrame([(3, 0.2), (1, 0.2), (2, 0.2)], "pred_id bigint, u double")
    assert [r["pred_id"] for r in select_diverse(df, 2, 0.7).orderBy("pick_order").collect()] == [1, 2]


def test_routing_audit_finds_method_and_thresholds(spark):
    import math

    from labelloop.operators.predictions import routing_audit

    def ent(p):
        return -sum(x * math.log(x) for x in p if x > 0) / math.log(len(p))

    def mar(p):
        s = sorted(p, reverse=True)
        return 1 - (s[0] - s[1])

    def route(c, u, auto):
        return "auto_accumulate" if c >= auto else "human_review" if u >= 0.5 else "discard"

    rows = []
    for i, p in enumerate([[0.92, 0.08], [0.6, 0.4], [0.97, 0.03], [0.55, 0.45]]):
        rows.append((i, "a", p, p[0], round(ent(p), 4), route(p[0], round(ent(p), 4), 0.9)))
        rows.append((100 + i, "b", p, p[0], round(mar(p), 4), route(p[0], round(mar(p), 4), 0.95)))
    df = spark.createDataFrame(rows, "pred_id bigint, model_version string, probabilities array<double>, "
                                     "confidence double, uncertainty_score double, routing_decision string")
    out = {r["model_version"]: r for r in routing_audit(df).collect()}
    assert out["a"]["entropy_share"] == 1.0 and out["b"]["margin_share"] == 1.0
    assert out["a"]["min_auto_confidence"] == 0.92 and out["a"]["disagreements"] == 1
    assert out["b"]["disagreements"] == 0


def test_large_budgets_rank_exactly_and_in_buckets(spark):
    df = spark.range(6000).selectExpr("id AS pred_id", "cast(id % 97 AS double) AS score")
    df = df.unionByName(df.filter("pred_id % 3 = 0"))
    top = top_k_distinct(df, "pred_id", "score", 2500)
    want = sorted(range(6000), key=lambda i: (-(i % 97), i))[:2500]
    assert [r["pred_id"] for r in top.orderBy("rank").collect()] == want
    plan = top_k_distinct(df, "pred_id", "score", 100_000)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("dense_rank") >= 2 and "_bucket" in plan.split("Range")[0]

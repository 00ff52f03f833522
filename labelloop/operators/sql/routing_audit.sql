WITH p AS (SELECT DISTINCT pred_id, model_version, probabilities, confidence, uncertainty_score, routing_decision FROM predictions),
s AS (
  SELECT *,
    CASE WHEN probabilities IS NULL THEN NULL WHEN len(probabilities) <= 1 THEN 0.0
      ELSE -list_sum(list_transform(list_filter(probabilities, lambda x: x > 0), lambda x: x * ln(x))) / ln(len(probabilities)) END AS ent,
    CASE WHEN probabilities IS NULL THEN NULL WHEN len(probabilities) < 2 THEN 0.0
      ELSE 1 - (list_sort(probabilities, 'DESC')[1] - list_sort(probabilities, 'DESC')[2]) END AS mar,
    CASE WHEN confidence IS NULL OR uncertainty_score IS NULL OR isnan(confidence) OR isnan(uncertainty_score) THEN NULL
      WHEN confidence >= 0.95 THEN 'auto_accumulate' WHEN uncertainty_score >= 0.5 THEN 'human_review' ELSE 'discard' END AS dflt
  FROM p)
SELECT model_version, count(*) AS rows,
  avg(CASE WHEN uncertainty_score IS NOT NULL THEN CASE WHEN abs(uncertainty_score - ent) <= 6e-5 THEN 1.0 ELSE 0.0 END END) AS entropy_share,
  avg(CASE WHEN uncertainty_score IS NOT NULL THEN CASE WHEN abs(uncertainty_score - mar) <= 6e-5 THEN 1.0 ELSE 0.0 END END) AS margin_share,
  min(CASE WHEN routing_decision = 'auto_accumulate' THEN confidence END) AS min_auto_confidence,
  max(CASE WHEN routing_decision IN ('human_review', 'discard') THEN confidence END) AS max_other_confidence,
  min(CASE WHEN routing_decision = 'human_review' THEN uncertainty_score END) AS min_review_uncertainty,
  max(CASE WHEN routing_decision = 'discard' THEN uncertainty_score END) AS max_discard_uncertainty,
  count_if(routing_decision IS NOT NULL AND dflt IS NOT NULL AND routing_decision <> dflt) AS disagreements
FROM s GROUP BY model_version

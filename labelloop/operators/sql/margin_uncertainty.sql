SELECT pred_id,
  CASE WHEN len(probabilities) < 2 THEN 0.0
       ELSE 1 - (list_sort(probabilities, 'DESC')[1] - list_sort(probabilities, 'DESC')[2]) END AS uncertainty
FROM (SELECT DISTINCT pred_id, probabilities FROM predictions)

SELECT sample_id, label, probabilities[label + 1] AS quality
FROM samples WHERE round_num = 5 AND probabilities IS NOT NULL

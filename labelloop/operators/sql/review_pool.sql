SELECT DISTINCT pred_id, ts, logged_at, image_ref, class_name, confidence, uncertainty_score
FROM predictions WHERE routing_decision = 'human_review'

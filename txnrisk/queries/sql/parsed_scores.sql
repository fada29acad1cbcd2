SELECT DISTINCT transaction_id, model_name,
       if(regexp_full_match(score_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(try_cast(score_text AS DOUBLE)), try_cast(score_text AS DOUBLE), NULL) AS score
FROM review_scores

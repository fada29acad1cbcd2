SELECT run_id,
       CASE WHEN config_json IS NULL THEN 'no_config'
            WHEN config IS NULL THEN 'bad_config'
            WHEN (config ->> 'model_type') = 'trees' THEN if(EXISTS (SELECT * FROM saved_trees), 'ready', 'no_weights')
            WHEN weights IS NULL THEN 'no_weights'
            WHEN (config ->> 'num_nodes_per_type') IS NULL THEN 'no_node_counts'
            ELSE 'ready' END AS status,
       config ->> 'model_type' AS model_type, config ->> 'conv_type' AS conv_type,
       (config ->> 'hidden_channels')::INTEGER AS hidden_channels, (config ->> 'num_layers')::INTEGER AS num_layers,
       (config ->> 'epochs_run')::INTEGER AS epochs_run, (config ->> 'best_val_auc')::DOUBLE AS best_val_auc,
       list_sum((config ->> '$.num_nodes_per_type.*')::BIGINT[])::BIGINT AS total_nodes,
       coalesce(weights, 0)::BIGINT AS weight_count
FROM (
    SELECT *, if(json_valid(config_json) AND regexp_matches(config_json, '^\s*\{'), config_json, NULL) AS config
    FROM saved_runs
)
FULL JOIN (SELECT run_id, sum(len(weights)) AS weights FROM saved_weights GROUP BY run_id) USING (run_id)

-- Every setting of a target; within an agent and month, the least precedence is the latest.
SELECT *, lower(agent_id) AS agent, CAST(date_trunc('month', target_month) AS DATE) AS month,
       row_number() OVER (ORDER BY set_at DESC, target_id DESC) AS precedence
FROM agent_targets
WHERE agent_id IS NOT NULL AND target_month IS NOT NULL

-- The latest target of each agent and month, where that is above zero.
-- uses: target_revisions
SELECT agent, month, pay_plan, core_target
FROM target_revisions
QUALIFY precedence = min(precedence) OVER (PARTITION BY agent, month) AND core_target > 0

-- The derived extracts take the names of the tables that they stand in for.
WITH oper_metrics AS MATERIALIZED $oper_metrics_from_facts, minute_pass AS MATERIALIZED $minute_pass_from_facts
SELECT * FROM $partner_outbox

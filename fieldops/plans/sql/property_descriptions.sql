-- Each SLA version with its property's description.
SELECT h.unit_id, h.sla_id, h.effective_start_adj, p.description
FROM sla_history h LEFT JOIN properties p ON p.omppropid = h.unit_id

SELECT stored.match_id,
       count(*) AS rows_before,
       count(kept.id) AS rows_after,
       sum(kept.runs_total)::BIGINT AS runs_after,
       coalesce(sum(stored.runs_total) FILTER (kept.id IS NULL), 0)::BIGINT AS runs_removed,
       max(kept.id) AS max_id_after
FROM deliveries AS stored LEFT JOIN {_repaired_deliveries} AS kept ON kept.id = stored.id
GROUP BY stored.match_id
